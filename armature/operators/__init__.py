"""DataFrame -> DataFrame operators of an experiment analysis."""
