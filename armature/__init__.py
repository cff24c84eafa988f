"""armature: A/B experiment analysis as composable Spark DataFrame operators.

From a client event log, install revenue records, in-app purchases and daily
activity, the package assigns users to experiment arms, builds per-user outcome
tables and KPIs, attributes registrations to the last signup method clicked,
and compares arms or methods with a distributed Mann-Whitney U test across
every segment and metric at once.

Layout:

* ``spec``       experiment settings (windows, bucket splits, event names)
* ``sources``    declared schemas, table readers, CSV extracts
* ``functions``  reusable Column expressions (arms, UTC days, normal tail)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs, table writers and keyed merges
* ``streaming``  Structured Streaming ingestion and live aggregates
"""

from armature.spec import FOLLOWUP, PILOT, PILOT_FUNNEL, ExperimentSpec

__all__ = ["ExperimentSpec", "PILOT", "PILOT_FUNNEL", "FOLLOWUP"]
