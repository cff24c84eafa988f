"""End-to-end jobs, stored tables and keyed merges."""
