"""Sources and sinks: declared schemas, table readers and CSV extracts."""

from armature.sources.schemas import TABLE_SCHEMAS, outcome_schema
from armature.sources.tables import Tables, load_tables, read_table

__all__ = ["TABLE_SCHEMAS", "outcome_schema", "Tables", "load_tables", "read_table"]
