"""CSV outcome extracts: the hand-off format of the significance notebook.

The extract is a folder of headered CSV files with the arm column named
``feature_on_off``.  ``read_extract`` reads it back with declared types (the
production path); ``read_extract_inferred`` infers types from the text the
way a notebook would, which is slower (an extra pass) and can change types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.sources.schemas import outcome_schema

EXTRACT_ARM_COLUMN = "feature_on_off"
FILLED_METRICS = ("rev", "num_installs", "spend", "is_d1_ret", "is_d7_ret")


def write_extract(outcomes: DataFrame, path: str, group_col: str = "arm") -> None:
    """Write outcome rows as headered CSV, renaming ``arm`` to ``feature_on_off``."""
    out = outcomes.withColumnRenamed(group_col, EXTRACT_ARM_COLUMN) if group_col == "arm" else outcomes
    # outer spaces belong to a value: " KR" and "KR" are two segments
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("overwrite").options(header=True, **spaces).csv(path)


def read_extract(spark: SparkSession, path: str, group_col: str = "arm", fill_zero: bool = True) -> DataFrame:
    """Read an extract with declared types; missing metrics become 0."""
    file_col = EXTRACT_ARM_COLUMN if group_col == "arm" else group_col
    schema = outcome_schema(file_col)
    df = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    df = df.withColumnRenamed(file_col, group_col)
    if fill_zero:
        df = df.select(
            *[
                F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in FILLED_METRICS else F.col(c)
                for c in df.columns
            ]
        )
    return df


def read_extract_inferred(spark: SparkSession, path: str, group_col: str = "arm") -> DataFrame:
    """Read an extract with types inferred from its text, as a notebook loader does."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    if group_col == "arm" and EXTRACT_ARM_COLUMN in df.columns:
        df = df.withColumnRenamed(EXTRACT_ARM_COLUMN, group_col)
    return df
