"""Declared schemas of the raw inputs and of the outcome extracts.

Every reader passes these schemas so that a drifting file never changes the
types a job computes with.
"""

from __future__ import annotations

from pyspark.sql import types as T

APP_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("ab_group", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("part_year", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("props", T.StringType()),
    ]
)

INSTALLS = T.StructType(
    [
        T.StructField("install_id", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("pid", T.LongType()),
        T.StructField("rev", T.LongType()),
        T.StructField("createdat", T.TimestampType()),
        T.StructField("state", T.IntegerType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("pid", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("purchased_at", T.TimestampType()),
    ]
)

USER_ACTIVITY = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("activity_date", T.DateType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "app_events": APP_EVENTS,
    "installs": INSTALLS,
    "purchases": PURCHASES,
    "user_activity": USER_ACTIVITY,
}

MONEY = T.DecimalType(38, 2)

# Outcome rows per user, click day and group: the shape of the extracts the
# significance tests read.  ``group_col`` is ``arm`` or ``event_type``.
def outcome_schema(group_col: str = "arm", rev_type: T.DataType = MONEY) -> T.StructType:
    return T.StructType(
        [
            T.StructField("uid", T.LongType()),
            T.StructField("country", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField(group_col, T.StringType()),
            T.StructField("rev", rev_type),
            T.StructField("num_installs", T.LongType()),
            T.StructField("spend", MONEY),
            T.StructField("is_d1_ret", T.IntegerType()),
            T.StructField("is_d7_ret", T.IntegerType()),
        ]
    )
