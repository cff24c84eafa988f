"""Small hand-built raw tables with the edge cases the jobs must handle.

The rows are made up for the tests.  Each note says which rule the row
exercises: window edges, letter case, ties, buckets without an arm, facts
before the click, repeated products, NULL products and late activity.
"""

from __future__ import annotations

import datetime as dt
import decimal

from armature.sources.schemas import APP_EVENTS, INSTALLS, PURCHASES, USER_ACTIVITY
from armature.sources.tables import Tables

E, G, FB, K = (
    "SIGNUP_SCREEN_EMAIL_CLICK",
    "SIGNUP_SCREEN_GOOGLE_CLICK",
    "SIGNUP_SCREEN_FACEBOOK_CLICK",
    "SIGNUP_SCREEN_KAKAO_CLICK",
)
REG = "REGISTRATION_COMPLETE"
UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def ms(text: str) -> int:
    return int(round(ts(text).timestamp() * 1000))


# event_id, uid, client time, country, bucket, event type  (note)
EVENTS = [
    (1, 1, "2023-07-31 00:00:00.000", "kr", 1, E),  # first instant of the window
    (2, 1, "2023-07-31 09:00:00.000", "kr", 1, E),  # repeat click
    (3, 1, "2023-08-02 10:00:00.000", "kr", 1, G),  # second day and method
    (4, 1, "2023-08-02 10:05:00.000", "kr", 1, REG),  # lower-case country
    (5, 2, "2023-08-01 08:00:00.000", "KR", 5, REG),  # registration before the click
    (6, 2, "2023-08-01 09:00:00.000", "KR", 5, E),  # last treated bucket
    (7, 3, "2023-08-01 12:00:00.000", "KR", 6, K),  # first control bucket
    (8, 4, "2023-08-08 23:59:59.999", "KR", 100, FB),  # last instant of the window
    (9, 5, "2023-08-09 00:00:00.000", "KR", 2, E),  # outside the window
    (10, 6, "2023-08-01 12:00:00.000", "DE", 0, G),  # bucket without an arm
    (11, 7, "2023-08-01 12:00:00.000", "de", 3, E),  # tied timestamp
    (12, 7, "2023-08-01 12:00:00.000", "de", 3, FB),  # wins the tie on event_id
    (13, 8, "2023-08-01 12:00:00.000", "US", 4, E),  # other country
    (14, 9, "2023-08-02 12:00:00.000", "KR", 4, E),  # never registers
]

# uid, pid, rev (cents), createdat, state  (note)
INSTALL_ROWS = [
    (1, 10, 199, "2023-08-01 00:00:00", 2),  # not a whole unit
    (1, 10, 150, "2023-08-02 00:00:00", 2),  # repeated product
    (1, 11, 51, "2023-08-08 23:59:59", 2),  # last second of the window
    (2, 10, 500, "2023-08-01 00:00:00", 1),  # wrong state
    (3, 12, 100, "2023-07-31 00:00:00", 2),  # before the click
    (4, 12, 900, "2023-08-09 00:00:00", 2),  # outside the window
]

# uid, pid, amount, purchased_at
PURCHASE_ROWS = [
    (1, 10, "4.99", "2023-08-03 00:00:00"),
    (1, None, "1.01", "2023-08-04 00:00:00"),  # summed but not counted
    (2, 10, "9.99", "2023-07-30 23:59:59"),  # outside the window
    (3, 12, "2.50", "2023-08-05 00:00:00"),
]

ACTIVITY_ROWS = [
    (1, "2023-08-01"),
    (1, "2023-08-07"),  # exactly day 7 after the first click
    (2, "2023-08-01"),  # day 0 only
    (3, "2023-08-02"),  # exactly day 1
    (7, "2023-12-01"),  # months later
]


def golden_tables(spark) -> Tables:
    events = spark.createDataFrame(
        [
            (eid, uid, ms(t), c, g, et, "2023", ts(t), None, None, None)
            for eid, uid, t, c, g, et in EVENTS
        ],
        APP_EVENTS,
    )
    installs = spark.createDataFrame(
        [(100 + i, uid, pid, rev, ts(t), s) for i, (uid, pid, rev, t, s) in enumerate(INSTALL_ROWS)],
        INSTALLS,
    )
    purchases = spark.createDataFrame(
        [(f"po-{i}", uid, pid, decimal.Decimal(a), ts(t)) for i, (uid, pid, a, t) in enumerate(PURCHASE_ROWS)],
        PURCHASES,
    )
    activity = spark.createDataFrame(
        [(uid, dt.date.fromisoformat(d)) for uid, d in ACTIVITY_ROWS], USER_ACTIVITY
    )
    return Tables(events, installs, purchases, activity)
