"""Credit for registrations shared among all signup methods on a user's way.

The paths of a country's users form a chain of steps between methods.  A method
earns credit by how much rarer registrations would be if every step into it led
nowhere.  Paths are reduced to counted steps before the chain is solved, so what
is solved has one row for each pair of methods, however many users there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions.columns import flag
from armature.operators.funnel import _last_click_struct, funnel_slice
from armature.spec import ExperimentSpec

START, CONVERTED, LOST = "start", "converted", "lost"


def click_paths(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Per credited user: country of the last click, methods by first click, and whether they registered."""
    firsts = [
        F.min(F.when(F.col("event_type") == method, F.struct("ts_ms", "event_id", "event_type"))).alias(f"_m{i}")
        for i, method in enumerate(spec.exposure_events)
    ]
    users = funnel_slice(events, spec).groupBy("uid").agg(
        *firsts, _last_click_struct(spec).alias("last"), F.max(flag(F.col("event_type") == spec.goal_event)).alias("converted")
    )
    clicked = F.array_sort(F.array_compact(F.array(*[f"_m{i}" for i in range(len(firsts))])))
    return users.where(F.col("last").isNotNull()).select(
        "uid", F.upper("last.country").alias("country"), F.transform(clicked, lambda c: c["event_type"]).alias("methods"), "converted"
    )


def path_steps(paths: DataFrame) -> DataFrame:
    """How often the users of each country go from one state to the next."""
    counted = paths.groupBy("country", "methods", "converted").agg(F.count(F.lit(1)).alias("n"))
    end = F.when(F.col("converted") == 1, CONVERTED).otherwise(LOST)
    states = F.concat(F.array(F.lit(START)), "methods", F.array(end))
    step = F.transform(F.sequence(F.lit(1), F.size("methods") + 1), lambda i: F.struct(
        F.element_at(states, i).alias("source"), F.element_at(states, i + 1).alias("target")
    ))
    return counted.select("country", "n", F.inline(step)).groupBy("country", "source", "target").agg(F.sum("n").alias("n"))


def _chance(steps: np.ndarray, wins: np.ndarray) -> float:
    """Chance to win from the first state, given the chances of steps between states and of winning at once."""
    return float(np.linalg.solve(np.eye(len(steps)) - steps, wins)[0])


def removal_credit(steps: pd.DataFrame) -> pd.DataFrame:
    """Users, removal effect and credit of each method of one country, from its counted steps."""
    country = steps["country"].iloc[0]
    states = [START, *sorted(set(steps["source"]) - {START})]
    table = steps.pivot(index="source", columns="target", values="n").reindex(index=states).fillna(0)
    shares = table.div(table.sum(axis=1), axis=0).reindex(columns=[*states, CONVERTED], fill_value=0.0).to_numpy(float)
    between, wins = shares[:, :-1], shares[:, -1]
    converted = float(steps.loc[steps["target"] == CONVERTED, "n"].sum())
    effects = np.full(len(states) - 1, np.nan)
    if converted:
        whole = _chance(between, wins)
        for i in range(1, len(states)):
            without = between.copy()
            without[:, i] = 0
            effects[i - 1] = 1 - _chance(without, wins) / whole
    credit = converted * effects / effects.sum() if converted else np.zeros(len(effects))
    # a path visits a method once, so the steps that leave it are its users
    users = table.sum(axis=1).to_numpy()[1:].astype(int)
    return pd.DataFrame({"country": country, "event_type": states[1:], "users": users, "removal_effect": effects, "credit": credit})


def method_removal_credit(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Registrations of each country shared among all methods that its users clicked.

    ``removal_effect`` is the share of registrations that would be lost without
    the method, NULL where nobody registered.  Credits add up to the country's
    registered users.
    """
    found = path_steps(click_paths(events, spec)).groupBy("country").applyInPandas(
        removal_credit, "country string, event_type string, users long, removal_effect double, credit double"
    )
    return found.withColumn("removal_effect", F.nanvl("removal_effect", F.lit(None).cast("double")))
