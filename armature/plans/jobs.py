"""Named jobs of the signup-page experiment analysis.

Each job takes a Spark session and the folder holding the raw tables and
returns a DataFrame.  Jobs whose product is a stored table write it to a new
run folder under the session's shared ``spark.checkpoint.dir`` and return
the table read back.  The experiment settings are the ``PILOT``,
``PILOT_FUNNEL`` and ``FOLLOWUP`` specs; every operator underneath takes a
spec, so other experiments reuse the same code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import attribution, cohorts, compare, daily_users, effects, funnel, journey, kpis, monitoring, outcomes, placebo, ranktest, resampling, value_curve
from armature.plans.workspace import run_folder, stored, write_table
from armature.sources import extract
from armature.sources.tables import load_tables, read_table
from armature.spec import FOLLOWUP, PILOT, PILOT_FUNNEL, ExperimentSpec

ARM_CELLS = ["country", "metric"]


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    return write_table(df, run_folder(spark, name), partition_by=partition_by)


# -- outcome tables ------------------------------------------------------------
def outcomes_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pilot arm outcome table, written as a table and read back."""
    t = load_tables(spark, tables_dir)
    return _stored(spark, outcomes.outcomes_by_arm(t, PILOT), "outcomes_by_arm")


def outcomes_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pilot method outcome table (treated buckets), written and read back."""
    t = load_tables(spark, tables_dir)
    return _stored(spark, outcomes.outcomes_by_method(t, PILOT), "outcomes_by_method")


def outcomes_truncated_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pilot arm outcomes with revenue truncated to whole units per install record."""
    t = load_tables(spark, tables_dir)
    return outcomes.outcomes_by_arm(t, PILOT, truncate_revenue=True)


def preview_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five pilot arm outcome rows in key order (NULL first): a quick look."""
    t = load_tables(spark, tables_dir)
    return outcomes.first_outcomes(t, PILOT, 5)


def exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pilot signup click with user, normalised country, day, arm and method."""
    return cohorts.exposures(read_table(spark, tables_dir, "app_events"), PILOT)


def assign_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm of every bucket value in the log under the pilot and follow-up splits."""
    events = read_table(spark, tables_dir, "app_events")
    return cohorts.arm_map(events, {"pilot_arm": PILOT, "followup_arm": FOLLOWUP})


def install_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.install_rollup(read_table(spark, tables_dir, "installs"), PILOT)


def purchase_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.purchase_rollup(read_table(spark, tables_dir, "purchases"), PILOT)


def last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.last_activity(read_table(spark, tables_dir, "user_activity"))


def rolling_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return outcomes.rolling_retention(t.app_events, t.user_activity, PILOT)


def retention_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return monitoring.retention_by_method(outcomes.outcomes_by_method(t, PILOT))


def retention_curve_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return monitoring.retention_curve_by_arm(t.app_events, t.user_activity, FOLLOWUP)


# -- KPIs ----------------------------------------------------------------------
def kpis_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up KPIs per country and arm, written as a KPI table."""
    t = load_tables(spark, tables_dir)
    return _stored(spark, kpis.kpis_by_arm(t, FOLLOWUP), "kpis_by_arm")


def kpis_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up KPIs per country and method among treated buckets, written as a KPI table."""
    t = load_tables(spark, tables_dir)
    return _stored(spark, kpis.kpis_by_method(t, FOLLOWUP), "kpis_by_method")


def kpis_by_arm_user_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return kpis.kpis_by_arm(t, FOLLOWUP, weight="user")


def kpis_by_method_user_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return kpis.kpis_by_method(t, FOLLOWUP, weight="user")


def kpis_by_arm_all_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return kpis.kpis_by_arm(t, FOLLOWUP, segments=None)


def daily_kpis_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return kpis.daily_kpis_by_arm(t, FOLLOWUP)


def value_curve_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, installs and spend per follow-up user over the 30 days after the first click."""
    return value_curve.value_curve_by_arm(load_tables(spark, tables_dir), FOLLOWUP)


def cohort_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.cohort_maturity(read_table(spark, tables_dir, "app_events"), FOLLOWUP)


def multi_experiment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm KPIs of the pilot and the follow-up in one job, stacked with the experiment name."""
    t = load_tables(spark, tables_dir)
    parts = [
        kpis.kpis_by_arm(t, spec).select(F.lit(spec.name).alias("experiment"), "*")
        for spec in (PILOT, FOLLOWUP)
    ]
    return reduce(DataFrame.unionByName, parts)


# -- funnel ----------------------------------------------------------------------
def last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.last_touch(read_table(spark, tables_dir, "app_events"), PILOT_FUNNEL)


def conversion_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.conversion_flag(read_table(spark, tables_dir, "app_events"), PILOT_FUNNEL)


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.conversion_funnel(read_table(spark, tables_dir, "app_events"), PILOT_FUNNEL)


def conversion_funnel_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "app_events")
    return funnel.conversion_funnel(events, PILOT_FUNNEL, normalize_segment=True)


def conversion_rate_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method-pair tests of the last-click registration rate in the pilot funnel, country case merged."""
    events = read_table(spark, tables_dir, "app_events")
    return funnel.conversion_rate_tests(funnel.conversion_funnel(events, PILOT_FUNNEL, normalize_segment=True))


def conversion_funnel_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.conversion_funnel_wide(read_table(spark, tables_dir, "app_events"), PILOT_FUNNEL)


def funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_by_day(read_table(spark, tables_dir, "app_events"), PILOT_FUNNEL)


def signup_journey_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the follow-up's arms gain or lose users between the signup page and a purchase."""
    return journey.journey_steps(journey.stage_times(load_tables(spark, tables_dir), FOLLOWUP))


def method_removal_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pilot registrations shared among all signup methods that users clicked on the way."""
    return attribution.method_removal_credit(read_table(spark, tables_dir, "app_events"), PILOT_FUNNEL)


def method_switchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.method_switchers(read_table(spark, tables_dir, "app_events"), PILOT)


# -- significance tests ------------------------------------------------------------
def metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up arm test samples: one exact value per country, arm, user and metric."""
    return compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP)


def _arm_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP)
    return ranktest.value_counts(samples, ARM_CELLS, "arm", FOLLOWUP.treated_arm, FOLLOWUP.control_arm)


def pooled_midranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = ranktest.pooled_midranks(_arm_counts(spark, tables_dir), ARM_CELLS)
    return ranked.select("country", "metric", "value", "count_a", "count_b", "midrank")


def mwu_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = ranktest.pooled_midranks(_arm_counts(spark, tables_dir), ARM_CELLS)
    stats = ranktest.mwu_statistic(ranked, ARM_CELLS)
    return stats.select("country", "metric", "n_a", "n_b", "u", "tie_term")


def mwu_asymptotic_p(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = ranktest.pooled_midranks(_arm_counts(spark, tables_dir), ARM_CELLS)
    stats = ranktest.asymptotic_p(ranktest.mwu_statistic(ranked, ARM_CELLS))
    return stats.select("country", "metric", "z", F.col("p_asymptotic").alias("p_value"))


def mwu_exact_p(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p-values of the small, tie-free cells of the follow-up method comparison."""
    samples = compare.method_samples(load_tables(spark, tables_dir), FOLLOWUP)
    res = compare.compare_pairs(samples, compare.method_pairs(FOLLOWUP))
    return res.where(F.col("method") == "exact").select(
        "country", "metric", "method_a", "method_b", "n_a", "n_b", "u", "p_value"
    )


def mann_whitney(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP)
    return ranktest.mann_whitney(
        samples, "value", "arm", FOLLOWUP.treated_arm, FOLLOWUP.control_arm, by=ARM_CELLS
    )


def group_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method pairs per country among treated follow-up clicks."""
    events = read_table(spark, tables_dir, "app_events")
    present = cohorts.clicks(events, FOLLOWUP, treated_only=True).select("country", "event_type")
    return compare.group_pairs(present)


def compare_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up ON against OFF per country and metric, written as the test table."""
    samples = compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP)
    return _stored(spark, compare.compare_arms(samples, FOLLOWUP), "compare_arms")


def compare_arms_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up ON against OFF per country, click day and metric, to see whether the effect fades."""
    samples = compare.arm_samples_by_day(load_tables(spark, tables_dir), FOLLOWUP)
    return compare.compare_arms_by_day(samples, FOLLOWUP)


def compare_arms_pilot(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = compare.arm_samples(load_tables(spark, tables_dir), PILOT)
    return compare.compare_arms(samples, PILOT)


def compare_arms_all_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP, segments=None)
    return compare.compare_arms(samples, FOLLOWUP)


def compare_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up method pairs per country and metric, written as the test table."""
    samples = compare.method_samples(load_tables(spark, tables_dir), FOLLOWUP)
    return _stored(spark, compare.compare_methods(samples, FOLLOWUP), "compare_methods")


def compare_methods_all_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = compare.method_samples(load_tables(spark, tables_dir), FOLLOWUP, segments=None)
    return compare.compare_methods(samples, FOLLOWUP)


def hypothesis_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP)
    return compare.hypothesis_verdicts(compare.compare_arms(samples, FOLLOWUP))


def experiment_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP)
    return compare.experiment_scorecard(samples, compare.compare_arms(samples, FOLLOWUP), FOLLOWUP)


def metric_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% normal intervals of each follow-up per-user metric mean per country and arm."""
    samples = compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP)
    return compare.metric_intervals(samples)


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP)
    return compare.approx_metric_quantiles(samples)


def bootstrap_mean_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% bootstrap interval of the ON minus OFF mean of each follow-up metric per country."""
    samples = compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP)
    return resampling.bootstrap_mean_differences(samples, FOLLOWUP)


def arm_effect_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median ON minus OFF difference of each follow-up metric, and how often ON users have the greater value."""
    return effects.arm_effect_sizes(compare.arm_samples(load_tables(spark, tables_dir), FOLLOWUP), FOLLOWUP)


def adjusted_mean_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ON minus OFF means of the follow-up metrics, adjusted by the users' active days before the test."""
    t = load_tables(spark, tables_dir)
    earlier = effects.active_days_before(t.user_activity, FOLLOWUP)
    return effects.adjusted_mean_differences(compare.arm_samples(t, FOLLOWUP), earlier, FOLLOWUP)


def placebo_arm_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pilot's tests among untreated buckets, where every significant result is a false alarm."""
    return placebo.placebo_arm_tests(load_tables(spark, tables_dir), PILOT)


def sequential_daily_pvalues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow-up arm tests recomputed with data up to each day of the window."""
    return compare.sequential_arm_tests(load_tables(spark, tables_dir), FOLLOWUP)


# -- monitoring ------------------------------------------------------------------
def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.late_arrivals_by_day(read_table(spark, tables_dir, "app_events"))


def event_volume_by_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.event_volume_by_arrival_day(read_table(spark, tables_dir, "app_events"))


def bucket_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.bucket_balance(read_table(spark, tables_dir, "app_events"), FOLLOWUP)


def sample_ratio_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square check of the follow-up split of exposed users between ON and OFF per country."""
    return monitoring.sample_ratio_mismatch(read_table(spark, tables_dir, "app_events"), FOLLOWUP)


def arm_overlap_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.arm_overlap_users(read_table(spark, tables_dir, "app_events"), FOLLOWUP)


def late_window_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.late_window_clicks(read_table(spark, tables_dir, "app_events"), FOLLOWUP)


def approx_distinct_users_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_distinct_users_by_arm(read_table(spark, tables_dir, "app_events"), FOLLOWUP)


def distinct_users_by_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicking users of every range of follow-up days, answered from stored daily summaries."""
    sketches = stored(daily_users.daily_user_sketches(read_table(spark, tables_dir, "app_events"), FOLLOWUP), "daily-users")
    return daily_users.distinct_users(sketches, daily_users.every_range(FOLLOWUP))


# -- extracts --------------------------------------------------------------------
def outcome_extract_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up arm outcomes exported as a headered CSV and read back with declared types."""
    t = load_tables(spark, tables_dir)
    path = run_folder(spark, "outcome_extract_csv")
    extract.write_extract(outcomes.outcomes_by_arm(t, FOLLOWUP), path)
    return extract.read_extract(spark, path)


def infer_extract_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same extract loaded with column types inferred from its text."""
    t = load_tables(spark, tables_dir)
    path = run_folder(spark, "infer_extract_schema")
    extract.write_extract(outcomes.outcomes_by_arm(t, FOLLOWUP), path)
    return extract.read_extract_inferred(spark, path)


def spec_for(name: str) -> ExperimentSpec:
    return {"pilot": PILOT, "pilot_funnel": PILOT_FUNNEL, "followup": FOLLOWUP}[name]
