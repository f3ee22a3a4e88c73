"""Shop traffic, visit duration, dwell time, revenue and a Markov chain of aisle transitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tabulith.functions.categories import recode
from tabulith.functions.times import (
    minutes_between,
    truncate_to_minute,
    weekday_name,
    whole_seconds_between,
)
from tabulith.operators.joins import join_group_summary
from tabulith.operators.markov import propagate, transition_probabilities
from tabulith.operators.reshape import explode_variants, literal_table
from tabulith.operators.sequences import with_next_row
from tabulith.operators.skew import aggregate_by_key
from tabulith.plans.shop.events import VISIT_KEY, read_events, visit_events
from tabulith.sources.store import Store
from tabulith.sources.workspace import new_scratch_path

CHECKOUT = "checkout"
AISLES = (CHECKOUT, "dairy", "drinks", "fruit", "spices")

# Revenue per aisle for each minute in which at least one customer enters it.
REVENUE_PER_MINUTE = {"dairy": 5, "fruit": 4, "spices": 3, "drinks": 6}

# Initial state distribution of the default cohort.
DEFAULT_INITIAL_DISTRIBUTION = {
    CHECKOUT: 0.0,
    "dairy": 0.5,
    "drinks": 0.25,
    "fruit": 0.25,
}


def aggregate_traffic(events_df: DataFrame) -> DataFrame:
    """Count events and distinct visits by aisle, aisle/weekday, aisle/weekday/hour and weekday/hour.

    ``breakdown`` identifies the grouping set, and unused dimensions are null. Each visit belongs to
    a single date, so distinct visits are counted per date and then summed.
    """
    aisle, hour = col("aisle"), F.hour("ts")
    null_aisle = lit(None).cast("string")
    null_hour = lit(None).cast("int")
    grouping_sets = [(aisle, null_hour), (aisle, hour), (null_aisle, hour)]
    groupings = explode_variants(
        {"aisle": aisle_col, "hour_of_day": hour_col}
        for aisle_col, hour_col in grouping_sets
    )

    def count_events(df: DataFrame) -> DataFrame:
        grouped = df.select(*VISIT_KEY, groupings).groupBy(
            *VISIT_KEY, "aisle", "hour_of_day"
        )
        return grouped.agg(count("*").alias("event_rows"))

    visit_counts_df = aggregate_by_key(visit_events(events_df), VISIT_KEY, count_events)
    daily_counts_df = visit_counts_df.groupBy("visit_date", "aisle", "hour_of_day").agg(
        F.sum("event_rows").alias("event_rows"), count("*").alias("visits")
    )
    breakdowns = (
        when(isnull("aisle"), lit(["weekday_hour"]))
        .when(isnull("hour_of_day"), lit(["aisle", "aisle_weekday"]))
        .otherwise(lit(["aisle_weekday_hour"]))
    )
    return (
        daily_counts_df.withColumn("breakdown", explode(breakdowns))
        .withColumn(
            "weekday_name",
            when(col("breakdown") != "aisle", weekday_name("visit_date")),
        )
        .groupBy("breakdown", "aisle", "weekday_name", "hour_of_day")
        .agg(F.sum("event_rows").alias("event_rows"), F.sum("visits").alias("visits"))
    )


def single_event_visits(events_df: DataFrame) -> DataFrame:
    """Convert each complete event to a partial visit, as input for ``merge_visits``."""
    return visit_events(events_df).select(
        *VISIT_KEY,
        col("ts").alias("entered_at"),
        col("ts").alias("left_at"),
        col("aisle").alias("entry_aisle"),
    )


def merge_visits(parts: DataFrame) -> DataFrame:
    """Merge partial visits into one row per visit with its start, end, duration and entry aisle.

    Only min and max aggregates are used, so the input may overlap, contain duplicates or be out of order.
    """
    merged_df = parts.groupBy(*VISIT_KEY).agg(
        F.min(struct("entered_at", "entry_aisle")).alias("entry"),
        F.max("left_at").alias("left_at"),
    )
    return merged_df.select(
        *VISIT_KEY,
        "entry.entered_at",
        "left_at",
        whole_seconds_between("entry.entered_at", "left_at").alias("duration_seconds"),
        "entry.entry_aisle",
    )


def build_visits(events_df: DataFrame) -> DataFrame:
    """Aggregate the full events table into one row per visit using ``merge_visits``."""
    return aggregate_by_key(single_event_visits(events_df), VISIT_KEY, merge_visits)


def add_next_aisle(events_df: DataFrame) -> DataFrame:
    """Deduplicate events and add the next event in the same visit as ``successor``.

    Timestamp ties are broken by aisle. Skewed keys (customer numbers shared by many people) are split by minute.
    """
    return with_next_row(
        visit_events(events_df), VISIT_KEY, ["ts", "aisle"], truncate_to_minute("ts")
    )


def minutes_per_aisle(
    events_df: DataFrame, aisles: Sequence[str] = AISLES
) -> DataFrame:
    """Return one row per visit with the minutes spent in each aisle, summing unlisted aisles as ``elsewhere``."""
    minutes = coalesce(minutes_between("ts", "successor.ts"), lit(0.0))
    conditions = {aisle: col("aisle") == aisle for aisle in aisles}
    conditions["elsewhere"] = ~col("aisle").isin(*aisles)
    return (
        add_next_aisle(events_df)
        .withColumn("minutes", minutes)
        .groupBy(*VISIT_KEY)
        .agg(
            *[
                F.sum(when(condition, col("minutes")).otherwise(0.0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def revenue_by_minute(
    events_df: DataFrame, rates: Mapping[str, int] = REVENUE_PER_MINUTE
) -> DataFrame:
    """Return each aisle's revenue for every ``minute`` in which it was entered, regardless of customer count."""
    return (
        events_df.where(isnotnull("ts") & col("aisle").isin(*rates))
        .select(truncate_to_minute("ts").alias("minute"), "aisle")
        .distinct()
        .withColumn("revenue", recode("aisle", rates).cast("bigint"))
    )


def estimate_transition_probabilities(
    events_df: DataFrame, final_aisle: str = CHECKOUT
) -> DataFrame:
    """Estimate aisle-to-aisle transition probabilities, assuming that every visit ends in ``final_aisle``."""
    transitions_df = add_next_aisle(events_df).select(
        col("aisle").alias("src"),
        coalesce("successor.aisle", lit(final_aisle)).alias("dst"),
    )
    return transition_probabilities(transitions_df)


def compute_entry_shares(events_df: DataFrame) -> DataFrame:
    """Compute the number and share of visits that start in each aisle."""
    counts_df = (
        build_visits(events_df).groupBy("entry_aisle").agg(count("*").alias("visits"))
    )
    return join_group_summary(
        counts_df, counts_df.agg(F.sum("visits").alias("all_visits"))
    ).select(
        "entry_aisle", "visits", (col("visits") / col("all_visits")).alias("share")
    )


def forecast_aisle_shares(
    events_df: DataFrame,
    steps: int = 10,
    initial_distribution: Mapping[str, float] = DEFAULT_INITIAL_DISTRIBUTION,
) -> DataFrame:
    """Compute the expected share of customers in each aisle after each step, without sampling.

    The 'default' cohort starts from ``initial_distribution``, and 'observed' from the actual entry shares.
    """
    observed_df = compute_entry_shares(events_df).select(
        lit("observed").alias("cohort"), col("entry_aisle").alias("state"), "share"
    )
    rows = [("default", aisle, share) for aisle, share in initial_distribution.items()]
    default_df = literal_table(
        events_df.sparkSession, rows, "cohort string, state string, share double"
    )
    shares_df = propagate(
        estimate_transition_probabilities(events_df),
        observed_df.unionByName(default_df),
        steps,
    )
    return shares_df.withColumnsRenamed({"state": "aisle", "share": "expected_share"})


def run_transition_matrix(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Estimate aisle transition probabilities from event files, and publish ``transition_matrix``."""
    store = Store(spark, output_dir)
    return store.replace(
        "transition_matrix",
        estimate_transition_probabilities(read_events(spark, input_dir, store)),
    )


def run_aisle_revenue(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Estimate revenue per aisle, and publish ``revenue_by_minute`` and ``aisle_revenue``."""
    store = Store(spark, output_dir)
    minute_revenue_df = store.replace(
        "revenue_by_minute", revenue_by_minute(read_events(spark, input_dir, store))
    )
    totals_df = minute_revenue_df.groupBy("aisle").agg(
        count("*").alias("occupied_minutes"), F.sum("revenue").alias("revenue")
    )
    return store.replace("aisle_revenue", totals_df)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition count and probability for each pair of aisles."""
    return run_transition_matrix(spark, data_dir, new_scratch_path(spark))


def aisle_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied minutes and estimated revenue of each aisle."""
    return run_aisle_revenue(spark, data_dir, new_scratch_path(spark))


def aisle_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and visit counts by weekday and hour, per aisle and shop-wide."""
    return aggregate_traffic(read_events(spark, data_dir))


def visit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, duration and entry aisle of each visit."""
    return build_visits(read_events(spark, data_dir))


def dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes spent in each aisle per visit."""
    return minutes_per_aisle(read_events(spark, data_dir))


def entry_aisle_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of visits by entry aisle."""
    return compute_entry_shares(read_events(spark, data_dir))


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected distribution of customers across aisles over the first ten transitions."""
    return forecast_aisle_shares(read_events(spark, data_dir))
