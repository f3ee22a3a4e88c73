"""Exploratory analysis of demand: summary statistics, daily profiles, distributions and weather correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, month, weekday, when

from tabulith.functions.categories import label_or_code
from tabulith.functions.times import WEEKDAYS, weekday_name
from tabulith.operators.correlations import correlation_matrix
from tabulith.operators.distributions import kernel_density
from tabulith.operators.reshape import explode_variants
from tabulith.operators.statistics import (
    approximate_quantiles,
    box_statistics,
    describe,
    mean_confidence_intervals,
    pairwise_regressions,
)
from tabulith.plans.demand.rentals import (
    FEATURES,
    WEATHER_READING_COLUMNS,
    SEASONS,
    TARGET,
    WEATHER,
    derive_features,
    read_rentals,
)

MEASURE_COLUMNS = [
    "temp_c",
    "atemp_c",
    "humidity",
    "windspeed",
    "casual",
    "registered",
    TARGET,
]
PERCENTILES = (10, 25, 50, 75, 90)


def profile_demand(rentals: DataFrame) -> DataFrame:
    """Compute mean demand and its 95% margin of error.

    Demand is aggregated per hour by rider type, weekday, season and weather, and per month overall.
    """
    hour, demand = F.hour("ts"), col(TARGET)
    profiles = [
        ("rider", hour, "casual", col("casual")),
        ("rider", hour, "registered", col("registered")),
        ("weekday", hour, weekday_name("ts").substr(1, 3), demand),
        ("season", hour, label_or_code("season", SEASONS), demand),
        ("weather", hour, label_or_code("weather", WEATHER), demand),
        ("month", month("ts"), "all", demand),
    ]
    keys = ["profile", "slot", "series"]
    long_df = rentals.where(isnotnull("ts")).select(
        explode_variants(dict(zip([*keys, "value"], profile)) for profile in profiles)
    )
    return mean_confidence_intervals(long_df.where(isnotnull("series")), keys, "value")


def pivot_by_weekday(rentals: DataFrame) -> DataFrame:
    """Compute mean demand per station and hour of day, with one column per weekday."""
    days = [day[:3].lower() for day in WEEKDAYS]
    means = [
        avg(when(col("dow") == dow, col(TARGET))).alias(day)
        for dow, day in enumerate(days)
    ]
    return (
        rentals.where(isnotnull("ts") & isnotnull(TARGET))
        .withColumns({"hour_of_day": F.hour("ts"), "dow": weekday("ts")})
        .groupBy("station_id", "hour_of_day")
        .agg(*means)
    )


def demand_box_statistics(rentals: DataFrame) -> DataFrame:
    """Compute box plot statistics of demand for each value of season, weather, working day, holiday and hour."""
    factors = {
        name: col(name) for name in ("season", "weather", "workingday", "holiday")
    } | {"hour": F.hour("ts")}
    exploded_factors = explode_variants(
        {"factor": name, "factor_value": value} for name, value in factors.items()
    )
    long_df = rentals.select(col(TARGET).alias("value"), exploded_factors).where(
        isnotnull("factor_value")
    )
    return box_statistics(long_df, ["factor", "factor_value"])


def rental_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact descriptive statistics for each measure column."""
    return describe(
        read_rentals(spark, data_dir),
        MEASURE_COLUMNS,
        {f"p{percentile}": percentile / 100 for percentile in PERCENTILES},
    )


def rental_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure column in a single pass, without sorting."""
    return approximate_quantiles(
        read_rentals(spark, data_dir), MEASURE_COLUMNS, PERCENTILES
    )


def demand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand profiles by hour of day and by month."""
    return profile_demand(read_rentals(spark, data_dir))


def demand_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean hourly demand, pivoted by weekday."""
    return pivot_by_weekday(read_rentals(spark, data_dir))


def demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of demand by calendar and weather factor."""
    return demand_box_statistics(read_rentals(spark, data_dir))


def demand_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of demand and the weather readings."""
    return kernel_density(
        read_rentals(spark, data_dir), [TARGET, *WEATHER_READING_COLUMNS]
    ).drop("n", "bandwidth")


def demand_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations and regression lines for demand and the weather readings."""
    return pairwise_regressions(
        read_rentals(spark, data_dir), [TARGET, *WEATHER_READING_COLUMNS]
    )


def demand_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of demand and the model features, to identify weak or collinear features."""
    labelled_df = derive_features(read_rentals(spark, data_dir)).where(
        isnotnull(TARGET)
    )
    return correlation_matrix(labelled_df, [TARGET, *FEATURES])
