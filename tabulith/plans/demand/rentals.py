"""Rental data loading and feature engineering for the demand models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabulith.functions.categories import label_or_code, one_hot
from tabulith.functions.numeric import finite
from tabulith.functions.times import calendar_features, parse_timestamp
from tabulith.operators.constraints import any_null, conform_to_schema
from tabulith.operators.reshape import union_by_name
from tabulith.session import run_concurrently
from tabulith.sources.files import NO_TIMESTAMP_INFERENCE_OPTIONS, read_csv
from tabulith.sources.folders import path_exists
from tabulith.sources.schemas import INPUT_SCHEMAS
from tabulith.sources.tables import read_table

# Labels for the season and weather codes.
SEASONS = {1: "Winter", 2: "Spring", 3: "Summer", 4: "Autumn"}
WEATHER = {1: "Fair", 2: "Misty", 3: "Rainy", 4: "Stormy"}

TARGET = "rental_count"
WEATHER_READING_COLUMNS = ["temp_c", "humidity", "windspeed"]
CALENDAR_COLUMNS = [
    "hour_of_day",
    "day_of_month",
    "dow",
    "iso_week",
    "month_no",
    "year_no",
    "weekend",
]

# Autumn and fair weather are the reference categories, so they have no indicator column.
SEASON_INDICATORS = ["Spring", "Summer", "Winter"]
WEATHER_INDICATORS = ["Misty", "Rainy", "Stormy"]

FEATURES = [
    "holiday",
    "workingday",
    *WEATHER_READING_COLUMNS,
    *CALENDAR_COLUMNS,
    *map(str.lower, SEASON_INDICATORS + WEATHER_INDICATORS),
]


def load_rental_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read CSV datasets with headers and union them by column name, recording each row's dataset in ``origin``.

    Column types are inferred from the files and then widened to the rentals schema. A dataset may
    be missing columns; for example, unlabelled data has no rental counts. Unparseable timestamps
    become null.
    """

    def load_dataset(origin: str) -> DataFrame:
        raw_df = read_csv(spark, paths[origin], **NO_TIMESTAMP_INFERENCE_OPTIONS)
        parsed_df = raw_df.withColumn("ts", parse_timestamp(col("ts").cast("string")))
        return conform_to_schema(parsed_df, INPUT_SCHEMAS["rentals"]).select(
            lit(origin).alias("origin"), "*"
        )

    return union_by_name(run_concurrently(spark, load_dataset, paths))


def read_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union ``train.csv`` and ``test.csv``, falling back to the ``rentals`` table if neither exists."""
    paths = {origin: f"{data_dir}/{origin}.csv" for origin in ("train", "test")}
    existing_paths = {
        origin: path for origin, path in paths.items() if path_exists(spark, path)
    }
    return (
        load_rental_files(spark, existing_paths).drop("origin")
        if existing_paths
        else read_table(spark, data_dir, "rentals")
    )


def derive_features(rentals: DataFrame) -> DataFrame:
    """Add calendar features, category labels and one-hot indicators. A row is ``usable`` if no feature is missing."""
    return (
        rentals.select(
            "station_id",
            "ts",
            TARGET,
            "holiday",
            "workingday",
            *WEATHER_READING_COLUMNS,
            "season",
            "weather",
        )
        .withColumns(
            {name: finite(name) for name in WEATHER_READING_COLUMNS}
            | calendar_features("ts")
        )
        .withColumn("season_name", label_or_code("season", SEASONS))
        .withColumn("weather_name", label_or_code("weather", WEATHER))
        .withColumns(
            one_hot("season_name", SEASON_INDICATORS)
            | one_hot("weather_name", WEATHER_INDICATORS)
        )
        .withColumn(
            "usable",
            ~any_null(["ts", "holiday", "workingday", *WEATHER_READING_COLUMNS]),
        )
        .drop("season", "weather")
    )


def rental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table for the demand models, with one row per hourly record."""
    return derive_features(read_rentals(spark, data_dir))
