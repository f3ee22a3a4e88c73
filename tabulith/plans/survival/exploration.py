"""Profiling of the passenger table and exploratory analysis of survival rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    struct,
    try_divide,
    when,
)

from tabulith.operators.distributions import histogram
from tabulith.operators.joins import join_group_summary
from tabulith.operators.reshape import explode_variants
from tabulith.operators.statistics import profile_columns, mean_confidence_intervals
from tabulith.plans.survival.features import LABEL_COLUMN, is_labelled
from tabulith.sources.tables import read_table

CATEGORICAL_COLUMNS = ("pclass", "sex", "sibsp", "parch", "embarked")
NUM_AGE_BANDS = 20
SURVIVOR_BINS = 18
VICTIM_BINS = 40


def _outcome_count_columns() -> list[Column]:
    return [
        count("*").alias("passenger_count"),
        count_if(col(LABEL_COLUMN) == 1).alias("survivors"),
        count_if(col(LABEL_COLUMN) == 0).alias("perished"),
    ]


def count_outcomes_by_category(passengers_df: DataFrame) -> DataFrame:
    """Count passengers, survivors and deaths for each value of each categorical column, and flag the mode."""
    column_types = dict(passengers_df.dtypes)
    categories = explode_variants(
        {
            "column_name": name,
            "number": 0 if column_types[name] == "string" else col(name),
            "category": col(name).cast("string"),
        }
        for name in CATEGORICAL_COLUMNS
    )
    counts_df = (
        passengers_df.select(LABEL_COLUMN, categories)
        .where(isnotnull("category"))
        .groupBy("column_name", "number", "category")
        .agg(*_outcome_count_columns())
    )
    mode = min_by("category", struct(-col("passenger_count"), "number", "category"))
    return (
        join_group_summary(
            counts_df,
            counts_df.groupBy("column_name").agg(mode.alias("mode")),
            ["column_name"],
        )
        .withColumn(
            "survival_rate", try_divide("survivors", col("survivors") + col("perished"))
        )
        .withColumn("is_mode", col("category") == col("mode"))
        .drop("number", "mode")
    )


def passenger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, missing count, distinct count and top frequency of each passenger column."""
    return profile_columns(read_table(spark, data_dir, "passengers"))


def survival_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate survival by class, sex, relatives aboard and port."""
    return count_outcomes_by_category(read_table(spark, data_dir, "passengers"))


def survival_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival rate in twenty equal-width, right-closed age bands."""
    labelled_df = read_table(spark, data_dir, "passengers").where(is_labelled())
    bands_df = histogram(
        labelled_df, "age", NUM_AGE_BANDS, closed="right", means=[LABEL_COLUMN]
    )
    return bands_df.withColumnsRenamed(
        {"bin": "band", "n": "passenger_count", LABEL_COLUMN: "survival_rate"}
    )


def survival_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival rate by ticket class and sex, with the half-width of its 95% confidence interval."""
    labelled_df = read_table(spark, data_dir, "passengers").where(is_labelled())
    rates_df = mean_confidence_intervals(labelled_df, ["pclass", "sex"], LABEL_COLUMN)
    return rates_df.withColumnsRenamed(
        {"n": "passenger_count", "mean": "survival_rate"}
    )


def survival_by_port_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survivors and deaths by port, ticket class and sex, to check for an independent effect of the port."""
    labelled_df = read_table(spark, data_dir, "passengers").where(is_labelled())
    return labelled_df.groupBy("embarked", "pclass", "sex").agg(
        *_outcome_count_columns()
    )


def passenger_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age histograms by sex and survival outcome."""
    labelled_df = read_table(spark, data_dir, "passengers").where(
        is_labelled() & col("sex").isin("female", "male")
    )
    num_bins = when(col(LABEL_COLUMN) == 1, SURVIVOR_BINS).otherwise(VICTIM_BINS)
    return histogram(
        labelled_df, "age", num_bins, by=["sex", LABEL_COLUMN]
    ).withColumnRenamed("n", "passenger_count")
