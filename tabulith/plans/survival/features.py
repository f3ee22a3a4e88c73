"""Imputation, binning, encoding and scaling of passenger features.

Statistics are fitted on one set of rows and applied to another, to prevent data leakage from
held-out passengers into a model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, when

from tabulith.functions.categories import one_hot
from tabulith.functions.draws import md5_prefix_below
from tabulith.functions.numeric import bin_index, finite, min_max_scale, truncate
from tabulith.operators.reshape import unpivot_numeric
from tabulith.operators.statistics import (
    exact_quantiles,
    most_frequent_value,
    value_counts,
)
from tabulith.sources.tables import read_table

LABEL_COLUMN = "survived"
FEATURE_COLUMNS = [
    "pclass",
    "age_bin",
    "sibsp",
    "parch",
    "fare_bin",
    "male",
    "embarked_q",
    "embarked_s",
]

# The upper edges of the age and fare bins, in whole years and currency units.
AGE_BIN_EDGES = (10, 20, 30, 40, 50, 60)
FARE_BIN_EDGES = (30, 70, 100)


def is_labelled() -> Column:
    """Return a predicate that is true for passengers with a known outcome."""
    return col(LABEL_COLUMN).isin(0, 1)


@dataclass(frozen=True)
class FillValues:
    """Imputation values for missing age, fare and port."""

    age: float
    fare: float
    embarked: str | None

    @classmethod
    def learn(cls, passengers_df: DataFrame) -> "FillValues":
        """Compute the mean age and fare (0 if there are no finite values) and the most frequent port."""
        means_df = passengers_df.agg(
            *[coalesce(avg(finite(name)), lit(0.0)) for name in ("age", "fare")]
        )
        return cls(
            *means_df.select(
                "*", most_frequent_value(passengers_df, "embarked").scalar()
            ).first()
        )


def encode(
    passengers_df: DataFrame, fill_values: FillValues, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each passenger's id, label and eight encoded features, plus the columns in ``keep``."""
    age = truncate(coalesce(finite("age"), lit(fill_values.age)))
    fare = truncate(coalesce(finite("fare"), lit(fill_values.fare)))
    port = coalesce("embarked", lit(fill_values.embarked))
    derived_columns = {
        "age_bin": bin_index(age, AGE_BIN_EDGES),
        "fare_bin": bin_index(fare, FARE_BIN_EDGES),
    }
    derived_columns |= one_hot("sex", ["male"]) | one_hot(
        port, ["Q", "S"], prefix="embarked_"
    )
    return passengers_df.withColumns(derived_columns).select(
        "passenger_id", LABEL_COLUMN, *FEATURE_COLUMNS, *keep
    )


def impute_and_scale(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_filled`` and ``<column>_scaled``, using the exact median, min and max of ``train_df``."""
    counts_df = value_counts(unpivot_numeric(train_df, columns), ["column_name"])
    quantiles = {"least": 0.0, "median": 0.5, "greatest": 1.0}
    column_stats = {
        name: values
        for name, *values in exact_quantiles(
            counts_df, ["column_name"], quantiles
        ).collect()
    }
    for name in columns:
        min_value, median, max_value = (
            lit(value).cast("double") for value in column_stats.get(name, [None] * 3)
        )
        imputed = coalesce(finite(name), median)
        df = df.withColumns(
            {
                f"{name}_filled": imputed,
                f"{name}_scaled": min_max_scale(imputed, min_value, max_value),
            }
        )
    return df


def survival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for all passengers, imputing missing values from the labelled rows."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return encode(passengers_df, FillValues.learn(passengers_df.where(is_labelled())))


def passenger_scaled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 25% of passengers by id hash, then impute and scale age and fare using training set statistics."""
    split_name = (
        when(md5_prefix_below("passenger_id", "4"), "test")
        .otherwise("train")
        .alias("split_name")
    )
    split_df = read_table(spark, data_dir, "passengers").select(
        "passenger_id", split_name, "age", "fare"
    )
    return impute_and_scale(
        split_df, split_df.where(col("split_name") == "train"), ["age", "fare"]
    ).drop("age", "fare")
