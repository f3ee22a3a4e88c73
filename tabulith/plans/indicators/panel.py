"""Country-year indicator panel and life expectancy statistics by continent."""

import functools
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    sequence,
)

from tabulith.functions.numeric import is_finite
from tabulith.operators.distributions import histogram
from tabulith.operators.reshape import columns_between, explode_variants
from tabulith.operators.statistics import QUARTILES, describe
from tabulith.plans.indicators.sheets import (
    read_continents,
    read_indicator,
    unpivot_sheet,
    year_columns,
)
from tabulith.sources.store import Store
from tabulith.sources.workspace import checkpoint, new_scratch_path

PANEL_INDICATORS = ("fertility_rate", "population", "life_expectancy")
PANEL_YEARS = range(1950, 2016)

# Maps each summary row label to its statistic column in the `describe` output.
SUMMARY_ROWS = {
    "count": "n",
    "mean": "mean",
    "std": "deviation",
    "min": "minimum",
    "25%": "q1",
    "50%": "q2",
    "75%": "q3",
    "max": "maximum",
}


def build_panel(
    sheets: Mapping[str, DataFrame],
    years: range = PANEL_YEARS,
    countries: Collection[str] | None = None,
) -> DataFrame:
    """Build a panel with a column per sheet and a row per country and year that has a value in every sheet.

    The sheets are joined in wide format, which shuffles one row per country rather than one per
    country and year. They do not need to cover the same years.
    """

    def build_series(name: str) -> DataFrame:
        sheet = (
            sheets[name]
            if countries is None
            else sheets[name].where(col("country").isin(*countries))
        )
        columns_by_year = year_columns(sheet)
        value_cols = [columns_by_year.get(year) or lit(None) for year in years]
        return sheet.select(
            "country", array(*value_cols).cast("array<double>").alias(name)
        )

    joined = functools.reduce(
        lambda left, right: left.join(right, "country"), map(build_series, sheets)
    )
    panel = joined.withColumn(
        "year_no", sequence(lit(years[0]), lit(years[-1]), lit(years.step))
    ).select("country", inline(arrays_zip("year_no", *sheets)))
    return functools.reduce(DataFrame.where, map(is_finite, sheets), panel)


def with_continent(sheet: DataFrame, continents: DataFrame) -> DataFrame:
    """Join each row to its country's distinct continents, with the number of mapping rows as ``listings``."""
    grouped = continents.where(isnotnull("continent")).groupBy("country", "continent")
    return sheet.join(grouped.agg(count("*").alias("listings")), "country")


def yearly_extremes(sheet: DataFrame, continents: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and number of countries with a value per continent and year.

    Duplicate rows do not affect these metrics, so both sides are pre-aggregated before the join.
    """
    per_country = (
        unpivot_sheet(sheet)
        .groupBy("country", "year_no")
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
    return (
        with_continent(per_country, continents)
        .groupBy("continent", "year_no")
        .agg(
            count("*").alias("countries"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def summarise_years(
    sheet: DataFrame, continents: DataFrame, first_col: str, last_col: str
) -> DataFrame:
    """Summarise a range of year columns per continent, with statistics as rows and years as columns.

    Each country is weighted by the number of times it is listed under the continent.
    """
    year_cols = columns_between(sheet, first_col, last_col)
    summary = describe(
        with_continent(sheet, continents),
        year_cols,
        QUARTILES,
        ["continent"],
        col("listings"),
    )
    statistics = explode_variants(
        {"statistic": label, "value": col(name).cast("double")}
        for label, name in SUMMARY_ROWS.items()
    )
    return (
        summary.select("continent", "column_name", statistics)
        .groupBy("continent", "statistic")
        .pivot("column_name", year_cols)
        .max("value")
    )


def run_indicator_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    countries: Collection[str] | None = None,
) -> DataFrame:
    """Join the fertility, population and life expectancy sheets, and write ``indicator_panel``."""
    sheets = {name: read_indicator(spark, input_dir, name) for name in PANEL_INDICATORS}
    return Store(spark, output_dir).replace(
        "indicator_panel", build_panel(sheets, countries=countries)
    )


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fertility, population and life expectancy by country from 1950 to 2015."""
    return run_indicator_panel(spark, data_dir, new_scratch_path(spark))


def continent_life_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum life expectancy per continent and year."""
    return yearly_extremes(
        read_indicator(spark, data_dir, "life_expectancy"),
        read_continents(spark, data_dir),
    )


def life_expectancy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics of life expectancy per continent from 1990 to 2000."""
    sheet = read_indicator(spark, data_dir, "life_expectancy")
    return summarise_years(sheet, read_continents(spark, data_dir), "y1990", "y2000")


def life_expectancy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of life expectancy across countries for each year, with ten equal-width bins.

    A country with duplicate rows is counted once, using the mean of its values.
    """
    long_df = unpivot_sheet(read_indicator(spark, data_dir, "life_expectancy")).where(
        isnotnull("country")
    )
    country_means = checkpoint(
        long_df.groupBy("country", "year_no").agg(avg("value").alias("value"))
    )
    return histogram(country_means, "value", 10, by=["year_no"]).withColumnRenamed(
        "n", "countries"
    )
