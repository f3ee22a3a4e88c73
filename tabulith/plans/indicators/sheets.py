"""Readers for indicator sheets, stored as one stacked table or as one CSV file per sheet."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from tabulith.functions.numeric import is_finite
from tabulith.sources.files import read_csv
from tabulith.sources.folders import path_exists
from tabulith.sources.tables import read_table

_YEAR_HEADER_PATTERN = re.compile(r"y?(\d{4})")


def year_columns(sheet: DataFrame) -> dict[int, str]:
    """Map each year in a sheet to its column name, which may have the form ``1950`` or ``y1950``."""
    matches = map(_YEAR_HEADER_PATTERN.fullmatch, sheet.columns)
    return {int(match[1]): match[0] for match in matches if match}


def unpivot_sheet(sheet: DataFrame) -> DataFrame:
    """Unpivot a sheet to ``(country, year_no, value)``, keeping only finite values."""
    long_df = sheet.unpivot(
        "country", list(year_columns(sheet).values()), "year_no", "value"
    )
    return long_df.where(is_finite("value")).withColumn(
        "year_no", substring("year_no", -4, 4).cast("int")
    )


def _read_stacked_sheet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_sheets").where(col("sheet") == name)


def read_indicator(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one indicator as ``(country, y1950, y1951, ...)``.

    Reads ``<name>.csv`` if it exists, treating the first column as the country regardless of its
    header. Otherwise falls back to that sheet's rows in ``indicator_sheets``.
    """
    if path_exists(spark, f"{data_dir}/{name}.csv"):
        sheet = read_csv(spark, f"{data_dir}/{name}.csv", inferSchema=False)
        sheet = sheet.toDF("country", *sheet.columns[1:])
    else:
        sheet = _read_stacked_sheet(spark, data_dir, name)
    year_cols = sorted(year_columns(sheet).items())
    return sheet.selectExpr(
        "country",
        *[f"CAST(`{column}` AS DOUBLE) AS y{year}" for year, column in year_cols],
    )


def read_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(country, continent)`` from the semicolon-delimited ``continents.csv`` or the stacked table."""
    if path_exists(spark, f"{data_dir}/continents.csv"):
        sheet = read_csv(
            spark, f"{data_dir}/continents.csv", sep=";", inferSchema=False
        )
    else:
        sheet = _read_stacked_sheet(spark, data_dir, "continents")
    return sheet.select("country", "continent")
