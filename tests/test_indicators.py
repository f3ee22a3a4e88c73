"""Tests for the country indicator queries."""

import pytest

from tabulith.plans.indicators import panel
from tests.comparing import assert_query_matches_its_sql, assert_rows_equal

INDICATOR_CSVS = {
    "fertility_rate": 'Total fertility rate,1949,1950,1951\n"Aland, The",9,2.5,2.4\nBeland,9,3,\n',
    "population": 'Total population,1950,1951,1952\n"Aland, The",10,11,12\nBeland,20,21,22\n',
    "life_expectancy": 'country,y1951,y1950\n"Aland, The",61,60\nBeland,51,50\n',
    "continents": "continent;country\nNorth;Aland, The\nNorth;Beland\n",
}


@pytest.fixture
def sheet_folder(tmp_path) -> str:
    for name, content in INDICATOR_CSVS.items():
        (tmp_path / f"{name}.csv").write_text(content)
    return str(tmp_path)


@pytest.mark.parametrize(
    "query",
    [
        panel.indicator_panel,
        panel.continent_life_extremes,
        panel.life_expectancy_summary,
        panel.life_expectancy_histogram,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_query_matches_its_sql(spark, query, data_dir)


def test_panel_filters_countries_and_joins_sheets_on_common_years(
    spark, sheet_folder, store
):
    panel.run_indicator_panel(spark, sheet_folder, store.root, countries=["Aland, The"])
    expected = [
        ("Aland, The", 1950, 2.5, 10.0, 60.0),
        ("Aland, The", 1951, 2.4, 11.0, 61.0),
    ]
    assert_rows_equal(store.read("indicator_panel"), expected)


def test_reads_continents_from_semicolon_delimited_file(spark, sheet_folder):
    expected = [("North", 1950, 2, 50.0, 60.0), ("North", 1951, 2, 51.0, 61.0)]
    assert_rows_equal(panel.continent_life_extremes(spark, sheet_folder), expected)
