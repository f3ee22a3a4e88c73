"""Tests for queries on small inputs, with expected results computed by hand independently of the reference SQL."""

from datetime import date, datetime
from math import nan

import pytest
from tabulith.plans.indicators import panel
from tabulith.plans.retail import load
from tabulith.plans.survival import features
from tests.comparing import assert_rows_equal

MONDAY = date(2024, 1, 1)


def at(minute: int, second: int = 0) -> datetime:
    return datetime(2024, 1, 1, 9, minute, second)


@pytest.fixture(scope="module")
def folder(folder_of) -> str:
    prices_by_type = {
        "A": [90] * 8,
        "B": [20] * 7 + [20.04],
        "C": [30] * 7 + [10],
        None: [15] * 8,
    }
    parts = [
        (part_type, price)
        for part_type, prices in prices_by_type.items()
        for price in prices
    ]
    return folder_of(
        companies=[
            ("A", "Acme", None, 25, 5, 21, None, 2),
            ("B", "Acorn", None, 30, 1, 2, 3, 2.5),
            ("C", "Ely", None, 59),
        ],
        news_articles=[
            {
                "article_id": 1,
                "company_id": "A",
                "news_date": "2024-01-01 09:00:00",
                "source_name": "x",
                "tone": 1,
            },
            {
                "article_id": 2,
                "company_id": "A",
                "news_date": "2024-01-01",
                "source_name": "x",
                "tone": 4,
            },
            {
                "article_id": 3,
                "company_id": "A",
                "news_date": "2024-01-03",
                "tone": nan,
            },
            {
                "article_id": 4,
                "company_id": "B",
                "news_date": "2024-02-30",
                "source_name": "x",
                "tone": -2,
            },
            {"article_id": 5, "company_id": "a", "news_date": "2024-01-01", "tone": 9},
        ],
        report_pages=[
            ("one", 1, "ac%"),
            ("two", 1, "E_Y"),
            ("three", 1, "Acme "),
            ("four", 1),
        ],
        shop_events=[
            *[
                (at(0), 1, "fruit"),
                (at(0), 1, "fruit"),
                (at(1, 30), 1, "Fruit"),
                (at(4), 1, "checkout"),
            ],
            *[(at(2), 2, "fruit"), (at(3), 3, "checkout"), (None, 4, "dairy")],
        ],
        part=[
            (key, "name", None, part_type, 1, price)
            for key, (part_type, price) in enumerate(parts)
        ],
        customer=[(1,)],
        supplier=[(2,), (3,)],
        orders=[(1, 1), (2, 9)],
        lineitem=[
            (1, 0, 3, 1, 0, 0, 0.5),
            (1, 0, 2, 2, 0, 0, 0.2),
            (1, 0, 3, 2, 0, 0, nan),
            (7, 99, 4),
        ],
        rentals=[
            {"ts": at(0), "season": 1, "weather": 9, "rental_count": count}
            for count in (10, 20)
        ],
        ratings=[
            (1, 1, "T", 2),
            (1, 2, "T", 4),
            (2, 1, "T", 5),
            (3, 1, "T", 6),
            (3, 3, "t", nan),
            (4, 4, None, 1),
        ],
        # The MD5 digests of "1", "2" and "3" start with c, c and e, and that of "6" with 1.
        passengers=[
            (1, 1, 1, None, "female", 20, 0, 0, None, 5, None, "C"),
            (2, 0, 1, None, "female", 40, 0, 0, None, 5, None, "C"),
            (3, 0, 3, None, "male", nan, 0, 0, None, None, None, "S"),
            (6, None, 3, None, "male", 50, 0, 0, None, 9, None, "S"),
        ],
    )


def test_life_expectancy_histogram_counts_each_country_once(spark, tmp_path):
    (tmp_path / "life_expectancy.csv").write_text(
        "country,1950\nA,40\nA,40\nB,50\nB,70\nC,80\n,5\n"
    )
    nonempty_bins_df = panel.life_expectancy_histogram(spark, str(tmp_path)).where(
        "countries > 0"
    )
    assert_rows_equal(
        nonempty_bins_df,
        [(1950, 0, 40, 44, 1), (1950, 5, 60, 64, 1), (1950, 9, 76, 80, 1)],
    )
