"""Test physical plans for predicate pushdown, column pruning, shuffle counts and disallowed operators."""

import re

import pytest

from tabulith.operators import similarity
from tabulith.plans.companies import reports
from tabulith.plans.demand import exploration
from tabulith.plans.recommend import neighbours
from tabulith.plans.retail import orders, products
from tabulith.plans.shop import journeys


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.company_name_lookup,
        exploration.demand_density,
        neighbours.nearest_users,
        orders.customer_order_counts,
        products.product_order_shares,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, plan_of, query, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )
    monkeypatch.setattr(similarity, "MAX_RATERS_OF_RARE_ITEM", 5)
    plan = plan_of(query)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    for window_args in re.findall(
        r"^\(\d+\) Window\n.*\nArguments: (.*)", plan, re.MULTILINE
    ):
        assert window_args.count("], [") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(orders.lines_shipped_early)
    assert "Not(EqualTo(l_returnflag,R))" in plan
    assert "l_quantity" not in plan and "o_totalprice" not in plan


def test_dwell_time_shuffles_once_without_skew(plan_of):
    assert (
        len(
            re.findall(r"^\(\d+\) Exchange", plan_of(journeys.dwell_time), re.MULTILINE)
        )
        == 1
    )
