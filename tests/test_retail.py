"""Test bulk loads, key audits and reports on the retail tables."""

import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tabulith.operators import joins
from tabulith.operators.constraints import ConstraintError
from tabulith.plans.retail import load, orders, products, staff
from tabulith.sources.files import MULTILINE_CONFIG_KEY, CorruptFileError
from tests.comparing import assert_query_matches_its_sql, assert_rows_equal

EXPORTS = (load.CUSTOMER, load.NATION, load.REGION)
FILES = {
    "region": f"r_regionkey,r_name\n1,North\n2,{'é' * 101}\n",
    "nation": 'n_nationkey,n_name,n_regionkey\n1,"a, ""b""",1\n2,lost,2\n3,NULL,NULL\n',
    "customer": 'c_custkey,c_name,c_nationkey,c_acctbal,c_mktsegment\n1," x ",1,1.5,""\n2,y,2,NULL,z\n',
}


def write_exports(folder, **overrides: str) -> str:
    for name, content in (FILES | overrides).items():
        (folder / f"{name}.csv").write_text(content, encoding="utf-8")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        load.retail_key_audit,
        products.product_price_views,
        products.product_order_shares,
        products.category_price_page,
        orders.customer_order_counts,
        orders.order_line_totals,
        orders.lines_shipped_early,
        orders.order_line_lists,
        products.product_stock_report,
        staff.employee_hiring_ages,
        staff.employee_hierarchy_load,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_query_matches_its_sql(spark, query, data_dir)


def test_load_cascades_rejections_to_child_tables_and_is_idempotent(
    spark, tmp_path, store
):
    for _ in range(2):
        summary_df = load.run_bulk_load(
            spark, write_exports(tmp_path), store.root, EXPORTS
        )
    assert_rows_equal(
        summary_df,
        [
            ("region", 2, 1, 1, 0, 5),
            ("nation", 3, 2, 1, 2, 6),
            ("customer", 2, 1, 1, 0, 3),
        ],
    )
    assert_rows_equal(store.read("nation"), [(1, 'a, "b"', 1), (3, None, None)])
    assert_rows_equal(store.read("customer"), [(1, " x ", 1, 1.5, "")])
    assert_rows_equal(store.read("region_rejected").select("reason"), [("too_long",)])
    assert_rows_equal(
        store.read("customer_rejected"), [(2, "y", 2, None, "z", "unknown_c_nationkey")]
    )


@pytest.mark.parametrize(
    ("content", "error"),
    [
        ("r_regionkey,r_name\n1,a\n1,b\n", ConstraintError),
        ("r_regionkey,r_name\nNULL,a\n", ConstraintError),
        ("r_regionkey,r_name\none,a\n", Py4JJavaError),
        ("r_name,r_regionkey\n1,2\n", Py4JJavaError),
        ('r_regionkey,r_name\n1,"a\n2,b\n', CorruptFileError),
    ],
)
def test_invalid_export_fails_load(spark, tmp_path, store, content, error):
    with pytest.raises(error):
        load.run_bulk_load(
            spark, write_exports(tmp_path, region=content), store.root, EXPORTS
        )
    assert not store.has("region")


@pytest.mark.parametrize(
    ("name", "passes"), [("South", 2), ("x" * 101, 3)], ids=["clean", "one rejected"]
)
def test_staged_rows_are_scanned_for_key_check_and_write_and_again_only_for_rejects(
    spark, tmp_path, store, monkeypatch, name, passes
):
    rows_read = spark.sparkContext.accumulator(0)
    original_stage = load.stage

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        load, "stage", lambda df: original_stage(df).mapInArrow(count_rows, df.schema)
    )
    export_dir = write_exports(
        tmp_path, region=f"r_regionkey,r_name\n1,North\n2,{name}\n"
    )
    load.run_bulk_load(spark, export_dir, store.root, [load.REGION]).collect()
    assert rows_read.value == 2 * passes


def test_clean_or_empty_rerun_clears_previous_rejects(spark, tmp_path, store):
    load.run_bulk_load(spark, write_exports(tmp_path), store.root, EXPORTS)
    expected_dtypes = store.read("customer_rejected").dtypes
    fixed_files = {
        "region": "r_regionkey,r_name\n1,a\n2,b\n",
        "customer": FILES["customer"].partition("\n")[0],
    }
    summary_df = load.run_bulk_load(
        spark, write_exports(tmp_path, **fixed_files), store.root, EXPORTS
    )
    assert_rows_equal(
        summary_df,
        [
            ("region", 2, 2, 0, 0, 2),
            ("nation", 3, 3, 0, 2, 10),
            ("customer", 0, 0, 0, 0, 0),
        ],
    )
    assert all(store.read(f"{export.name}_rejected").isEmpty() for export in EXPORTS)
    assert store.read("customer_rejected").dtypes == expected_dtypes


@pytest.mark.parametrize(
    "max_broadcast_rows", [100, -1], ids=["by broadcast", "by shuffle"]
)
@pytest.mark.parametrize(
    ("visits", "account"),
    [
        ("1,ab\n1,ab\nNULL,NULL\n2,c\n2,c\n", (5, 3, 2, 2, 4)),
        ("9,a\n", (1, 0, 1, 0, 0)),
        ("", (0, 0, 0, 0, 0)),
    ],
    ids=["copies and nulls", "all rejected", "no rows"],
)
def test_loaded_and_rejected_row_counts_reconcile(
    spark, tmp_path, store, monkeypatch, max_broadcast_rows, visits, account
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    child_export = load.Export(
        "visits", "region int, note string", parents={"region": load.REGION}
    )
    export_dir = write_exports(tmp_path, visits=f"region,note\n{visits}")
    summary_df = load.run_bulk_load(
        spark, export_dir, store.root, [load.REGION, child_export]
    )
    assert_rows_equal(summary_df, [("region", 2, 1, 1, 0, 5), ("visits", *account)])
    assert (
        store.read("visits").count(),
        store.read("visits_rejected").count(),
    ) == account[1:3]


def test_load_uses_caller_session_config(spark, tmp_path, store, settings):
    settings(MULTILINE_CONFIG_KEY, "false")
    export_dir = write_exports(tmp_path, region='r_regionkey,r_name\n1,5" wide\n')
    summary_df = load.run_bulk_load(spark, export_dir, store.root, [load.REGION])
    assert summary_df.sparkSession is spark
    assert_rows_equal(store.read("region"), [(1, '5" wide')])


def test_ml_model_with_training_summary_still_predicts_after_load(
    spark, tmp_path, store
):
    load.run_bulk_load(spark, write_exports(tmp_path), store.root, [load.REGION])
    training_df = VectorAssembler(inputCols=["label"], outputCol="features").transform(
        spark.range(2).toDF("label")
    )
    model = LogisticRegression(maxIter=2).fit(training_df)
    assert_rows_equal(
        model.transform(training_df).select("label", "prediction"), [(0, 0.0), (1, 1.0)]
    )


def test_product_views_can_be_queried_by_name(spark, data_dir):
    row_counts = dict(
        products.product_price_views(spark, data_dir)
        .groupBy("view_name")
        .count()
        .collect()
    )
    assert spark.sql("SELECT count(*) FROM top_ten_products").first()[0] == 10
    assert_rows_equal(
        spark.table("product_counts"),
        [(row_counts["current"], row_counts["discontinued"])],
    )


def test_line_totals_are_sorted_descending_with_nulls_first(spark, data_dir):
    rows = orders.order_line_totals(spark, data_dir).collect()
    totals = [math.inf if row.line_total is None else row.line_total for row in rows]
    assert totals[0] == math.inf and totals == sorted(totals, reverse=True)


def test_shares_are_null_without_order_lines(spark, folder_of):
    shares_df = products.product_order_shares(
        spark, folder_of(part=[(1, "a")], lineitem=[])
    )
    assert_rows_equal(shares_df, [("a", 0, None, None)])
