"""Reports on orders and line items. Line items are joined only to tables with unique keys, avoiding fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    desc_nulls_first,
    isnotnull,
    lit,
    product,
    sort_array,
    struct,
    when,
    year,
)

from tabulith.functions.numeric import finite
from tabulith.operators.joins import join_lookups
from tabulith.sources.tables import read_table, read_tables
from tabulith.sources.workspace import checkpoint

RETURNED_FLAG = "R"

# Sentinel for null line numbers that sorts after every 32-bit value.
_NULL_LINE_NUMBER = 2**31


def count_orders(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's order count and largest order value; ``is_top`` flags the most frequent buyer."""
    per_customer = orders.groupBy(col("o_custkey").alias("c_custkey")).agg(
        count("*").alias("order_count"),
        F.max(finite("o_totalprice")).alias("largest_order"),
    )
    buyers = customer.select("c_custkey", "c_name").join(per_customer, "c_custkey")
    top_buyer = (
        buyers.orderBy(desc("order_count"), "c_custkey").limit(1).select("c_custkey")
    )
    return buyers.withColumn("is_top", col("c_custkey") == top_buyer.scalar())


def line_totals(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    part: DataFrame,
    supplier: DataFrame,
) -> DataFrame:
    """Return line items with customer, supplier and total (list price times quantity), descending with nulls first."""
    customer_lookup = {"o_custkey": customer.select("c_custkey", "c_name")}
    lookups = {
        "l_partkey": part.select("p_partkey", "p_retailprice"),
        "l_suppkey": supplier.select("s_suppkey", "s_name"),
        "l_orderkey": join_lookups(
            orders.select("o_orderkey", "o_custkey"), customer_lookup, "inner"
        ).select("o_orderkey", "c_name"),
    }
    lines = join_lookups(
        lineitem.select(*lookups, "l_linenumber", "l_quantity"), lookups, "left"
    )
    line_total = (finite("p_retailprice") * finite("l_quantity")).alias("line_total")
    # Checkpoint the joins because a sort scans its input twice. The extra sort keys avoid skew on common totals.
    totals = checkpoint(
        lines.select(
            "l_orderkey", "l_linenumber", "l_partkey", "c_name", "s_name", line_total
        )
    )
    return totals.orderBy(
        desc_nulls_first("line_total"), "l_orderkey", "l_linenumber", "l_partkey"
    )


def find_early_shipments(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Find unreturned line items shipped before their order date, with the gap in calendar years and days."""
    order_date = col("o_orderdate").cast("date")
    ship_date = col("l_shipdate").cast("date")
    unreturned = lineitem.where(col("l_returnflag") != RETURNED_FLAG).select(
        "l_orderkey", "l_linenumber", "l_shipdate"
    )
    return (
        join_lookups(
            unreturned,
            {"l_orderkey": orders.select("o_orderkey", "o_orderdate")},
            "inner",
        )
        .where(col("l_shipdate") < col("o_orderdate"))
        .select(
            "l_orderkey",
            "l_linenumber",
            (year(order_date) - year(ship_date)).alias("year_gap"),
            datediff(order_date, ship_date).alias("day_gap"),
        )
    )


def aggregate_order_lines(lineitem: DataFrame) -> DataFrame:
    """Return each order's distinct supplier keys in line order, the even keys, and its discount factor product.

    Line items are pre-aggregated by supplier, so ``collect_list`` buffers only the entries it returns.
    """
    per_supplier = lineitem.groupBy("l_orderkey", "l_suppkey").agg(
        F.min(coalesce("l_linenumber", lit(_NULL_LINE_NUMBER))).alias("first_line"),
        product(1 - finite("l_discount")).alias("factor"),
    )
    first_occurrence = when(isnotnull("l_suppkey"), struct("first_line", "l_suppkey"))
    per_order = per_supplier.groupBy("l_orderkey").agg(
        sort_array(collect_list(first_occurrence))["l_suppkey"].alias("suppliers"),
        coalesce(product("factor"), lit(1.0)).alias("discount_factor"),
    )
    even_suppliers = F.filter("suppliers", lambda key: key % 2 == 0)
    return per_order.select(
        "l_orderkey",
        "suppliers",
        even_suppliers.alias("even_suppliers"),
        "discount_factor",
    )


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per customer, flagging the customer with the most orders."""
    return count_orders(*read_tables(spark, data_dir, "customer", "orders"))


def order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line item with its customer, supplier and undiscounted total, sorted by total descending."""
    return line_totals(
        *read_tables(
            spark, data_dir, "lineitem", "orders", "customer", "part", "supplier"
        )
    )


def lines_shipped_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items shipped before their order date, which indicates a data quality issue."""
    return find_early_shipments(*read_tables(spark, data_dir, "lineitem", "orders"))


def order_line_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's line items into supplier arrays and a combined discount factor."""
    return aggregate_order_lines(read_table(spark, data_dir, "lineitem"))
