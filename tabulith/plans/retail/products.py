"""Reports on product lists, stock levels, category rankings and each product's share of line items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
)

from tabulith.functions.numeric import is_finite, rounded_quotient
from tabulith.operators.constraints import count_by_key
from tabulith.operators.joins import join_group_summary
from tabulith.operators.ordering import rank_small_table
from tabulith.operators.reshape import union_by_name
from tabulith.sources.tables import read_table, read_tables

# Price thresholds and discontinued categories that define the product lists.
CHEAP_PRICE_THRESHOLD = 920
MID_PRICE_RANGE = (915, 925)
DISCONTINUED_TYPES = ("PROMO", "ECONOMY")


def build_product_lists(part: DataFrame) -> dict[str, DataFrame]:
    """Build the product lists, keyed by name. A product may appear in more than one."""
    price = col("p_retailprice")
    priced_products = part.where(is_finite(price))
    is_discontinued = col("p_type").isin(*DISCONTINUED_TYPES)
    product_lists = {
        "cheap": priced_products.where(price < CHEAP_PRICE_THRESHOLD),
        "mid_range": priced_products.where(
            (price > MID_PRICE_RANGE[0]) & (price < MID_PRICE_RANGE[1])
        ),
        "above_average": priced_products.where(
            price - priced_products.agg(avg(price)).scalar() > 1e-9
        ),
        "top_ten": priced_products.orderBy(price.desc(), "p_partkey").limit(10),
        "current": part.where(~is_discontinued),
        "discontinued": part.where(is_discontinued),
    }
    return {
        name: df.select("p_partkey", "p_name", "p_retailprice")
        for name, df in product_lists.items()
    }


def publish_product_views(part: DataFrame) -> dict[str, DataFrame]:
    """Register each product list as the temporary view ``<name>_products``, and return the lists.

    Also registers ``product_counts``, which holds the counts of current and discontinued products.
    """
    product_lists = build_product_lists(part)
    for name, df in product_lists.items():
        df.createOrReplaceTempView(f"{name}_products")
    is_discontinued = col("p_type").isin(*DISCONTINUED_TYPES)
    counts = part.agg(
        count_if(~is_discontinued).alias("current_products"),
        count_if(is_discontinued).alias("discontinued_products"),
    )
    counts.createOrReplaceTempView("product_counts")
    return product_lists


def _percentage(numerator: Column, denominator: Column) -> Column:
    basis_points = rounded_quotient(
        numerator.cast("decimal(24,0)") * 10_000, denominator
    )
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")


def order_shares(part: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Count line items per product name and compute their percentage of all line items.

    ``total_percentage`` is 100 minus the percentage of line items with no matching product.
    """
    per_name = (
        part.join(
            count_by_key(lineitem, ["l_partkey"]),
            col("p_partkey") == col("l_partkey"),
            "left",
        )
        .groupBy("p_name")
        .agg(coalesce(F.sum("row_count"), lit(0)).alias("line_count"))
    )
    total_lines = lineitem.agg(count("*")).scalar()
    return join_group_summary(
        per_name, per_name.agg(F.sum("line_count").alias("known_lines"))
    ).select(
        "p_name",
        "line_count",
        _percentage(col("line_count"), total_lines).alias("percentage"),
        _percentage(col("known_lines"), total_lines).alias("total_percentage"),
    )


def paginate_categories(
    part: DataFrame,
    offset: int = 1,
    limit: int = 3,
    min_price: float = 10,
    min_products: int = 8,
) -> DataFrame:
    """Return a page of categories with at least ``min_products`` named products above ``min_price``, highest price first."""
    price = col("p_retailprice")
    cents = (price.cast("decimal(25,2)") * 100).cast("decimal(25,0)")
    page = (
        part.where(is_finite(price) & (price > min_price))
        .groupBy("p_type")
        .agg(
            F.max(price).alias("max_price"),
            (rounded_quotient(F.sum(cents), count("*")) / 100).alias("mean_price"),
            count("p_name").alias("named_products"),
        )
        .where(col("named_products") >= min_products)
        .orderBy(desc("max_price"), asc_nulls_last("p_type"))
        .offset(offset)
        .limit(limit)
    )
    ranked = rank_small_table(page, [-col("max_price"), isnull("p_type"), "p_type"])
    return ranked.select((col("place") + offset).alias("place"), *page.columns)


def flag_shortages(stock: DataFrame) -> DataFrame:
    """Flag products with fewer units in stock than on order, with a second flag for those not discontinued."""
    is_short = col("units_in_stock") < col("units_on_order")
    flags = {"is_short": is_short, "is_current_short": is_short & ~col("discontinued")}
    flag_cols = [coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()]
    return stock.select(
        "product_id", "product_name", "units_in_stock", "units_on_order", *flag_cols
    )


def product_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products, flagging those with fewer units in stock than on order."""
    return flag_shortages(read_table(spark, data_dir, "product_stock"))


def product_price_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the product lists as temporary views, and return their union labelled by ``view_name``."""
    product_lists = publish_product_views(read_table(spark, data_dir, "part"))
    return union_by_name(
        df.select(lit(name).alias("view_name"), "*")
        for name, df in product_lists.items()
    )


def product_order_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line item counts and shares per product name, including names that were never ordered."""
    return order_shares(*read_tables(spark, data_dir, "part", "lineitem"))


def category_price_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories ranked second to fourth by maximum price, among those meeting the minimum product count."""
    return paginate_categories(read_table(spark, data_dir, "part"))
