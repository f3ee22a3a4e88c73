"""Bulk-load the retail CSV exports with constraint checks, and audit key integrity in loaded tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from tabulith.operators.constraints import (
    conform_to_schema,
    enforce_self_reference,
    first_violated_rule,
    flag_orphans,
    count_by_key,
    find_orphaned_keys,
    require_primary_key,
    too_long,
)
from tabulith.operators.reshape import literal_table, union_by_name
from tabulith.session import run_concurrently, clone_session
from tabulith.sources.files import read_csv
from tabulith.sources.folders import path_exists
from tabulith.sources.schemas import INPUT_SCHEMAS
from tabulith.sources.store import Store
from tabulith.sources.tables import read_table, read_tables
from tabulith.sources.workspace import stage

NULL_TOKEN = "NULL"
MAX_TEXT_LENGTH = 100
SUMMARY_SCHEMA = """
    table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint, null_cells bigint,
    text_length bigint"""


@dataclass(frozen=True)
class Export:
    """Definition of an exported table. ``parents`` maps each foreign key to the table it references.

    ``self_reference`` holds a self-referencing foreign key column and a label for the referenced row.
    """

    name: str
    schema: str
    primary_key: str | None = None
    parents: Mapping[str, "Export"] = field(default_factory=dict)
    self_reference: tuple[str, str] | None = None

    @property
    def depth(self) -> int:
        """The number of dependency levels that must be loaded before this table."""
        return max((parent.depth + 1 for parent in self.parents.values()), default=0)


class LoadResult(NamedTuple):
    """An export's rows with their rejection ``reason`` (``checked``) and its ``load_summary`` row (``account``)."""

    checked: DataFrame
    account: DataFrame


def _define_export(name: str, primary_key: str | None, **parents: Export) -> Export:
    return Export(name, INPUT_SCHEMAS[name], primary_key, parents)


REGION = _define_export("region", "r_regionkey")
NATION = _define_export("nation", "n_nationkey", n_regionkey=REGION)
CUSTOMER = _define_export("customer", "c_custkey", c_nationkey=NATION)
SUPPLIER = _define_export("supplier", "s_suppkey", s_nationkey=NATION)
PART = _define_export("part", "p_partkey")
ORDERS = _define_export("orders", "o_orderkey", o_custkey=CUSTOMER)
LINEITEM = _define_export(
    "lineitem", None, l_orderkey=ORDERS, l_partkey=PART, l_suppkey=SUPPLIER
)
RETAIL_EXPORTS = (REGION, NATION, CUSTOMER, SUPPLIER, PART, ORDERS, LINEITEM)
EMPLOYEES = Export(
    "employees",
    INPUT_SCHEMAS["employees"],
    "employee_id",
    self_reference=("reports_to", "manager"),
)


def _string_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def _with_rejection_reason(rows: DataFrame, export: Export, store: Store) -> DataFrame:
    """Add each row's rejection ``reason``, validating foreign keys against the loaded parent tables."""
    rules = {
        "too_long": too_long(dict.fromkeys(_string_columns(rows), MAX_TEXT_LENGTH))
    }
    rules |= {
        f"unknown_{column}": col(f"unknown_{column}") for column in export.parents
    }
    parent_keys = {
        column: store.read(parent.name).select(parent.primary_key)
        for column, parent in export.parents.items()
    }
    checked = flag_orphans(rows, parent_keys).select(
        *rows.columns, first_violated_rule(rules).alias("reason")
    )
    if export.self_reference is None:
        return checked
    return enforce_self_reference(checked, export.primary_key, *export.self_reference)


def _load_summary_aggregates(checked: DataFrame) -> list[Column]:
    """Return the aggregate expressions for ``SUMMARY_SCHEMA``, in schema order."""
    data_df = checked.drop("reason", "cause_id")
    is_valid = isnull("reason")
    null_count = sum(isnull(column).cast("bigint") for column in data_df.columns)
    text_length = length(concat_ws("", *_string_columns(data_df)))
    return [
        count("*").alias("rows_read"),
        count_if(is_valid).alias("rows_loaded"),
        count("reason").alias("rows_rejected"),
        coalesce(F.sum(when(is_valid, null_count)), lit(0)).alias("null_cells"),
        coalesce(F.sum(when(is_valid, text_length)), lit(0)).alias("text_length"),
    ]


def read_export(spark: SparkSession, data_dir: str, export: Export) -> DataFrame:
    """Read the declared columns from ``<name>.csv`` using ``NULL_TOKEN``, falling back to the table ``<name>``."""
    path = f"{data_dir}/{export.name}.csv"
    if path_exists(spark, path):
        return read_csv(spark, path, export.schema, nullValue=NULL_TOKEN)
    return conform_to_schema(read_table(spark, data_dir, export.name), export.schema)


def load_export(export: Export, input_dir: str, store: Store) -> LoadResult:
    """Load an export's valid rows into ``<name>`` and its invalid rows into ``<name>_rejected``.

    A corrupt file, a type mismatch or a primary key violation fails the load and leaves both tables
    unchanged. Metrics are collected during the write, so the rows are scanned again only if some
    were rejected.
    """
    spark = clone_session(store.spark)
    rows = stage(read_export(spark, input_dir, export))
    if export.primary_key is not None:
        require_primary_key(rows, export.primary_key, export.name)
    checked = _with_rejection_reason(rows, export, Store(spark, store.root))

    observation = Observation()
    observed = checked.observe(observation, *_load_summary_aggregates(checked))
    loaded = store.replace(
        export.name, observed.where(isnull("reason")).select(*rows.columns)
    )
    metrics = observation.get
    rejected = (
        checked.where(isnotnull("reason"))
        if metrics["rows_rejected"]
        else checked.limit(0)
    )
    rejected_tables = store.replace_all({f"{export.name}_rejected": rejected})
    summary = literal_table(
        store.spark, [(export.name, *metrics.values())], SUMMARY_SCHEMA
    )
    return LoadResult(union_by_name([loaded, *rejected_tables.values()]), summary)


def run_bulk_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    exports: Sequence[Export] = RETAIL_EXPORTS,
) -> DataFrame:
    """Load CSV exports with header rows into their tables in dependency order, and write ``load_summary``.

    A row is rejected if a string exceeds the length limit or a foreign key references a row that was not
    loaded, so rejections cascade to child tables. Tables are overwritten, so the load is idempotent.
    """
    store = Store(spark, output_dir)
    summaries: list[DataFrame] = []
    for depth in sorted({export.depth for export in exports}):
        exports_at_depth = [export for export in exports if export.depth == depth]
        results = run_concurrently(
            spark,
            lambda export: load_export(export, input_dir, store),
            exports_at_depth,
        )
        summaries += [result.account for result in results]
    return store.replace("load_summary", union_by_name(summaries))


def audit_keys(
    customer: DataFrame,
    supplier: DataFrame,
    part: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
) -> DataFrame:
    """Return one row per failed check and offending key, with the number of rows that have that key."""
    is_null_line = isnull("l_linenumber")
    invalid_lines = (
        count_by_key(lineitem, ["l_orderkey", "l_linenumber"])
        .where(is_null_line | (col("row_count") > 1))
        .select(
            when(is_null_line, "null_line")
            .otherwise("repeated_line")
            .alias("check_name"),
            concat_ws("/", "l_orderkey", "l_linenumber").alias("key_text"),
            "row_count",
        )
    )
    foreign_keys = {
        "order_customer": (orders, "o_custkey", customer.select("c_custkey")),
        "line_order": (lineitem, "l_orderkey", orders.select("o_orderkey")),
        "line_part": (lineitem, "l_partkey", part.select("p_partkey")),
        "line_supplier": (lineitem, "l_suppkey", supplier.select("s_suppkey")),
    }
    orphans = [
        find_orphaned_keys(child, column, parent_keys).select(
            lit(check).alias("check_name"),
            col(column).cast("string").alias("key_text"),
            "row_count",
        )
        for check, (child, column, parent_keys) in foreign_keys.items()
    ]
    return union_by_name([invalid_lines, *orphans])


def retail_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate or null line numbers and orphaned foreign keys. The result is empty if all checks pass."""
    return audit_keys(
        *read_tables(
            spark, data_dir, "customer", "supplier", "part", "orders", "lineitem"
        )
    )
