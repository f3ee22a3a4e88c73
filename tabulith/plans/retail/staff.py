"""Load the retailer's employee hierarchy and report each employee's age at hire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from tabulith.plans.retail.load import EMPLOYEES, load_export, read_export
from tabulith.sources.store import Store
from tabulith.sources.workspace import new_scratch_path


def hiring_ages(employees: DataFrame) -> DataFrame:
    """Compute each employee's hire year minus birth year. Dates are not checked for plausibility."""
    age = year("hire_date") - year("birth_date")
    return employees.select(
        "employee_id",
        "last_name",
        "first_name",
        "title_of_courtesy",
        age.alias("hiring_age"),
    )


def run_employee_load(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load ``employees``, enforcing the manager foreign key, and write invalid rows to ``employees_rejected``.

    An employee is rejected if a string exceeds the length limit or their manager does not exist. Rejections
    cascade to direct and indirect reports, with ``cause_id`` identifying the root-cause employee. Reporting
    cycles are allowed. Returns every employee's ``reason`` and ``cause_id``, which are null for loaded rows.
    """
    checked = load_export(EMPLOYEES, input_dir, Store(spark, output_dir)).checked
    return checked.select("employee_id", "reports_to", "reason", "cause_id")


def employee_hierarchy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee hierarchy and return each employee's rejection reason and root cause, if any."""
    return run_employee_load(spark, data_dir, new_scratch_path(spark))


def employee_hiring_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's age at hire, in calendar years."""
    return hiring_ages(read_export(spark, data_dir, EMPLOYEES))
