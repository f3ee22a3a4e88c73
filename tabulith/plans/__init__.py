"""Batch jobs, organised into one package per domain.

Each package has three layers. *Transformations* take and return DataFrames. *Queries* take
``(spark, data_dir)`` and return one result table. *Jobs*, named ``run_...``, take
``(spark, input_dir, output_dir)``, publish their tables to a ``Store`` and return the main one.
A query that wraps a job writes the job's output to the session's shared directory.

Where a query can be expressed in plain SQL, the package's ``sql`` directory contains an equivalent
DuckDB statement, and the tests compare the two results.
"""

import re
from importlib import resources


def expected_sql(package: str, name: str) -> str:
    """Load a package's ``sql/<name>.sql``, expanding each ``${other}`` to ``sql/<other>.sql`` as a subquery."""
    template = (
        resources.files(package)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(package, match[1])})", template
    )
