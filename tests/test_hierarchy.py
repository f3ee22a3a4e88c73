"""Tests for self-referencing foreign keys: chains, cycles, nulls and a skewed parent key covering a third of all rows."""

import random

import pytest

from tabulith.operators import joins
from tabulith.operators.constraints import ConstraintError
from tabulith.operators.hierarchy import find_roots
from tabulith.plans.retail import load, staff
from tests.comparing import assert_query_matches_its_sql, assert_rows_equal

OVERLONG_TEXT = "x" * 101


def find_root_and_depth(parents: dict[int, int], node: int) -> tuple:
    visited = set()
    while node in parents and node not in visited:
        visited.add(node)
        node = parents[node]
    return (None, None) if node in parents else (node, len(visited))


def test_roots_match_reference_traversal_with_skewed_parent_and_no_broadcast(
    table, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    parents = {
        node: 1 if node % 3 == 0 else rng.randrange(16_000) for node in range(15_000)
    }
    parents |= {-node: -node - 1 for node in range(1, 130)}
    parents |= {20_000 + node: 20_000 + (node + 1) % 7 for node in range(40)} | {
        30_000: 30_000
    }
    roots_df = find_roots(table(list(parents.items()), "node bigint, parent bigint"))
    assert_rows_equal(
        roots_df, [(node, *find_root_and_depth(parents, node)) for node in parents]
    )


def test_deep_sample_hierarchy_matches_reference_sql(spark, larger_dir):
    assert_query_matches_its_sql(spark, staff.employee_hierarchy_load, larger_dir)


def test_employee_load_cascades_rejections_and_is_idempotent(spark, folder_of, store):
    cases = [
        (1, None, None, None, None),
        (2, 1, OVERLONG_TEXT, "too_long", 2),
        (3, 2, None, "rejected_manager", 2),
        (4, 3, OVERLONG_TEXT, "too_long", 4),
        (0, 4, None, "rejected_manager", 4),
        (10, 99, None, "unknown_manager", 10),
        (11, 10, None, "rejected_manager", 10),
        (12, 99, OVERLONG_TEXT, "too_long", 12),
        (20, 20, OVERLONG_TEXT[1:], None, None),
        (30, 31, None, None, None),
        (31, 30, None, None, None),
        (32, 31, None, None, None),
        (40, 41, None, "rejected_manager", 42),
        (41, 42, None, "rejected_manager", 42),
        (42, 40, OVERLONG_TEXT, "too_long", 42),
    ]
    input_dir = folder_of(
        employees=[
            dict(zip(["employee_id", "reports_to", "job_title"], case))
            for case in cases
        ]
    )
    for _ in range(2):
        result_df = staff.run_employee_load(spark, input_dir, store.root)
    assert_rows_equal(result_df, [case[:2] + case[3:] for case in cases])
    assert (
        store.read("employees").dtypes
        == load.read_export(spark, input_dir, load.EMPLOYEES).dtypes
    )
    assert_rows_equal(
        store.read("employees").select("employee_id"),
        [(1,), (20,), (30,), (31,), (32,)],
    )
    assert_rows_equal(
        store.read("employees_rejected").select(*result_df.columns),
        result_df.dropna(subset="reason").collect(),
    )


def test_bulk_load_reconciles_row_counts_for_self_referencing_csv(
    spark, tmp_path, store
):
    header = "employee_id,last_name,first_name,job_title,title_of_courtesy,birth_date,hire_date,reports_to"
    lines = [
        f"{employee_id},a,b,c,d,1980-02-29,NULL,{manager_id}"
        for employee_id, manager_id in [(1, "NULL"), (2, 1), (3, 9), (4, 3)]
    ]
    (tmp_path / "employees.csv").write_text("\n".join([header, *lines]))
    assert_rows_equal(
        load.run_bulk_load(spark, str(tmp_path), store.root, [load.EMPLOYEES]),
        [("employees", 4, 2, 2, 3, 8)],
    )


def test_empty_input_loads_no_rows_and_duplicate_id_raises(spark, folder_of):
    assert staff.employee_hierarchy_load(spark, folder_of(employees=[])).collect() == []
    with pytest.raises(ConstraintError):
        staff.employee_hierarchy_load(spark, folder_of(employees=[(1,), (1,)]))
