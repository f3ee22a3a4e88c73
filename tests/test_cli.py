"""Tests for the command-line interface."""

import pytest

from tabulith import cli


def test_run_and_query_commands_write_output_tables(data_dir, store, capsys):
    cli.main(["run", "aisle_revenue", data_dir, store.root])
    cli.main(["query", "survival_rate_by_class", data_dir, "--save", store.root])
    assert "occupied_minutes" in capsys.readouterr().out
    assert store.has("aisle_revenue") and store.has("survival_rate_by_class")


@pytest.mark.parametrize(
    "arguments",
    [["query", "unknown", "in"], ["run", "aisle_revenue", "in", "out", "--run-id=1"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
