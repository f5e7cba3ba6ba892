from __future__ import annotations

import pytest

from junctura.cli import main
from junctura.plans.catalog import QUERIES
from tests.build import write_lines


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_list_command_prints_one_line_per_query(run):
    assert len(run("list").splitlines()) == len(QUERIES)


def test_query_command_saves_result_as_parquet(spark, run, generated_dir, tmp_path):
    run("--save", tmp_path / "out", "query", "top_in_degree_nodes", generated_dir)
    assert "in_degree" in spark.read.parquet(str(tmp_path / "out")).columns


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("summarize", tmp_path / "absent", tmp_path / "out")
    assert "not found" in capsys.readouterr().err


def test_in_degree_command_computes_distribution_from_edge_list(run, tmp_path):
    edges_path = write_lines(tmp_path / "g.txt", ["a b", "c b"])
    assert "|g|2|1|" in run(
        "in-degree", edges_path, tmp_path / "n", tmp_path / "d", "--dataset", "g"
    )
