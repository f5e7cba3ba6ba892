from __future__ import annotations

import gzip
import math
import re
from collections import Counter
from datetime import date
from itertools import pairwise
from random import Random

import pytest

from junctura.jobs import in_degree
from junctura.jobs.run_comparison import compare_saved_runs, gather_history
from junctura.operators.edges import degrees, estimates, parsing, power_law
from junctura.operators.edges.pagerank import CHUNK_EDGES_SETTING, pagerank
from junctura.operators.edges.strong_components import strongly_connected_components
from junctura.operators.edges.triangles import clustering_coefficients
from junctura.session import temporary_settings
from junctura.sources import edge_lists
from junctura.sources.outputs import VersionedFolder
from tests.build import make_df, read_part_lines, write_lines
from tests.compare import rows_moved, collect_sorted_rows

EDGES_SCHEMA = "dataset string, src string, dst string"
DISTRIBUTION_SCHEMA = "dataset string, degree bigint, node_count bigint"


@pytest.fixture(scope="module")
def heavy_tailed():
    rng = Random(1)
    targets = (7 if n % 3 == 0 else int(rng.paretovariate(0.2)) for n in range(30_000))
    edges = [("big", str(rng.randrange(20_000)), str(target)) for target in targets]
    return [*edges, ("tiny", "a", "a"), ("tiny", "a", "a")]


def test_parse_edges_matches_trim_and_split_on_random_lines(spark):
    rng = Random(1)
    lines = [
        "".join(rng.choices("ab#  \t\r\x0b\x00\x1f\xa0", k=n % 9)) for n in range(5000)
    ]
    tokenized_lines = (
        re.split("[ \t-\r]+", line.strip("".join(map(chr, range(33)))))
        for line in lines
    )
    expected = [
        (t[0], t[1])
        for t in tokenized_lines
        if len(t) >= 2 and not t[0].startswith("#")
    ]
    edges_df = parsing.parse_edges(
        make_df(spark, "line_text string", [(line,) for line in lines])
    )
    assert collect_sorted_rows(edges_df.select("src", "dst")) == sorted(expected)


def test_line_fit_recovers_exact_power_law(spark):
    distribution_df = make_df(
        spark,
        DISTRIBUTION_SCHEMA,
        [("g", 2**k, 4 ** (6 - k)) for k in range(7)] + [("g", 0, 5)],
    )
    (fit,) = power_law.fit_lines(distribution_df).collect()
    assert (fit.points, fit.slope, fit.intercept) == pytest.approx(
        (7, -2, math.log10(4096))
    )
    curve = collect_sorted_rows(
        power_law.trend_curve(power_law.fit_lines(distribution_df), points=3)
    )
    assert [value for row in curve for value in row[2:]] == pytest.approx(
        [1, 4096, 8, 64, 64, 1]
    )


def test_tail_fit_recovers_exponent_regardless_of_block_size(spark):
    flat_head = [("g", degree, 50_000) for degree in range(1, 10)]
    tail = [("g", degree, round(1e9 * degree**-3.0)) for degree in range(10, 600)]
    distribution_df = make_df(spark, DISTRIBUTION_SCHEMA, flat_head + tail)
    (single_block_fit,), (multi_block_fit,) = (
        power_law.fit_tail(distribution_df, block_size=n).collect() for n in (1024, 7)
    )
    assert single_block_fit == multi_block_fit
    assert (
        single_block_fit.min_degree >= 10
        and single_block_fit.alpha == pytest.approx(3, abs=0.05)
    )


def test_graph_size_estimates_are_within_five_percent(spark, heavy_tailed):
    sizes = collect_sorted_rows(
        estimates.estimate_graph_size(make_df(spark, EDGES_SCHEMA, heavy_tailed))
    )
    assert len(sizes) == 2
    for graph, total_edges, *estimated_counts in sizes:
        edges = [(src, dst) for dataset, src, dst in heavy_tailed if dataset == graph]
        exact_sets = [
            {dst for _, dst in edges},
            {node for edge in edges for node in edge},
            set(edges),
        ]
        assert total_edges == len(edges)
        assert estimated_counts == pytest.approx(
            [len(values) for values in exact_sets], rel=0.05
        )


def test_hubs_are_exactly_the_nodes_receiving_at_least_one_percent_of_edges(
    spark, heavy_tailed
):
    edge_counts = Counter(dataset for dataset, _, _ in heavy_tailed)
    in_degrees = Counter((dataset, dst) for dataset, _, dst in heavy_tailed)
    expected = [
        (*key, edge_counts[key[0]], n)
        for key, n in in_degrees.items()
        if 100 * n >= edge_counts[key[0]]
    ]
    assert collect_sorted_rows(
        estimates.hub_nodes(make_df(spark, EDGES_SCHEMA, heavy_tailed))
    ) == sorted(expected)


def test_degree_quantiles_match_nearest_rank(spark, heavy_tailed):
    nodes = degrees.in_degrees(make_df(spark, EDGES_SCHEMA, heavy_tailed))
    distribution_df = degrees.degree_distribution(nodes)
    quantiles = collect_sorted_rows(estimates.degree_quantiles(distribution_df))
    assert len(quantiles) == 8
    for graph, per_mille, nodes, degree in quantiles:
        sorted_degrees = sorted(
            Counter(
                dst for dataset, _, dst in heavy_tailed if dataset == graph
            ).values()
        )
        assert (nodes, degree) == (
            len(sorted_degrees),
            sorted_degrees[math.ceil(per_mille * nodes / 1000) - 1],
        )


def test_pagerank_matches_reference_power_iteration(spark):
    edges = [tuple(pair) for pair in ["ab", "ab", "ac", "cc", "ca", "da", "ce", "fe"]]
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys("abcdef", 1 / 6)
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degree
        )
        contributions = dict.fromkeys(scores, dangling_mass / 6)
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {node: 0.3 / 6 + 0.7 * value for node, value in contributions.items()}
    ranks_df = pagerank(
        make_df(spark, EDGES_SCHEMA, [("g", *edge) for edge in edges]), 7, damping=0.7
    )
    assert {row.node: row.score for row in ranks_df.collect()} == pytest.approx(scores)


@pytest.mark.parametrize(
    "line_format", [edge_lists.TSV_LINE_FORMAT, edge_lists.TUPLE_LINE_FORMAT]
)
def test_distributions_are_written_in_numeric_order_and_round_trip(
    spark, tmp_path, line_format
):
    rows = [
        (dataset, degree, 500 - degree)
        for dataset in ("", "01", "a/b")
        for degree in range(1, 300)
    ]
    shuffled_df = make_df(
        spark, DISTRIBUTION_SCHEMA, Random(1).sample(rows, len(rows))
    ).repartition(3)
    edge_lists.write_distribution(shuffled_df, str(tmp_path / "out"), line_format)
    expected = [line_format % (degree, 500 - degree) for degree in range(1, 300)]
    assert read_part_lines(tmp_path / "out/dataset=01") == expected
    assert (
        collect_sorted_rows(in_degree.read_distribution(spark, str(tmp_path / "out")))
        == rows
    )


def test_distribution_job_reads_files_and_replaces_output(spark, tmp_path):
    nodes_dir = str(tmp_path / "nodes")
    output_dir = str(tmp_path / "final")
    first_path = write_lines(
        tmp_path / "in/one.txt", ["# from to", "a\tb", "c b x", "b 01"], end="\r\n"
    )
    (tmp_path / "in/two.txt.gz").write_bytes(gzip.compress(b"d b\nd 1"))
    saved_df = in_degree.save_distributions(
        spark, str(tmp_path / "in"), nodes_dir, output_dir, "g"
    )
    assert collect_sorted_rows(saved_df) == [("g", 1, 2), ("g", 3, 1)]
    node_lines = read_part_lines(
        f"{VersionedFolder(spark, nodes_dir).current()}/dataset=g"
    )
    assert sorted(node_lines) == ["01\t1", "1\t1", "b\t3"]
    saved_df = in_degree.save_distributions(
        spark, first_path, nodes_dir, output_dir, "h"
    )
    assert collect_sorted_rows(saved_df) == [("h", 1, 1), ("h", 2, 1)]
    assert collect_sorted_rows(
        in_degree.read_distribution(spark, output_dir, "h")
    ) == collect_sorted_rows(saved_df)


def test_jobs_raise_on_invalid_input_without_writing_output(spark, tmp_path):
    missing_path = str(tmp_path / "absent")
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="absent"):
        in_degree.save_distributions(spark, missing_path, output_dir, output_dir)
    with pytest.raises(FileNotFoundError, match="absent"):
        in_degree.summarize_graphs(spark, f"{missing_path}-*.txt", output_dir, "g")
    with pytest.raises(ValueError, match="name"):
        in_degree.summarize_graphs(
            spark, write_lines(tmp_path / "g.txt", ["a b"]), output_dir
        )
    assert not (tmp_path / "out").exists()


def test_summary_records_graph_statistics_and_run_metadata(spark, tmp_path):
    lines = [f"é n{degree}" for degree in range(1, 13) for _ in range(degree)] + ["#"]
    input_path = write_lines(tmp_path / "g.txt", lines)
    output_dir = str(tmp_path / "out")
    (summary,) = in_degree.summarize_graphs(
        spark, input_path, output_dir, "g"
    ).collect()
    assert summary.input_bytes == (tmp_path / "g.txt").stat().st_size
    assert (
        summary.total_edges,
        summary.unique_nodes,
        summary.distribution_entries,
    ) == (78, 12, 12)
    assert [entry.degree for entry in summary.lowest_degrees] == list(range(1, 11))
    assert [entry.node for entry in summary.top_nodes] == [
        "n12",
        "n11",
        "n10",
        "n9",
        "n8",
    ]
    assert (summary.input_path, summary.output_dir) == (input_path, output_dir)
    assert summary.elapsed_seconds > 0
    saved_lines = read_part_lines(f"{output_dir}/version=1/distribution/dataset=g")
    assert saved_lines == [f"({degree}, 1)" for degree in range(1, 13)]
    assert in_degree.read_distribution(spark, output_dir).count() == 12


def test_summary_of_empty_file_has_zero_counts(spark, tmp_path):
    input_path = write_lines(tmp_path / "g.txt", [])
    (summary,) = in_degree.summarize_graphs(
        spark, input_path, str(tmp_path / "out"), "g"
    ).collect()
    assert (summary.dataset, summary.input_bytes, summary.total_edges) == ("g", 0, 0)


def test_merge_deliveries_is_idempotent(spark, tmp_path):
    old_df = make_df(
        spark, "edge_lines", [("g", date(2025, 2, 3), line) for line in ("x a", "x b")]
    )
    new_df = make_df(
        spark, "edge_lines", [("g", date(2025, 2, 10), line) for line in ("y b", "y c")]
    )
    in_degree.merge_deliveries(old_df, str(tmp_path))
    for batch_df in (new_df, new_df, old_df.union(new_df)):
        assert collect_sorted_rows(
            in_degree.merge_deliveries(batch_df, str(tmp_path))
        ) == [
            ("g", "a", 1, 1, "unchanged"),
            ("g", "b", 1, 2, "updated"),
            ("g", "c", 0, 1, "inserted"),
        ]


def test_comparison_job_selects_latest_runs(spark, tmp_path, caplog):
    lines_by_path = {
        "my web/old/output-20250101_000000/part-r-00000": ["1\t99"],
        "my web/old/final-20250102_000000/part-r-00000": ["1\t5", "2\t1", "junk"],
        "my web/old/output-20250103_000000/console.log": ["3 3"],
        "my web/new/output-20250102_000000/part-00000": ["(1, 5)"],
        "my web/new/output-20250102_000000/part-00001": ["(2, 1)"],
        "mail/old/output-20250101_000000/part-r-00000": ["1\t5"],
        "mail/new/output-20250101_000000/part-00000": ["(1, 5)"],
        "mail/new/output-20250102_000000/part-00000": [],
        "other/old/output-20250101_000000/part-r-00000": ["1\t5"],
    }
    for path, lines in lines_by_path.items():
        write_lines(tmp_path / "results" / path, lines)
    comparison = compare_saved_runs(
        spark,
        f"{tmp_path}/results",
        f"{tmp_path}/out",
        ["my web", "mail", "lost"],
        "old",
        "new",
    )
    verdicts = collect_sorted_rows(
        comparison.table.groupBy("dataset", "verdict", "identical").count()
    )
    assert verdicts == [("mail", "N/A", False, 5), ("my web", "YES", True, 5)]
    assert (
        collect_sorted_rows(comparison.without_results) == [("lost",)]
        and "lost" in caplog.text
    )


def test_distribution_job_output_can_be_compared_with_external_baseline(
    spark, tmp_path
):
    write_lines(tmp_path / "results/g/baseline/output-20250101_000000/part-0", ["2 1"])
    write_lines(tmp_path / "results/g/candidate/version=9/part-0", ["7 7"])
    write_lines(tmp_path / "results/g/candidate/output-20200101_000000/part-0", ["7 7"])
    edges_path = write_lines(tmp_path / "g.txt", ["a b", "c b"])
    output_dir = f"{tmp_path}/results/g/candidate"
    in_degree.save_distributions(
        spark, edges_path, f"{tmp_path}/nodes", output_dir, "g"
    )
    (tmp_path / "results/unfinished").mkdir()
    comparison = compare_saved_runs(spark, f"{tmp_path}/results/", f"{tmp_path}/out")
    assert (
        collect_sorted_rows(comparison.table.select("verdict", "identical"))
        == [("YES", True)] * 5
    )
    assert collect_sorted_rows(comparison.without_results) == [("unfinished",)]


@pytest.fixture
def mixed_results(tmp_path):
    lines_by_path = {
        "a+b/baseline/part-r-00000": ["1\t5"],
        "candidate/a+b/output-20250301_000000/part-00000": ["(1, 5)"],
        "a+b/candidate/final-output-20250201_000000/part-00000": [
            "(1, 2)",
            "(1, 3)",
            "(2, 1)",
        ],
        "a+b/candidate/part-00000": [],
        "a+b/candidate/backup/part-00000": ["(9, 9)"],
    }
    for path, lines in lines_by_path.items():
        write_lines(tmp_path / "results" / path, lines)
    return tmp_path / "results"


def test_comparison_supports_all_directory_layouts_without_reading_old_runs(
    spark, tmp_path, mixed_results, caplog
):
    # Intentionally corrupt: reading this file would fail.
    write_lines(
        mixed_results / "a+b/candidate/output-20250101_000000/part-0.gz", ["no gzip"]
    )
    comparison = compare_saved_runs(spark, str(mixed_results), f"{tmp_path}/out")
    assert (
        collect_sorted_rows(comparison.table.select("dataset", "verdict"))
        == [("a+b", "YES")] * 5
    )
    assert (
        collect_sorted_rows(comparison.without_results) == []
        and "backup" in caplog.text
    )


def test_history_reports_changes_between_consecutive_runs(
    spark, tmp_path, mixed_results
):
    for _ in range(2):
        history = gather_history(spark, str(mixed_results), f"{tmp_path}/history")
        assert collect_sorted_rows(history.runs.drop("dataset")) == [
            ("baseline", "", 5, 5, None, None),
            ("candidate", "", 0, 0, None, None),
            ("candidate", "20250201_000000", 6, 7, "", 2),
            ("candidate", "20250301_000000", 5, 5, "20250201_000000", 1),
        ]
        assert (history.pairs.count(), history.skipped.count()) == (5, 1)


def test_scc_handles_long_ring_and_chain_of_cycles(spark):
    ring_edges = [("ring", f"{n}", f"{(n + 1) % 2000}") for n in range(2000)]
    cycle_edges = [
        ("chain", f"{n}{a}", f"{n}{b}") for n in range(8) for a, b in ("ab", "bc", "ca")
    ]
    bridge_edges = [("chain", f"{n}b", f"{n + 1}c") for n in range(8)]
    components_df = strongly_connected_components(
        make_df(spark, EDGES_SCHEMA, ring_edges + cycle_edges + bridge_edges)
    )
    sizes = collect_sorted_rows(
        components_df.groupBy("dataset", "component_id", "component_size").count()
    )
    cycle_components = [("chain", f"{n}a", 3, 3) for n in range(8)]
    assert sizes == [
        *cycle_components,
        ("chain", "8c", 1, 1),
        ("ring", "0", 2000, 2000),
    ]


def random_edges(num_nodes: int, num_edges: int) -> list[tuple]:
    edge_indices = Random(5).sample(range(num_nodes * num_nodes), num_edges)
    return [
        ("g", str(index // num_nodes), str(index % num_nodes)) for index in edge_indices
    ]


def test_scc_does_not_shuffle_giant_component_edges_every_iteration(spark, as_if_large):
    edges = random_edges(2000, 30_000)
    with rows_moved(spark) as rows_by_stage:
        actual = collect_sorted_rows(
            strongly_connected_components(make_df(spark, EDGES_SCHEMA, edges))
        )
    assert actual == sorted(("g", str(node), "0", 2000) for node in range(2000))
    assert sum(rows_by_stage) < 20 * len(edges)


def test_scc_handles_giant_component_exceeding_search_depth(spark, as_if_large):
    long_path = ["0", *(f"far{n}" for n in range(45)), "1"]
    peripheral_edges = [
        ("in", "0"),
        ("1", "out"),
        ("2", "a"),
        ("a", "b"),
        ("b", "a"),
        ("b", "out"),
    ]
    edges = random_edges(10, 80) + [
        ("g", *pair) for pair in [*pairwise(long_path), *peripheral_edges]
    ]
    components_df = strongly_connected_components(make_df(spark, EDGES_SCHEMA, edges))
    sizes = collect_sorted_rows(
        components_df.groupBy("component_id", "component_size").count()
    )
    assert sizes == [("0", 55, 55), ("a", 2, 2), ("in", 1, 1), ("out", 1, 1)]


def test_pagerank_iteration_does_not_shuffle_per_node_or_per_edge_rows(spark):
    edges_df = make_df(spark, EDGES_SCHEMA, random_edges(2000, 30_000))
    shuffle_totals = []
    for iterations in (1, 3):
        with rows_moved(spark) as rows_by_stage:
            assert len(collect_sorted_rows(pagerank(edges_df, iterations))) == 2000
        shuffle_totals.append(sum(rows_by_stage))
    assert shuffle_totals[1] - shuffle_totals[0] < 200


def test_pagerank_handles_star_graph_spanning_multiple_blocks_and_chunks(spark):
    num_leaves, hub_score = 70_000, 1 / 70_001
    for _ in range(3):
        hub_score = (0.15 + 0.85 * (1 - hub_score)) / (num_leaves + 1)
    star_df = spark.range(num_leaves).selectExpr(
        "'g' AS dataset", "'hub' AS src", "string(id) AS dst"
    )
    with temporary_settings(spark, {CHUNK_EDGES_SETTING: "5000"}):
        score_counts = Counter(
            collect_sorted_rows(pagerank(star_df, 3).select("in_degree", "score"))
        )
    assert list(score_counts.values()) == [1, num_leaves]
    assert dict(list(score_counts)) == pytest.approx(
        {0: hub_score, 1: (1 - hub_score) / num_leaves}, rel=1e-9, abs=0
    )


def test_triangle_counting_limits_edge_shuffles(spark, as_if_large):
    clique = [("g", str(src), str(dst)) for src in range(60) for dst in range(src)]
    with rows_moved(spark) as rows_by_stage:
        nodes = collect_sorted_rows(
            clustering_coefficients(make_df(spark, EDGES_SCHEMA, clique))
        )
    assert [node[2:] for node in nodes] == [(59, 59 * 58 // 2, 1.0)] * 60
    assert sum(row_count > len(clique) / 2 for row_count in rows_by_stage) <= 5


@pytest.mark.parametrize("large", [False, True])
def test_triangle_counting_handles_duplicate_edges_self_loops_and_nulls(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("as_if_wide")
    graphs = {
        "g": ["ab", "ab", "ba", "bc", "ca", "cd", "db", "de", "ee", "ff", ("a", None)],
        "h": ["ab", "bc", ("", "c"), (None, None)],
        None: ["ab", "bc", "ca"],
    }
    edges = [
        (dataset, *endpoints)
        for dataset, graph in graphs.items()
        for endpoints in graph
    ]
    assert collect_sorted_rows(
        clustering_coefficients(make_df(spark, EDGES_SCHEMA, edges))
    ) == [
        *((None, node, 2, 0, 0.0) for node in "abc"),
        ("g", "a", 2, 1, 1.0),
        ("g", "b", 3, 2, 2 / 3),
        ("g", "c", 3, 2, 2 / 3),
        ("g", "d", 3, 1, 1 / 3),
        ("g", "e", 1, 0, 0.0),
        ("g", "f", 0, 0, 0.0),
        ("h", None, 0, 0, 0.0),
        *(("h", node, 1, 0, 0.0) for node in ("", "a")),
        *(("h", node, 2, 0, 0.0) for node in "bc"),
    ]
