"""Remove boilerplate lines repeated across a site's pages, such as menus, ads and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from junctura.llm.rows import pack_rows, unpack_rows
from junctura.operators.skew import join_lookup
from junctura.sources.scratch import materialize, work_folder


def remove_boilerplate(
    pages_df: DataFrame, max_share: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Drop lines of ``text`` that appear on more than ``max_share`` of their ``host``'s pages.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their
    content. Lines are trimmed for comparison and counted once per page. Every row is returned
    with its other columns, the cleaned ``text``, ``n_lines`` and ``n_removed``.

    Blank lines and lines at exactly ``max_share`` are kept. Pages with a null host are unchanged.
    A null or empty text has no lines and is unchanged, but counts toward its host's page total.
    Duplicate rows count as separate pages. Empty input produces empty output. Input columns with
    the same name as an output column are overwritten. ``pages_df`` is scanned more than once;
    materialize it first if it is expensive to compute.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    lines = when(col("text") != "", split("text", "\n")).otherwise(F.array())
    packed_df = pack_rows(
        pages_df, host=col("host"), lines=lines, has_text=col("text").isNotNull()
    )
    packed_df = packed_df.withColumn("row", col("row").dropFields("text"))
    hashes_df = _find_boilerplate_hashes(
        packed_df.filter("host IS NOT NULL"), max_share, min_pages
    )
    keep_mask = transform(
        _line_hashes(), lambda h: ~_sorted_array_contains(h, col("common"))
    )
    flagged_df = join_lookup(packed_df, hashes_df, ["host"], "left").withColumn(
        "stays", keep_mask
    )
    content_lines = F.filter("lines", lambda _, index: col("stays")[index])
    output_columns = {
        "text": when(col("has_text"), array_join(content_lines, "\n")),
        "n_lines": size("lines").cast("long"),
        "n_removed": size(array_remove("stays", True)).cast("long"),
    }
    return unpack_rows(flagged_df.withColumns(output_columns), *output_columns)


def _find_boilerplate_hashes(
    pages_df: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return a sorted array of boilerplate line hashes for each host.

    Regardless of a host's page count, the array length is less than its mean lines per page
    divided by ``max_share``.
    """
    with work_folder(pages_df.sparkSession, "boilerplate") as work_dir:
        host_totals_df = pages_df.groupBy("host").agg(expr("count(*) AS host_pages"))
        line_counts_df = (
            pages_df.select(
                "host", explode(array_distinct(_line_hashes())).alias("line")
            )
            .filter("line IS NOT NULL")
            .groupBy("host", "line")
            .agg(expr("count(*) AS pages"))
        )
        line_stats_df = join_lookup(
            materialize(line_counts_df.filter(col("pages") >= min_pages), work_dir),
            materialize(
                host_totals_df.filter(col("host_pages") >= min_pages), work_dir
            ),
            ["host"],
        )
        boilerplate_df = line_stats_df.filter(
            col("pages") / col("host_pages") > max_share
        )
        sorted_hashes = expr("sort_array(collect_list(line)) AS common")
        return materialize(boilerplate_df.groupBy("host").agg(sorted_hashes))


def _line_hashes() -> Column:
    """Hash each trimmed line, returning null for blank lines."""
    trimmed = transform("lines", lambda line: btrim(line, lit(" \t\v\f\r")))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _sorted_array_contains(value: Column, array: Column) -> Column:
    """Binary search an ascending array, avoiding O(n * m) cost for n lines and m hashes."""
    bits = sequence(log2(greatest(array_size(array), lit(1))).cast("int"), lit(0))

    def advance(lower_bound: Column, bit: Column) -> Column:
        candidate = lower_bound + call_function("shiftleft", lit(1), bit)
        return when(get(array, candidate - 1) < value, candidate).otherwise(lower_bound)

    return coalesce(get(array, aggregate(bits, lit(0), advance)) == value, lit(False))
