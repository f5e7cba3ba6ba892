"""Queries over ``run_lines``, the saved output of previous degree distribution runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.operators.edges import power_law, runs
from junctura.sources.tables import read_table

WITH_PAIRS = r"""
WITH output_lines AS (
    SELECT *, regexp_replace(line_text, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS line,
           run_stamp = max(run_stamp) OVER (PARTITION BY dataset, engine_name) AS is_latest
    FROM run_lines WHERE file_name LIKE 'part-%'
), split_lines AS (
    SELECT *, CASE WHEN line LIKE '(%)'
                   THEN [trim(field, ' ') FOR field IN string_split(line[2:-2], ',')]
                   ELSE regexp_split_to_array(line, '[ \t]+') END AS fields
    FROM output_lines
), read_lines AS (
    SELECT *, TRY_CAST(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS degree,
           TRY_CAST(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS BIGINT) AS node_count,
           degree IS NOT NULL AND node_count IS NOT NULL AS is_pair
    FROM split_lines
), pairs AS (
    SELECT dataset, engine_name, run_stamp, degree, node_count
    FROM read_lines WHERE is_latest AND is_pair
), baseline AS (
    SELECT dataset, degree, node_count FROM pairs WHERE engine_name = 'baseline'
), candidate AS (
    SELECT dataset, degree, node_count FROM pairs WHERE engine_name = 'candidate'
)"""


def saved_run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all saved runs with their parsed and skipped line counts, flagging the latest runs."""
    return runs.run_catalog(read_table(spark, data_dir, "run_lines"))


SAVED_RUN_CATALOG_SQL = f"""{WITH_PAIRS}
SELECT dataset, engine_name, run_stamp, count(DISTINCT file_name) AS output_files,
       count(*) FILTER (is_pair) AS pair_lines, count(*) FILTER (NOT is_pair) AS skipped_lines,
       is_latest
FROM read_lines GROUP BY ALL"""


def latest_run_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest run of each graph and engine into a single typed table."""
    return runs.latest_pairs(read_table(spark, data_dir, "run_lines"))


LATEST_RUN_DISTRIBUTION_SQL = f"{WITH_PAIRS} SELECT * FROM pairs"


def run_common_degree_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline and candidate node counts for each degree present in both runs."""
    return runs.common_degree_differences(read_table(spark, data_dir, "run_lines"))


RUN_COMMON_DEGREE_DIFF_SQL = f"""{WITH_PAIRS}
SELECT *, max(abs(difference)) OVER (PARTITION BY dataset) AS max_abs_difference,
       avg(abs(difference)) OVER (PARTITION BY dataset) AS mean_abs_difference
FROM (SELECT dataset, degree, min(b.node_count) - min(c.node_count) AS difference
      FROM baseline b JOIN candidate c USING (dataset, degree) GROUP BY ALL)"""


def run_pair_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines that are missing, changed or duplicated between baseline and candidate runs."""
    return runs.pair_mismatches(read_table(spark, data_dir, "run_lines"))


RUN_PAIR_MISMATCHES_SQL = f"""{WITH_PAIRS}
SELECT dataset, degree, node_count, count(*) FILTER (engine_name = 'baseline') AS baseline_lines,
       count(*) FILTER (engine_name = 'candidate') AS candidate_lines
FROM pairs
WHERE dataset IN (SELECT dataset FROM baseline INTERSECT SELECT dataset FROM candidate)
GROUP BY ALL HAVING baseline_lines <> candidate_lines"""


def power_law_curve(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Compute the power-law trend line of each graph's latest saved distribution."""
    fits = power_law.fit_lines(latest_run_distribution(spark, data_dir), "engine_name")
    return power_law.trend_curve(runs.select_preferred_engine(fits), points)


POWER_LAW_CURVE_SQL = f"""{WITH_PAIRS}, fits AS (
    SELECT dataset, log10(min(degree)) AS low, log10(max(degree)) AS high,
           regr_slope(log10(node_count), log10(degree)) AS slope,
           regr_intercept(log10(node_count), log10(degree)) AS intercept
    FROM (FROM baseline UNION ALL FROM candidate ANTI JOIN baseline USING (dataset))
    WHERE degree > 0 AND node_count > 0 GROUP BY dataset HAVING count(DISTINCT degree) >= 2
)
SELECT dataset, point_no::INT AS point_no, pow(10, low + (high - low) * point_no / 49) AS x,
       pow(10, intercept) * pow(x, slope) AS y
FROM (SELECT *, unnest(range(50)) AS point_no FROM fits)"""
