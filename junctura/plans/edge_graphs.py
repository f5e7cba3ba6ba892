"""Queries over ``edge_lines``, the raw edge-list text of directed graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from junctura.jobs import in_degree
from junctura.operators.edges import degrees, estimates, parsing, power_law, triangles
from junctura.operators.edges.pagerank import pagerank
from junctura.operators.edges.strong_components import strongly_connected_components
from junctura.sources.scratch import scratch_path
from junctura.sources.tables import read_table

WITH_EDGES = r"""
WITH split_lines AS (
    SELECT *, regexp_split_to_array(
        regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\t-\r ]+') AS tokens
    FROM edge_lines
), edges AS (
    SELECT dataset, file_date, tokens[1] AS src, tokens[2] AS dst
    FROM split_lines WHERE len(tokens) >= 2 AND tokens[1] NOT LIKE '#%'
), in_degrees AS (
    SELECT dataset, dst AS node, count(*) AS in_degree FROM edges GROUP BY ALL
), distribution AS (
    SELECT dataset, in_degree AS degree, count(*) AS node_count FROM in_degrees GROUP BY ALL
), both_degrees AS (
    SELECT dataset, node, sum(incoming)::BIGINT AS in_degree, sum(outgoing)::BIGINT AS out_degree
    FROM (SELECT dataset, dst AS node, 1 AS incoming, 0 AS outgoing FROM edges
          UNION ALL SELECT dataset, src, 0, 1 FROM edges)
    GROUP BY ALL
)"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_edges(_lines(spark, data_dir))


def _distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.degree_distribution(node_in_degree(spark, data_dir))


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree distribution of each graph, sorted by ascending degree."""
    return _distribution(spark, data_dir).orderBy("dataset", "degree")


IN_DEGREE_DISTRIBUTION_SQL = f"{WITH_EDGES} SELECT * FROM distribution"


def edge_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse edge-list text, save it as a reusable edge table and read it back."""
    return in_degree.save_edge_table(
        _lines(spark, data_dir), scratch_path(spark, "edges")
    )


EDGE_LIST_PARSE_SQL = f"{WITH_EDGES} SELECT dataset, src, dst FROM edges"


def edge_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all input lines by edge type or skip reason."""
    return parsing.audit_lines(_lines(spark, data_dir))


EDGE_LINE_AUDIT_SQL = f"""{WITH_EDGES}
SELECT dataset,
       CASE WHEN tokens = [''] THEN 'blank'
            WHEN line_text LIKE '#%' THEN 'comment'
            WHEN tokens[1] LIKE '#%' THEN 'indented_comment'
            WHEN len(tokens) = 1 THEN 'one_token'
            WHEN tokens[1] = tokens[2] THEN 'self_loop'
            WHEN len(tokens) > 2 THEN 'edge_with_extras'
            ELSE 'edge' END AS line_kind,
       count(*) AS line_count
FROM split_lines GROUP BY ALL"""


def node_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree of every node with at least one incoming edge."""
    return degrees.in_degrees(_read_edges(spark, data_dir))


NODE_IN_DEGREE_SQL = f"{WITH_EDGES} SELECT * FROM in_degrees"


def degree_distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each distribution: node and edge counts, mean and max degree, distinct degrees."""
    node_stats = degrees.aggregate_lines_by_node(_lines(spark, data_dir))
    return degrees.graph_totals(degrees.aggregate_by_degree(node_stats)).drop(
        "input_bytes"
    )


DEGREE_DISTRIBUTION_STATS_SQL = f"""{WITH_EDGES}
SELECT dataset, count(node) AS total_nodes, coalesce(sum(in_degree), 0)::BIGINT AS total_edges,
       coalesce(avg(in_degree), 0) AS avg_degree, coalesce(max(in_degree), 0) AS max_degree,
       count(DISTINCT in_degree) AS entries
FROM (SELECT DISTINCT dataset FROM edge_lines) LEFT JOIN in_degrees USING (dataset)
GROUP BY dataset"""


def top_in_degree_nodes(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` nodes of each graph by in-degree."""
    return degrees.top_nodes(node_in_degree(spark, data_dir), limit)


TOP_IN_DEGREE_NODES_SQL = f"""{WITH_EDGES}
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY in_degree DESC, node)::INT AS place,
       node, in_degree
FROM in_degrees QUALIFY place <= 5"""


def degree_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each graph's ten lowest, five most common and three highest in-degrees."""
    return degrees.highlights(_distribution(spark, data_dir))


DEGREE_HIGHLIGHTS_SQL = f"""{WITH_EDGES}
SELECT dataset, list_name,
       row_number() OVER (PARTITION BY dataset, list_name ORDER BY sort_key, degree)::INT AS place,
       degree, node_count
FROM (SELECT *, 'lowest' AS list_name, degree AS sort_key, 10 AS places FROM distribution
      UNION ALL SELECT *, 'most_common', -node_count, 5 FROM distribution
      UNION ALL SELECT *, 'highest', -degree, 3 FROM distribution)
QUALIFY place <= places"""


def degree_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the linear, semi-log and log-log plots of each distribution."""
    return power_law.plot_points(_distribution(spark, data_dir))


DEGREE_PLOT_POINTS_SQL = f"""{WITH_EDGES}
SELECT *, log10(degree) AS log_degree, log10(node_count) AS log_count FROM distribution"""


def power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log linear regression to each degree distribution."""
    fits = power_law.fit_lines(_distribution(spark, data_dir))
    return fits.filter("points >= 2").drop("min_degree", "max_degree")


POWER_LAW_FIT_SQL = f"""{WITH_EDGES}
SELECT dataset, count(*) AS points, regr_slope(log10(node_count), log10(degree)) AS slope,
       regr_intercept(log10(node_count), log10(degree)) AS intercept
FROM distribution GROUP BY dataset HAVING points >= 2"""


def power_law_tail_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each power-law tail's minimum degree and exponent to cross-check the regression."""
    return power_law.fit_tail(_distribution(spark, data_dir))


POWER_LAW_TAIL_FIT_SQL = f"""{WITH_EDGES}, tails AS (
    SELECT m.dataset, m.degree, count(*) AS degrees, sum(d.node_count)::BIGINT AS nodes,
           1 + nodes / sum(d.node_count * ln(d.degree / (m.degree - 0.5::DOUBLE))) AS alpha
    FROM distribution m JOIN distribution d ON d.dataset = m.dataset AND d.degree >= m.degree
    GROUP BY m.dataset, m.degree
), candidates AS (
    SELECT m.dataset, m.degree AS min_degree, m.nodes AS tail_nodes, m.alpha,
           max(abs(d.nodes / m.nodes
                   - pow((d.degree - 0.5::DOUBLE) / (m.degree - 0.5), 1 - m.alpha))) AS distance
    FROM tails m JOIN tails d ON d.dataset = m.dataset AND d.degree >= m.degree
    WHERE m.nodes >= 10 AND m.degrees >= 2 GROUP BY ALL
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY distance, min_degree) = 1"""


def comment_rule_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each distribution changes if indented comments are parsed as edges."""
    output_dir = scratch_path(spark, "comment-rules")
    return in_degree.cross_check_comment_rules(_lines(spark, data_dir), output_dir)


COMMENT_RULE_CROSS_CHECK_SQL = f"""{WITH_EDGES}, lax AS (
    SELECT dataset, degree, count(*) AS lax_nodes
    FROM (SELECT dataset, tokens[2], count(*) AS degree FROM split_lines
          WHERE len(tokens) >= 2 AND line_text NOT LIKE '#%' GROUP BY ALL)
    GROUP BY ALL
)
SELECT dataset, degree, coalesce(node_count, 0) AS strict_count,
       coalesce(lax_nodes, 0) AS lax_count, strict_count - lax_count AS difference
FROM distribution FULL JOIN lax USING (dataset, degree)"""


def in_degree_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the in-degrees of previous deliveries, then merge in each graph's latest delivery."""
    lines = _lines(spark, data_dir)
    table_dir = scratch_path(spark, "in-degrees")
    previous_deliveries = (
        lines.select("dataset", "file_date")
        .distinct()
        .withColumn("newest", expr("max(file_date) OVER (PARTITION BY dataset)"))
        .filter("file_date < newest")
    )
    in_degree.merge_deliveries(lines, table_dir, previous_deliveries)
    return in_degree.merge_deliveries(lines, table_dir)


IN_DEGREE_DELIVERY_MERGE_SQL = f"""{WITH_EDGES}
SELECT dataset, dst AS node, count(*) FILTER (file_date < newest) AS previous_degree,
       count(*) AS in_degree,
       CASE previous_degree WHEN 0 THEN 'inserted' WHEN in_degree THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM edges JOIN (SELECT dataset, max(file_date) AS newest FROM edge_lines GROUP BY ALL)
     USING (dataset)
GROUP BY dataset, dst"""


def in_out_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes by in-degree and out-degree, including nodes with no incoming edges."""
    return degrees.in_out_distribution(_read_edges(spark, data_dir))


IN_OUT_DEGREE_DISTRIBUTION_SQL = f"""{WITH_EDGES}
SELECT dataset, in_degree, out_degree, count(*) AS node_count FROM both_degrees GROUP BY ALL"""


def edge_graph_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank score and in-degree of every node."""
    return pagerank(_read_edges(spark, data_dir), iterations)


EDGE_GRAPH_PAGERANK_SQL = f"""{WITH_EDGES}, nodes AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS n FROM both_degrees
)
SELECT dataset, node, in_degree, score FROM nodes JOIN (
    WITH RECURSIVE scores AS (
        SELECT 0 AS step, dataset, node, out_degree, n, 1 / n AS score FROM nodes
        UNION ALL
        SELECT step + 1, dataset, node, out_degree, n,
               0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + coalesce(stranded, 0) / n)
        FROM scores
        LEFT JOIN (SELECT e.dataset, dst AS node, sum(score / out_degree) AS received
                   FROM edges e JOIN scores s ON s.dataset = e.dataset AND s.node = e.src
                   GROUP BY e.dataset, dst) USING (dataset, node)
        LEFT JOIN (SELECT dataset, sum(score) AS stranded FROM scores
                   WHERE out_degree = 0 GROUP BY ALL) USING (dataset)
        WHERE step < 20
    )
    SELECT * FROM scores WHERE step = 20
) USING (dataset, node)"""


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each graph's distinct node and edge counts as a quick check before a full run."""
    return estimates.estimate_graph_size(_read_edges(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of the in-degree in each graph."""
    return estimates.degree_quantiles(_distribution(spark, data_dir))


def approx_hub_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hub nodes that receive at least 1% of their graph's edges."""
    return estimates.hub_nodes(_read_edges(spark, data_dir))


def edge_graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of every node."""
    return triangles.clustering_coefficients(_read_edges(spark, data_dir))


EDGE_GRAPH_TRIANGLES_SQL = f"""{WITH_EDGES}, adjacent AS (
    SELECT dataset, src AS node, dst AS other FROM edges WHERE src <> dst
    UNION SELECT dataset, dst, src FROM edges WHERE src <> dst
), walks AS (
    SELECT a.dataset, a.node, count(*) // 2 AS closed
    FROM adjacent a JOIN adjacent b ON (b.dataset, b.node) = (a.dataset, a.other)
         JOIN adjacent c ON (c.dataset, c.node, c.other) = (a.dataset, b.other, a.node)
    GROUP BY ALL
)
SELECT dataset, node, count(other) AS neighbours, coalesce(any_value(closed), 0) AS triangles,
       if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM both_degrees LEFT JOIN adjacent USING (dataset, node) LEFT JOIN walks USING (dataset, node)
GROUP BY dataset, node"""


def edge_graph_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of each graph."""
    return strongly_connected_components(_read_edges(spark, data_dir))


EDGE_GRAPH_STRONG_COMPONENTS_SQL = f"""{WITH_EDGES.replace("WITH", "WITH RECURSIVE")}, reach AS (
    SELECT dataset, node, node AS other FROM both_degrees
    UNION
    SELECT dataset, node, dst FROM reach JOIN edges USING (dataset) WHERE src = other
)
SELECT dataset, node, min(other) AS component_id, count(*) AS component_size
FROM (FROM reach INTERSECT SELECT dataset, other, node FROM reach) GROUP BY ALL"""
