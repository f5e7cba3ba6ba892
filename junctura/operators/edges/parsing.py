"""Edge-list parsing.

Each line is trimmed of characters up to U+0020 and split on ASCII whitespace. A line with at least
two tokens and no leading ``#`` is an edge from the first token to the second. Node ids are
compared as strings, so ``01`` and ``1`` differ. Duplicate edges and self-loops are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
)

_PADDING = r"[\x00-\x20]*+"

# The lookahead ends the second token where the trimmed line would end.
_TWO_TOKENS = rf"(\S++)\s++(\S*(?={_PADDING}[^\x00-\x20])\S)"

EDGE = rf"^{_PADDING}(?!#){_TWO_TOKENS}"

# Some tools skip a comment only if the ``#`` is the very first character.
LAX_EDGE = rf"^(?!#){_PADDING}{_TWO_TOKENS}"

_PADDING_CHARACTERS = "".join(map(chr, range(0x21)))


def edge_target(line: Column | str) -> Column:
    """Extract the edge's target node, or an empty string if the line is not an edge."""
    return regexp_extract(line, EDGE, 2)


def is_comment(line: Column) -> Column:
    return line.rlike(rf"^{_PADDING}#")


def parse_edges(lines: DataFrame, pattern: str = EDGE) -> DataFrame:
    """Filter to edge lines and add the ``src`` and ``dst`` columns.

    Exploding the zero or one matches filters and extracts in a single pass over the line.
    """
    target = explode(regexp_extract_all("line_text", lit(pattern), 2))
    return lines.select(
        "*", regexp_extract("line_text", pattern, 1).alias("src"), target.alias("dst")
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count each graph's lines by ``line_kind``, so that every line is accounted for."""
    tokens = split(btrim("line_text", lit(_PADDING_CHARACTERS)), r"\s+", 3)
    classified = lines.withColumn("tokens", tokens).selectExpr(
        "dataset",
        """CASE WHEN tokens[0] = '' THEN 'blank'
                WHEN startswith(line_text, '#') THEN 'comment'
                WHEN startswith(tokens[0], '#') THEN 'indented_comment'
                WHEN size(tokens) = 1 THEN 'one_token'
                WHEN tokens[0] = get(tokens, 1) THEN 'self_loop'
                WHEN size(tokens) > 2 THEN 'edge_with_extras'
                ELSE 'edge' END AS line_kind""",
    )
    return classified.groupBy("dataset", "line_kind").agg(
        count("*").alias("line_count")
    )
