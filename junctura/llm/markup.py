"""Column expressions that extract the host, language tag and visible text of a web page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    when,
)

# HTML elements whose opening and closing tags become line breaks.
_BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h[1-6] "
    "head header hr li main nav ol option p pre section table td th title tr ul"
).split()

# Common HTML entities. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

_BLOCK_NAME = rf"/?(?:{'|'.join(_BLOCK_TAGS)})[\s/>]"
_HIDDEN = r"(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
_TAG = r"[a-zA-Z/!?][^<>]*+>"
_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_LANGUAGE_ATTRIBUTE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([^"'\s<>]*)"""


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info, port or trailing dot, or null if absent."""
    host = rtrim(lower(regexp_extract(url, _HOST, 1)), lit("."))
    return nullif(host, lit(""))


def extract_declared_language(html: Column | str) -> Column:
    """Return the raw ``lang`` attribute of the ``html`` element, or null if absent."""
    return nullif(regexp_extract(html, _LANGUAGE_ATTRIBUTE, 1), lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, scripts, styles, comments and blank lines, starting a new line for each block.

    An unclosed script or comment removes the rest of the page. Null input returns null.
    """
    blocks = regexp_replace(html, f"(?is)<(?:{_HIDDEN}|(?!{_BLOCK_NAME}){_TAG})", "")
    lines = split(regexp_replace(blocks, f"<{_TAG}", "\n"), "\n")
    trimmed = transform(
        lines, lambda line: btrim(_decode_entities(line), lit(" \t\r\f"))
    )
    return array_join(array_remove(trimmed, ""), "\n")


def _decode_entities(line: Column) -> Column:
    decoded = line
    for entity, character in _ENTITIES.items():
        decoded = replace(decoded, lit(entity), lit(character))
    return when(line.contains("&"), decoded).otherwise(line)
