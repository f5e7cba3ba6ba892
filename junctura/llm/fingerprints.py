"""Lempel-Ziv fingerprints for estimating text similarity from shared compression phrases.

Each text is parsed with LZ78, where every phrase is the shortest one not yet in the dictionary.
The fingerprint is a MinHash signature of the phrase set, so the fraction of matching slots in
two fingerprints estimates the Jaccard similarity of the dictionaries (Raff and Nicholas, 2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, lit, octet_length, sequence

from junctura.llm.batches import decoded_texts
from junctura.llm.hashing import minhash, odd_multipliers, string_hashes

SLOTS = 128

_SLOT_BYTES = 2
_EMPTY_SLOT = 0xFFFF


def with_fingerprints(docs: DataFrame, num_slots: int = SLOTS) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full ``text``.

    Runs row by row without a shuffle. Duplicates are kept, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text", num_slots))


def fingerprint(text: Column | str, num_slots: int = SLOTS) -> Column:
    """Return a fixed-size MinHash signature of the text's phrases, with two bytes per slot.

    Equal texts have equal fingerprints. Null is treated as the empty string, which matches itself
    and has zero similarity to any other text.
    """
    multipliers = odd_multipliers(num_slots)

    def compute_signature(text: str) -> bytes:
        if not text:
            return np.full(num_slots, _EMPTY_SLOT, ">u2").tobytes()
        min_hashes = minhash(string_hashes(lz78_phrases(text)), multipliers)
        return (min_hashes % _EMPTY_SLOT).astype(">u2").tobytes()

    def signatures(texts: pa.Array) -> pa.Array:
        chunks = (
            decoded_texts(texts.slice(offset, 64))
            for offset in range(0, len(texts), 64)
        )
        return pa.array(
            [compute_signature(text) for chunk in chunks for text in chunk], pa.binary()
        )

    return arrow_udf(signatures, "binary")(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots (0 to 1) in two fingerprints of the same size."""
    starts = sequence(lit(1), octet_length(left), lit(_SLOT_BYTES))
    width = lit(_SLOT_BYTES)
    matches = F.filter(
        starts, lambda start: left.substr(start, width) == right.substr(start, width)
    )
    return array_size(matches) * _SLOT_BYTES / octet_length(right)


def lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text. Any incomplete trailing phrase is already in it."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary
