"""Statistics of whole texts that tell prose from junk, for classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stockflow.llm.words import SPACE, blocks, mix

NAMES = ["log_words", "word_bytes", "symbol_share", "digit_share", "upper_share", "mark_share",
         "short_share", "repeat_share", "distinct_share", "top_share", "triple_share",
         "line_words", "line_share"]

_UPPER, _DIGIT, _MARK, _SYMBOL = (np.zeros(256, dtype=bool) for _ in range(4))
_UPPER[65:91] = _DIGIT[48:58] = True
_MARK[[ord(c) for c in ".,;:!?"]] = True
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and not _MARK[c]]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _repeats(values: np.ndarray) -> tuple[int, int]:
    """Distinct values, and how often the commonest occurs."""
    ordered = np.sort(values)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return len(first), int(np.diff(np.append(first, len(values))).max())


@F.arrow_udf(StructType([StructField(n, DoubleType()) for n in NAMES]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """A struct of shares and means of a text; all 0 for one without words or null.

    Shares of bytes: digits, A-Z, punctuation, other symbols. Shares of words:
    one or two bytes long, equal to the word before, distinct, the commonest
    one. Further the share of distinct three-word windows, words per line, and
    the share of distinct lines.
    """
    rows = []
    for block in blocks(texts):
        words = block.word_hashes()
        lengths = block.ends - block.starts
        sums = [np.append(0, np.cumsum(t[block.data])) for t in (~SPACE, _SYMBOL, _DIGIT, _UPPER, _MARK)]
        newline = np.flatnonzero(block.data == 10)
        for k in range(len(block)):
            a, b = block.first[k], block.first[k + 1]
            own, n = words[a:b], b - a
            if not n:
                rows.append(np.zeros(len(NAMES)))
                continue
            start, end = block.bounds[k], block.bounds[k + 1]
            size, symbols, digits, upper, marks = (s[end] - s[start] for s in sums)
            distinct, top = _repeats(own)
            triples = (own[:-2] * _STEP + own[1:-1]) * _STEP + own[2:] if n > 2 else own[:1]
            # A line's hash is the running sum of position-dependent word hashes between its ends.
            breaks = newline[np.searchsorted(newline, start):np.searchsorted(newline, end)]
            edge = np.unique(np.concatenate([[0], np.searchsorted(block.starts[a:b], breaks), [n]]))[:-1]
            place = np.arange(n) - np.repeat(edge, np.diff(np.append(edge, n)))
            lines = np.add.reduceat(mix(own + place.astype(np.uint64)), edge)
            rows.append(np.array([
                np.log1p(n), size / n, symbols / size, digits / size, upper / size, marks / size,
                (lengths[a:b] < 3).mean(), (own[1:] == own[:-1]).mean() if n > 1 else 0,
                distinct / n, top / n, len(np.unique(triples)) / len(triples),
                n / len(edge), len(np.unique(lines)) / len(edge)]))
    table = np.array(rows).reshape(-1, len(NAMES))
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=NAMES)
