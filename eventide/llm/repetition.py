"""Quality rules for texts that repeat themselves.

The words of a text are sorted by what follows them (a suffix array). Next to
each other in that order stand the places that go on alike for longest; how
long is their common prefix. The longest common-prefix interval around a
place thus gives the longest passage from there on that stands in the text
once more. The spans of all such passages are laid over the text. A text fails
if passages of ``LONG`` or more words cover over 30% of it, if those of
``SHORT`` or more cover over half, or if one makes up over a quarter.

Words are maximal runs without blanks (the space and the bytes
``\\x09-\\x0D``), as written. Null texts are empty; an empty text has no words
and fails for being too short. Rows are judged one by one, so repeated ids
stay repeated. Memory grows with the longest text: up to about 40 bytes per
byte of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.arrow_text import BLANKS, map_arrow, text_chunks, word_array

MIN_WORDS = 20
LONG, SHORT = 8, 3
MAX_LONG, MAX_SHORT, MAX_SINGLE = 30, 50, 25  # percent of the words

_SOLID = np.ones(256, bool)
_SOLID[list(BLANKS)] = False
_OPENS = (np.arange(256) & 0xC0) != 0x80  # first bytes of characters
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_short_repeat_words", "longest_repeat")


def repeat_lengths(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every word, how many words from it on stand once more in its text.

    ``words`` are numbers, text after text; text k begins at ``first[k]``.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    # Sort by text and word, then by twice as many words each time. A rank is
    # the number of places that come before all places with this beginning.
    key = text * (int(words.max()) + 1) + words
    tied = np.argsort(key, kind="stable")
    opens = np.append(True, key[tied[1:]] != key[tied[:-1]])
    rank = np.full(n + 1, -1, np.int32)  # the last one stands for "no place"
    rank[tied] = np.flatnonzero(opens)[np.cumsum(opens) - 1]
    levels = [rank]
    while True:
        closes = np.append(opens[1:], True)
        tied = tied[~(opens & closes)]
        if not len(tied):
            break
        then = tied + (1 << (len(levels) - 1))
        then = np.where(then < end[tied], rank[np.minimum(then, n)], -1).astype(np.int64)
        both = (rank[tied].astype(np.int64) << 32) + then + 1
        order = np.argsort(both, kind="stable")
        tied, both = tied[order], both[order]
        group = both >> 32
        opens = np.append(True, both[1:] != both[:-1])
        begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        begins = begins[np.searchsorted(begins, np.arange(len(tied)), "right") - 1]
        rank = rank.copy()
        rank[tied] = group + np.flatnonzero(opens)[np.cumsum(opens) - 1] - begins
        levels.append(rank)
    places = np.empty(n, np.int64)
    places[rank[:n]] = np.arange(n)
    # Common prefixes of neighbours, from the longest power of two down.
    pair = np.flatnonzero(levels[0][places[:-1]] == levels[0][places[1:]])
    a, b = places[pair], places[pair + 1]
    for k in range(len(levels) - 1, -1, -1):
        same = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a, b = a + same, b + same
    common = np.zeros(n + 1, np.int64)
    common[pair + 1] = a - places[pair]
    lengths = np.empty(n, np.int64)
    lengths[places] = np.maximum(common[:-1], common[1:])
    return lengths


def covered_words(lengths: np.ndarray, shortest: int) -> np.ndarray:
    """Whether each word lies in a repeated passage of ``shortest`` or more
    words."""
    begins = np.flatnonzero(lengths >= shortest)
    steps = np.zeros(len(lengths) + 1, np.int64)
    steps[begins] = 1
    np.subtract.at(steps, begins + lengths[begins], 1)
    return np.cumsum(steps[:-1]) > 0


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines of every text that hold a word and equal an earlier line."""
    breaks = data == 10
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(breaks) + 1]))
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.zeros(len(offsets) - 1, np.int64)
    kept = np.concatenate([[0], np.cumsum(~breaks)])
    bounds = np.append(kept[starts], kept[-1])
    lines = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[~breaks])])
    filled = np.add.reduceat(_SOLID[data].astype(np.int64), starts) > 0
    text = (np.searchsorted(offsets, starts, "right") - 1)[filled]
    number = np.asarray(lines.dictionary_encode().indices)[filled]
    distinct = np.unique(text * len(starts) + number) // len(starts)
    return np.bincount(text, minlength=len(offsets) - 1) - np.bincount(distinct, minlength=len(offsets) - 1)


def _measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``_COLUMNS`` of every text, as rows of a matrix."""
    words, first = word_array(data, offsets)
    lengths = repeat_lengths(np.asarray(words.dictionary_encode().indices).astype(np.int64), first)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[bounds[1:]] - total[bounds[:-1]]

    longest = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        longest[filled] = np.maximum.reduceat(lengths, first[:-1][filled])
    return np.stack(
        [
            np.diff(first),
            per_text(_SOLID[data] & _OPENS[data], offsets),
            per_text(_SYMBOL[data], offsets),
            _repeated_lines(data, offsets),
            per_text(covered_words(lengths, LONG), first),
            per_text(covered_words(lengths, SHORT), first),
            longest,
        ]
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with per text: ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines``,
    ``n_repeat_words`` and ``n_short_repeat_words`` (words in repeated passages
    of ``LONG`` and of ``SHORT`` or more words) and ``longest_repeat``. Columns
    of these names are replaced."""
    others = [c for c in docs.columns if c not in ("text", *_COLUMNS)]

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_measure(data, offsets) for _, _, data, offsets in text_chunks(batch.column("text"))]
        found = np.concatenate(found, 1) if found else np.zeros((len(_COLUMNS), 0), np.int64)
        return pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in others], *[pa.array(x, pa.int64()) for x in found]], [*others, *_COLUMNS]
        )

    schema = docs.select(*others).schema
    for c in _COLUMNS:
        schema = schema.add(c, "long")
    return map_arrow(docs.select(*others, "text"), measure, schema)


def judge_texts(docs: DataFrame) -> DataFrame:
    """``measure_texts`` with ``base_failed`` (under ``MIN_WORDS``, or covered
    with long repeats) and ``kept`` (passes every rule)."""
    measured, words = measure_texts(docs), F.col("n_words")
    base = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_LONG * words)
    single = (F.col("longest_repeat") >= LONG) & (100 * F.col("longest_repeat") > MAX_SINGLE * words)
    repeats = single | (100 * F.col("n_short_repeat_words") > MAX_SHORT * words)
    return measured.withColumn("base_failed", base).withColumn("kept", ~base & ~repeats)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules over the ``documents`` table."""
    return judge_texts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
