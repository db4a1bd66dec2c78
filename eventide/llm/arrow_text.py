"""Word and shingle hashes of many texts at once, inside Arrow tasks.

Texts arrive as Arrow string columns, whose UTF-8 bytes already lie end to
end in one buffer. Words are found and hashed with array arithmetic over
that buffer, so no Python string is made per text or per word.

A word is a maximal run of bytes other than the space and the bytes
``\\x09-\\x0D``; ``A-Z`` count as ``a-z``. A shingle is ``width`` words in a
row; a text with fewer words has one shingle, the whole sequence; a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# A task holds tens of bytes for each byte of a chunk.
CHUNK_BYTES = 1 << 20
U64 = np.uint64

_ODD = 0x9E3779B97F4A7C15
_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | U64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[list(BLANKS)] = 0
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | U64(1)
_BLANK = np.zeros(256, bool)
_BLANK[list(BLANKS)] = True
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES + 1)
        _powers[:] = [
            np.multiply.accumulate(np.full(n, base, np.uint64)) for base in (_ODD, pow(_ODD, -1, 1 << 64))
        ]
    return _powers


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes (one
    longer text is a run by itself): first row, end row, bytes, offsets.
    Nulls are empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin."""
    blank = _BLANK[data]
    begins = np.ones(len(data), bool)
    begins[1:] = blank[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~blank)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    power, inverse = _power_tables(len(data))
    sums = np.add.reduceat(_BYTE[data] * power[: len(data)], starts)
    return mix(sums * inverse[starts]), first


def word_array(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All words in order, as written, and where each text's words begin."""
    blank = _BLANK[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    starts = np.flatnonzero(~blank & (np.append(True, blank)[:-1] | opens[:-1]))
    ends = np.flatnonzero(~blank & (np.append(blank, True)[1:] | opens[1:])) + 1
    # With the blanks left out, words lie end to end.
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[~blank]))
    return words, np.searchsorted(starts, offsets)


def count_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of every text are flagged."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        counts[filled] = np.add.reduceat(flags, offsets[:-1][filled], dtype=np.int64)
    return counts


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, and where each text's shingles begin."""
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the text's end
    for k in range(width):
        total += np.where(left > k, padded[k : k + len(words)], U64(0)) * _PLACE[k]
    opening = np.zeros(len(words), bool)
    opening[first[:-1][counts > 0]] = True
    whole = left >= width
    keep = whole | opening
    total += np.where(whole, width, left).astype(np.uint64) * _PLACE[63]
    made = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(made)])


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for _, _, data, offsets in text_chunks(column):
        shingles, first = shingle_hashes(*word_hashes(data, offsets), width)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            found = np.sort(shingles[a:b])
            yield found if b - a < 2 else found[np.concatenate([[True], found[1:] != found[:-1]])]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``keys`` is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[-1] for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for k, value in zip(keys, last, strict=True):
            changed |= np.asarray(pc.not_equal(batch.column(k), value).fill_null(True))
        inside = np.flatnonzero(changed)
        cut = int(inside[-1]) + 1 if len(inside) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif held and any(held[-1].column(k)[-1] != v for k, v in zip(keys, last, strict=True)):
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which the runs of equal ``keys`` begin, and the end."""
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for k in keys:
        column = table.column(k).combine_chunks()
        changed[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]).fill_null(True))
    return np.append(np.flatnonzero(changed), table.num_rows)


def map_arrow(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``."""
    from eventide.session import ship_package

    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(fn, batches), schema)
