"""Bottom-k fingerprints of texts.

A fingerprint holds the ``SIZE`` smallest hashes of a text's distinct
shingles. Fingerprints of parts merge into that of the whole, and two of
them estimate how much the texts resemble each other, how much of one the
other contains, and how many distinct shingles each has.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.arrow_text import shingle_sets
from eventide.operators.ordered import CHUNK_COL, default_chunks, with_order_chunks
from eventide.session import ship_package

SIZE = 256
WIDTH = 5
BITS = 48


def sketches(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The fingerprint of every text: ascending hashes, at most ``SIZE``."""
    for found in shingle_sets(texts, width):
        yield np.unique(found[: SIZE + 8] >> np.uint64(64 - BITS))[:SIZE]


def to_text(sketch: np.ndarray) -> str:
    """A fingerprint as text: its hashes of six bytes each, in base64."""
    return b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    six = np.frombuffer(b64decode(text), np.uint8).reshape(-1, BITS // 8)
    return np.pad(six, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def merge(parts: Iterable[np.ndarray]) -> np.ndarray:
    """The fingerprint of all parts together."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]))[:SIZE]


def distinct_shingles(sketch: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return float(len(sketch)) if len(sketch) < SIZE else (SIZE - 1) * 2.0**BITS / float(sketch[-1])


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the shingle sets. Two texts without
    shingles are alike (1); one without is like no other text (0)."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    least = merge([a, b])
    return float(np.isin(least, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of ``a``'s shingles that ``b`` holds."""
    # Up to the largest hash that both would have kept, the sketches are whole.
    known = a[a <= b[-1]] if len(b) == SIZE else a
    return float(np.isin(known, b, assume_unique=True).mean()) if len(known) else float(not len(a))


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Array]]:
    """Sorted rows, and for each the text of the row that follows it. The last
    row of all only follows."""
    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            held = table.slice(table.num_rows - 1)
            if table.num_rows > 1:
                yield table.slice(0, table.num_rows - 1), table.column("text").slice(1)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before: np.ndarray | None = None
    for table, following in _with_next(batches):
        texts = [t or "" for t in table.column("text").to_pylist()]
        nexts = [*texts[1:], following[-1].as_py() or ""]
        edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, nexts, strict=True)]
        new = pa.array([*texts[1:], nexts[-1]] if before is not None else [*texts, nexts[-1]], pa.large_string())
        own = [*([] if before is None else [before]), *sketches(new)]
        before = own[-1]
        changed = list(sketches(pa.array(edited, pa.large_string())))
        use = [i for i, extra in enumerate(table.column("_extra").to_pylist()) if not extra]
        yield pa.RecordBatch.from_arrays(
            [
                table.column("doc_id").combine_chunks().take(pa.array(use, pa.int64())),
                pa.array([len(texts[i]) for i in use], pa.int64()),
                pa.array([hashlib.sha256(edited[i].encode("utf-8", "replace")).hexdigest() for i in use], pa.string()),
                pa.array([to_text(own[i]) for i in use], pa.string()),
                pa.array([to_text(changed[i]) for i in use], pa.string()),
                pa.array([resemblance(own[i], changed[i]) for i in use], pa.float64()),
                pa.array([resemblance(own[i], own[i + 1]) for i in use], pa.float64()),
                pa.array([distinct_shingles(own[i]) for i in use], pa.float64()),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "distinct_shingles"],
        )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of edited versions of them, and how alike
    they are: a check of how fingerprints follow a change of a quarter.

    The edited text ends in the next document's first characters instead of
    its own last quarter. Documents follow each other by ``doc_id`` (then
    text), and the first follows the last; rows without an id come first.
    Null texts count as empty. Only ``doc_id`` and ``text`` are read.

    Ids are cut into ranges of about equal row counts. Each range is sorted
    in one task, together with the first row of the range after it.
    """
    ship_package(docs.sparkSession)
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    rows = docs.select("doc_id", "text").withColumn("_order", order)
    n = default_chunks(rows)
    rows = with_order_chunks(rows, "_order", n)
    # One row per range.
    firsts = sorted(rows.groupBy(CHUNK_COL).agg(F.min("_order").alias("first")).collect(), key=lambda r: r["first"])
    before = [(r["first"], firsts[i - 1][CHUNK_COL]) for i, r in enumerate(firsts)]
    before = docs.sparkSession.createDataFrame(before, "_order long, _before int")
    own = F.struct(F.col(CHUNK_COL).cast("int").alias("range"), F.lit(False).alias("extra"))
    lent = F.struct(F.col("_before").alias("range"), F.lit(True).alias("extra"))
    dealt = rows.join(F.broadcast(before), "_order", "left").withColumn(
        "_to", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, lent)))
    )
    return (
        dealt.select("doc_id", "text", "_order", F.col("_to.range").alias("_range"), F.col("_to.extra").alias("_extra"))
        .repartitionById(n, F.col("_range"))
        .sortWithinPartitions("_extra", "_order", "text")
        .mapInArrow(
            _compare_neighbours,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, distinct_shingles double",
        )
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents (see ``fingerprint_edits``)."""
    return fingerprint_edits(spark.read.parquet(f"{root}/documents.parquet"))
