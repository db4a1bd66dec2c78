"""Short codes for vectors: each part of a vector is named by the nearest
entry of a codebook.

Components become integers (``floor(1024 * x)``), a vector is cut into equal
parts, and every part position has a codebook of up to 256 entries, learned
in a few passes: parts go to their nearest entry, then each entry moves to
the mean of its parts. All arithmetic is on integers, so codes don't depend on
how rows are spread.

Nearest entries are found with a tree of split points. Every split point
knows how near and how far the entries below each other split point are; if
no entry of a subtree can be as near to a part as one already seen, the
subtree is left out. The bounds are rounded to the safe side, and what is
left is compared by exact squared distance, ties going to the lower entry.

Rows whose vector is null, or holds null, infinite or NaN components, take no
part, nor do vectors whose length differs from that of the smallest id. If a
length doesn't divide evenly, the later parts are one component shorter.
Squared distances beyond 64 bits are an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import materialize
from eventide.session import ship_package

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
SPLITS = 16
SLACK = 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    largest = max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))
    bound = 4 * a.shape[1] * largest * largest
    if bound < 1 << 53:  # then floating point is exact, and much faster
        a, b = a.astype(np.float64), b.astype(np.float64)
    elif bound >= 1 << 63:
        raise OverflowError("vector components are too large for 64-bit distances")
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


@dataclass
class Node:
    """Split points with the subtree of the entries nearest to each, and the
    smallest and largest distance from every split point to every subtree."""

    names: np.ndarray
    points: np.ndarray
    children: list[Node | None] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def build_tree(points: np.ndarray, names: np.ndarray | None = None) -> Node:
    names = np.arange(len(points)) if names is None else names
    if len(names) <= SPLITS:
        return Node(names, points[names])
    chosen = [0]  # each next split point is the one farthest from those before
    reach = squared_distances(points[names], points[names[:1]])[:, 0]
    while len(chosen) < SPLITS:
        reach[chosen] = -1
        chosen.append(int(reach.argmax()))
        reach = np.minimum(reach, squared_distances(points[names], points[names[chosen[-1:]]])[:, 0])
    splits = np.sort(names[chosen])
    rest = np.setdiff1d(names, splits)
    far = squared_distances(points[rest], points[splits])
    below, far = far.argmin(1), np.sqrt(far)
    node = Node(splits, points[splits], low=np.zeros((SPLITS, SPLITS)), high=np.zeros((SPLITS, SPLITS)))
    for j in range(SPLITS):
        mine = below == j
        node.children.append(build_tree(points, rest[mine]) if mine.any() else None)
        if mine.any():
            node.low[:, j], node.high[:, j] = far[mine].min(0), far[mine].max(0)
    return node


def nearest_entries(tree: Node, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row, and its squared distance."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    found = np.full(len(queries), -1, np.int64)

    def visit(node: Node, rows: np.ndarray) -> None:
        exact = squared_distances(queries[rows], node.points)
        own = exact.argmin(1)
        near, name = exact[np.arange(len(rows)), own], node.names[own]
        better = (near < best[rows]) | ((near == best[rows]) & (name < found[rows]))
        best[rows[better]], found[rows[better]] = near[better], name[better]
        if not node.children:
            return
        far = np.sqrt(exact)
        for nearest_first in (True, False):
            for j, child in enumerate(node.children):
                some = np.flatnonzero((own == j) == nearest_first)
                if child is None or not len(some):
                    continue
                radius = np.sqrt(best[rows[some]])[:, None]
                beyond = (far[some] - radius) * (1 - SLACK) - SLACK > node.high[:, j] * (1 + SLACK)
                within = (far[some] + radius) * (1 + SLACK) + SLACK < node.low[:, j] * (1 - SLACK)
                left = some[~(beyond | within).any(1)]
                if len(left):
                    visit(child, rows[left])

    if len(queries):
        visit(tree, np.arange(len(queries)))
    return found, best


def _parts(column: pa.Array, parts: int) -> list[np.ndarray]:
    """The integer parts of a column of vectors."""
    values = np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)
    whole = np.floor(values * SCALE)
    if np.abs(whole).max(initial=0) >= 1 << 62:
        raise OverflowError("vector components are too large for 64-bit distances")
    return np.array_split(whole.astype(np.int64), parts, axis=1)


def _usable(rows: DataFrame) -> DataFrame:
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.coalesce(~bad, F.lit(False)))


def _means(rows: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry moved to the mean (rounded down) of the parts nearest to
    it; entries without parts stay."""
    trees = rows.sparkSession.sparkContext.broadcast([build_tree(book) for book in codebooks])
    shapes = [book.shape for book in codebooks]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(shape, np.int64) for shape in shapes]
        counts = [np.zeros(shape[0], np.int64) for shape in shapes]
        for batch in batches:
            for tree, part, total, n in zip(trees.value, _parts(batch.column(0), len(shapes)), sums, counts, strict=True):
                found = nearest_entries(tree, part)[0]
                np.add.at(total, found, part)
                n += np.bincount(found, minlength=len(n))
        for k, (total, n) in enumerate(zip(sums, counts, strict=True)):
            entry, place = (x.ravel() for x in np.indices(total.shape))
            columns = [np.full(total.size, k), entry, place, total.ravel(), np.repeat(n, total.shape[1])]
            some = columns[4] > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[some], pa.int64()) for c in columns], ["part", "entry", "place", "total", "n"])

    partial = rows.select("vector").mapInArrow(add_up, "part long, entry long, place long, total long, n long")
    # One number per component of the codebooks reaches the driver.
    moved = partial.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    books = [book.copy() for book in codebooks]
    for r in moved:
        books[r["part"]][r["entry"], r["place"]] = r["total"] // r["n"]
    return books


def learn_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One integer matrix of entries per part, starting from the vectors with
    the smallest ids. ``rows`` has ``id`` and ``vector``; none if it has no
    usable vector."""
    ship_package(rows.sparkSession)
    rows = _usable(rows)
    first = [r["vector"] for r in rows.orderBy("id", "vector").select("vector").limit(entries).collect()]
    first = [v for v in first if len(v) == len(first[0])]
    if not first:
        return []
    rows = rows.where(F.size("vector") == len(first[0]))
    codebooks = _parts(pa.array(first, pa.list_(pa.float64())), parts)
    for _ in range(rounds):
        codebooks = _means(rows, codebooks)
    return codebooks


def encode_vectors(rows: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``id``, ``label``, ``code`` (two hex digits per part) and ``error``, the
    squared distance from the vector to what its code stands for."""
    ship_package(rows.sparkSession)
    width = sum(book.shape[1] for book in codebooks)
    trees = rows.sparkSession.sparkContext.broadcast([build_tree(book) for book in codebooks])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _parts(batch.column("vector"), len(trees.value))
            found = [nearest_entries(tree, part) for tree, part in zip(trees.value, parts, strict=True)]
            digits = np.stack([name for name, _ in found], 1).astype(np.uint8).tobytes().hex()
            bounds = np.arange(batch.num_rows + 1, dtype=np.int32) * (2 * len(found))
            codes = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(bounds), pa.py_buffer(digits.encode()))
            error = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), codes, error], ["id", "label", "code", "error"])

    schema = rows.select("id", "label").schema.add("code", "string").add("error", "long")
    usable = _usable(rows).where(F.size("vector") == width) if codebooks else rows.limit(0)
    return usable.select("id", "label", "vector").mapInArrow(encode, schema)


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as comma-joined decimals."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with their errors, also summed over
    each label, and a digest of the codebooks."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    rows = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    codebooks = learn_codebooks(rows)
    coded = materialize(encode_vectors(rows, codebooks))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
