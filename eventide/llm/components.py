"""Connected components of a link table, by alternating star contractions.

Each pass links every node's larger neighbours, then its smaller ones, to
the smallest neighbour it knows. Passes are joins and grouped minima, so a
node with very many links is reduced before the shuffle and its join side
can be split. Between passes every task replaces the links that it reads by
one per node, to the smallest node they join it to, which spares most passes.
A link table is read by as many tasks as its size needs; once one task is
enough, its contraction is the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import materialize
from eventide.session import ship_package


TASK_LINKS = 1 << 20


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link per node of a task's links ``u`` and ``v``, to its root; a
    root is linked with itself."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    ends = pa.concat_arrays([b.column(c) for c in ("u", "v") for b in held])
    names = ends.unique()
    names = names.take(pc.sort_indices(names))
    u, v = np.asarray(pc.index_in(ends, value_set=names)).reshape(2, -1)
    root = np.arange(len(names))
    while len(apart := np.flatnonzero(root[u] != root[v])):
        u, v = u[apart], v[apart]
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([names, names.take(pa.array(root))], ["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected ``links`` (columns ``a`` and ``b`` of one
    orderable type): one row per linked node with ``node`` and ``root``, the
    smallest node it reaches. Links with a null end or to the node itself,
    and repeated links, change nothing."""
    ship_package(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = materialize(edges.mapInArrow(_contract, edges.schema))
    while True:
        tasks = max(1, -(-edges.count() // TASK_LINKS))
        edges = materialize(edges.coalesce(tasks).mapInArrow(_contract, edges.schema))
        if tasks == 1:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = edges.where("u <> v")
        ends = edges.select(F.col("u").alias("node"), F.col("v").alias("least"), F.lit(False).alias("top")).unionByName(
            edges.select(F.col("v").alias("node"), F.lit(None).alias("least"), F.lit(True).alias("top"))
        )
        ends = ends.groupBy("node").agg(F.min("least").alias("least"), F.max("least").alias("last"), F.max("top").alias("top"))
        ends = materialize(ends)
        nearest = ends.select("node", F.coalesce("least", "node").alias("root"))
        if ends.where("least <> last or least is not null and top").isEmpty():
            return nearest  # every node but the roots is linked with one node, a root
        large = edges.join(nearest, F.col("v") == F.col("node")).select("u", F.col("root").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(least.withColumnRenamed("m", "v")))
