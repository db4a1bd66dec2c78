"""Approximate nearest neighbours on a neighbour graph.

The graph is built by NN-descent: every vector starts with the nearest of a
few small blocks dealt by hash, then learns again and again from the neighbours
of its neighbours. In each pass every vector gathers those it is linked with,
they are compared with each other, and pairs nearer than what either side
already has become new links. Passes are joins over a bounded number of links
per vector and end when few links change.

A query walks the graph greedily: of the nearest vectors found so far, those
not yet visited are replaced by their neighbours until the nearest ones have
all been visited. Distances of the walk are exact.

The nodes that a walk keeps are fixed, so what a query compares hardly grows
with the table. ``recall`` tells how much of the truth the walks find, by
comparing some queries with all vectors.

Equal vectors are one node of the graph, so repeated rows cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.arrow_text import group_starts, whole_groups
from eventide.operators.ordered import materialize
from eventide.session import ship_package

LINKS = 40
BLOCK = 300
DEALS = 3
PASSES = 8
OFFERS = 3
BEAM = 100
STEP = 25
SAMPLE = 200


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector: ``node`` (its smallest ``id``), ``vector``
    and ``members``, its ``keep`` smallest ids."""
    order = Window.partitionBy("vector").orderBy("id")
    first = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= keep)
    members = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members"))
    return members.select(F.col("members")[0].alias("node"), "vector", "members")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten()
    return np.asarray(values, np.float32).reshape(len(column), -1)


def _distances(points: np.ndarray) -> np.ndarray:
    norms = (points * points).sum(1)
    found = norms[:, None] + norms - 2 * (points @ points.T)
    np.fill_diagonal(found, np.inf)
    return found


def _links(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    source, target, distance = (np.concatenate(x) for x in zip(*rows, strict=True)) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(source, pa.int64()), pa.array(target, pa.int64()), pa.array(distance, pa.float32())],
        ["node", "near", "distance"],
    )


def _nearest_in_block(links: int):
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"]):
            nodes, points = np.asarray(table.column("node")), _matrix(table.column("vector"))
            bounds, rows = group_starts(table, ["block"]), []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                k = min(links, b - a - 1)
                if k > 0:
                    found = _distances(points[a:b])
                    best = np.argpartition(found, k - 1, 1)[:, :k]
                    rows.append((np.repeat(nodes[a:b], k), nodes[a:b][best].ravel(), np.take_along_axis(found, best, 1).ravel()))
            yield _links(rows)

    return nearest


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors that are linked with the same one; each is offered
    the nearest few that beat its present links."""
    for table in whole_groups(batches, ["pivot"]):
        nodes, points = np.asarray(table.column("node")), _matrix(table.column("vector"))
        fresh, worst = np.asarray(table.column("fresh")), np.asarray(table.column("worst"))
        bounds, rows = group_starts(table, ["pivot"]).tolist(), []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a < 2 or not fresh[a:b].any():
                continue
            found = _distances(points[a:b])
            found[~(fresh[a:b, None] | fresh[a:b])] = np.inf
            k = min(OFFERS, b - a - 1)
            best = np.argpartition(found, k - 1, 1)[:, :k]
            distance = np.take_along_axis(found, best, 1)
            who, which = np.nonzero(distance < worst[a:b, None] * (1 - 1e-5))
            if len(who):
                rows.append((nodes[a:b][who], nodes[a:b][best[who, which]], distance[who, which]))
        yield _links(rows)


def build_graph(nodes: DataFrame, links: int = LINKS, passes: int = PASSES) -> DataFrame:
    """Links of every node (``node``, ``vector``) to about its ``links``
    nearest others: ``node``, ``near`` and their squared ``distance``."""
    ship_package(nodes.sparkSession)
    count = nodes.count()
    blocks = max(1, count // BLOCK)
    # Blocks of different deals overlap, so the first links join them all.
    deals = F.array(*[F.pmod(F.xxhash64("node", F.lit(d)), F.lit(blocks)) + d * blocks for d in range(DEALS)])
    graph = materialize(
        nodes.select("node", "vector", F.explode(deals).alias("block"))
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_nearest_in_block(-(-links // DEALS)), "node long, near long, distance float")
        .groupBy("node", "near")
        .agg(F.min("distance").alias("distance"))
        .withColumn("fresh", F.lit(True))
    )
    nearest = Window.partitionBy("node").orderBy("distance", "near")
    for _ in range(passes):
        back = Window.partitionBy("near").orderBy("distance", "node")
        known = graph.select(F.col("near").alias("pivot"), "node", "fresh", F.row_number().over(back).alias("_n"))
        known = known.where(F.col("_n") <= links).drop("_n")
        gathered = graph.select(F.col("node").alias("pivot"), F.col("near").alias("node"), "fresh").unionByName(known)
        gathered = gathered.groupBy("pivot", "node").agg(F.max("fresh").alias("fresh"))
        # Those who met before have nothing new to learn from each other.
        some_fresh = F.max("fresh").over(Window.partitionBy("pivot"))
        gathered = gathered.withColumn("_any", some_fresh).where("_any").drop("_any")
        worst = graph.groupBy("node").agg(F.max("distance").alias("worst"), F.count("*").alias("n"))
        worst = worst.select("node", F.when(F.col("n") < links, float("inf")).otherwise(F.col("worst")).cast("float").alias("worst"))
        offers = (
            gathered.join(nodes.select("node", "vector").join(worst, "node"), "node")
            .select("pivot", "node", "fresh", "worst", "vector")
            .repartition("pivot")
            .sortWithinPartitions("pivot")
            .mapInArrow(_introduce, "node long, near long, distance float")
            .withColumn("fresh", F.lit(True))
        )
        both = graph.withColumn("fresh", F.lit(False)).unionByName(offers)
        both = both.groupBy("node", "near").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
        graph = materialize(both.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= links).drop("_n"))
        if graph.where("fresh").count() < 0.005 * links * count:
            break
    return graph.select("node", "near", "distance")


def surroundings(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """The nodes ``around`` every node: its links, as many of those that link
    to it, nearest first, and a few by chance, through which a walk leaves a
    group that is linked with itself only."""
    rank = Window.partitionBy("near").orderBy("distance", "node")
    back = graph.withColumn("_n", F.row_number().over(rank)).where(F.col("_n") <= LINKS)
    blocks = max(1, nodes.count() // BLOCK)
    chance = []
    for deal in range(DEALS):
        ring = Window.partitionBy(F.pmod(F.xxhash64("node", F.lit(-1 - deal)), F.lit(blocks))).orderBy(F.xxhash64("node", F.lit(deal)), "node")
        chance.append(nodes.select("node", F.lead("node").over(ring).alias("near")).where("near is not null"))
    around = graph.select("node", "near").unionByName(back.select(F.col("near").alias("node"), F.col("node").alias("near")))
    for links in chance:
        around = around.unionByName(links).unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return materialize(around.groupBy("node").agg(F.collect_set("near").alias("around")))


def search_graph(nodes: DataFrame, around: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """The ``beam`` nearest nodes that a greedy walk finds for every query
    (``query``, ``vector`` and ``start``, an array of nodes to start from):
    ``query``, ``node`` and ``distance`` (Euclidean, in double precision)."""
    asked = queries.select("query", F.col("vector").alias("asked"))
    square = F.zip_with("asked", "vector", lambda a, b: (a.cast("double") - b) * (a.cast("double") - b))
    distance = F.sqrt(F.aggregate(square, F.lit(0.0), lambda s, x: s + x))

    def measured(pairs: DataFrame) -> DataFrame:
        far = pairs.join(nodes.select("node", "vector"), "node").join(asked, "query")
        return far.select("query", "node", distance.alias("distance"), F.lit(False).alias("visited"))

    best = Window.partitionBy("query").orderBy("distance", "node")
    found = materialize(measured(queries.select("query", F.explode("start").alias("node")).distinct()))
    while True:
        unvisited = Window.partitionBy("query", "visited").orderBy("distance", "node")
        marked = found.withColumn("_next", ~F.col("visited") & (F.row_number().over(unvisited) <= STEP))
        following = marked.where("_next").join(around, "node").select("query", F.explode("around").alias("node")).distinct()
        new = measured(following.join(found.select("query", "node"), ["query", "node"], "left_anti"))
        seen = marked.select("query", "node", "distance", (F.col("visited") | F.col("_next")).alias("visited"))
        ranked = seen.unionByName(new).withColumn("_n", F.row_number().over(best))
        found = materialize(ranked.where(F.col("_n") <= beam).drop("_n"))
        if found.where("not visited").isEmpty():
            return found.drop("visited")


def nearest_distances(nodes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """How far the ``k`` nearest other nodes of some of the queries are, by
    comparing with all nodes: ``query``, ``reach`` (the largest of these
    distances) and ``n``, their number."""
    some = queries.select("query", "vector").orderBy(F.xxhash64("query"), "query").limit(SAMPLE).collect()
    names = np.array([r["query"] for r in some], np.int64)
    asked = np.array([r["vector"] for r in some], np.float64)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(names), k), np.inf)
        norms = (asked * asked).sum(-1)[:, None] if len(names) else best[:, :1]
        for batch in batches:
            if not batch.num_rows or not len(names):
                continue
            points = _matrix(pa.Table.from_batches([batch]).column("vector")).astype(np.float64)
            found = np.maximum(norms + (points * points).sum(1) - 2 * (asked @ points.T), 0) + 1e-12 * norms
            found[names[:, None] == np.asarray(batch.column("node"))] = np.inf
            best = np.partition(np.hstack([best, found]), k - 1, 1)[:, :k]
        who, which = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(names[who]), pa.array(np.sqrt(best[who, which]))], ["query", "distance"])

    found = nodes.select("node", "vector").mapInArrow(nearest, "query long, distance double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    found = found.withColumn("_n", rank).where(F.col("_n") <= k)
    return materialize(found.groupBy("query").agg(F.max("distance").alias("reach"), F.count("*").alias("n")))


def recall(near: DataFrame, nodes: DataFrame, queries: DataFrame, k: int) -> float:
    """Share of the ``k`` nearest nodes of some of the ``queries`` that
    ``near``, the result of ``search_graph``, holds."""
    known = nearest_distances(nodes, queries, k)
    hits = near.where("node <> query").join(known, "query").where("distance <= reach").groupBy("query", "n").count()
    hit = hits.agg(F.sum(F.least("count", "n"))).first()[0] or 0
    return hit / (known.agg(F.sum("n")).first()[0] or 1)


def nearest_rows(rows: DataFrame, wanted: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``wanted`` holds.

    ``rows`` has ``id`` and ``vector`` (all of one length). Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the Euclidean
    distance; ties go to the smaller id. Null vectors, zero vectors and those
    with null or non-finite components take no part, nor do rows without id;
    rows that repeat id and vector count once.
    """
    valid = rows.where(usable("vector") & F.col("id").isNotNull()).select("id", "vector").distinct()
    nodes = materialize(distinct_vectors(valid, k + 1))
    graph = materialize(build_graph(nodes))
    own = valid.where(wanted).join(nodes.select("node", "vector"), "vector").select(F.col("id").alias("query"), "node", "vector")
    own = materialize(own)
    asked = own.select(F.col("node").alias("query"), "vector", F.array("node").alias("start")).dropDuplicates(["query"])
    near = search_graph(nodes, surroundings(nodes, graph), asked, max(BEAM, 4 * k))
    found = own.select(F.col("query").alias("query_id"), F.col("node").alias("query")).join(near, "query")
    found = found.join(nodes.select("node", "members"), "node").select("query_id", F.explode("members").alias("id"), F.col("distance").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.where("id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, among all others."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    rows = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_rows(rows, F.col("id") % 100 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
