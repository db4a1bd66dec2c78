"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of shingles; two are linked when their sets' Jaccard
similarity reaches a threshold, and linked documents form classes.

1. Every text is reduced to its set's digest and its minwise tokens (the
   smallest shingle hash under each of many random orders). Equal sets are
   one unit from here on.
2. Each of several independent trees picks two minwise tokens at its root;
   units with the same two share a node, which a common passage alone seldom
   brings about. A small node is compared exhaustively on the tokens. A larger one branches again on tokens that it
   picks and does not share yet, until its nodes are small. Where a branching hardly parts a large
   node, its members are near copies and become one candidate class, as does
   what is still large after the last branching.
3. Candidate pairs join into candidate classes, which are supersets of the
   true ones. Their full shingle sets are read once and compared exactly. A
   large class is compared within blocks that share a few common members;
   what the blocks leave apart is compared within the nodes of step 2, where
   similar sets have met, and not across the whole class.

Pairs need not be listed: inside a class a document is compared only with
those it is not yet joined to, so a large group of copies costs about one
comparison per member. Sets whose minwise tokens tell them clearly apart are
not compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.arrow_text import (
    group_starts,
    map_arrow,
    mix,
    shingle_hashes,
    shingle_sets,
    text_chunks,
    whole_groups,
    word_hashes,
)
from eventide.llm.components import connected_components
from eventide.operators.ordered import materialize
from eventide.session import ship_package

TOKENS = 64
TREES = 20
BRANCHES = 2
DEPTH = 8
# Comparing so many briefs costs less than writing their branches.
NODE_LIMIT = 2000
# Members of a block; a long set counts as up to four.
BLOCK_LIMIT = 4000
SHARED_MEMBERS = 32
MAP_BITS = 1 << 26

_rng = np.random.Generator(np.random.PCG64(7))
_FLIP = _rng.integers(0, 2**32, TOKENS, dtype=np.uint32)
_TURN = _rng.integers(0, 2**32, TOKENS, dtype=np.uint32) | np.uint32(1)


def _digest(found: np.ndarray) -> bytes | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def _sketches(width: int):
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, tokens = [], [], []
        for _, _, data, offsets in text_chunks(batch.column("text")):
            shingles, first = shingle_hashes(*word_hashes(data, offsets), width)
            filled = np.flatnonzero(np.diff(first))
            least = np.zeros((len(offsets) - 1, TOKENS), np.uint32)
            if len(filled):
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for i in range(TOKENS):
                    least[filled, i] = np.minimum.reduceat((short ^ _FLIP[i]) * _TURN[i], first[:-1][filled])
            tokens += [row.tobytes() for row in least]
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                found = np.unique(shingles[a:b])
                sizes.append(len(found))
                digests.append(_digest(found))
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(tokens, pa.binary()),
            ],
            ["doc_id", "text_hash", "n_shingles", "digest", "tokens"],
        )

    return sketch


def _token_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _roots(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The root node of every tree that a unit's tokens lead to."""
    tokens = _token_matrix(batch.column("tokens"))[:, : 2 * TREES].astype(np.uint64)
    trees = np.arange(1, TREES + 1, dtype=np.uint64) << np.uint64(32)
    nodes = mix(mix(tokens[:, ::2] + trees) + tokens[:, 1::2])
    bounds = pa.array(np.arange(len(tokens) + 1, dtype=np.int32) * TREES)
    lists = pa.ListArray.from_arrays(bounds, pa.array(nodes.ravel().view(np.int64)))
    return pa.RecordBatch.from_arrays([batch.column("digest"), lists], ["digest", "nodes"])


def _branch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per unit and branch of its node, by the tokens the node picks.

    ``used`` has a bit for every token on the way to the node. All units of
    the node agree on those, so that they would part nothing again."""
    tokens = _token_matrix(batch.column("tokens"))
    node, used = (np.asarray(batch.column(c)).view(np.uint64) for c in ("node", "used"))
    rows, taken, out, ways = np.arange(len(node)), used, [], []
    for j in range(BRANCHES):
        picked = mix(node + np.uint64(j + 1))
        place = picked % np.uint64(TOKENS)
        while (again := (taken >> place) & np.uint64(1)).any():
            place = (place + again) % np.uint64(TOKENS)
        bit = np.uint64(1) << place
        taken = taken | bit
        token = tokens[rows, place.astype(np.int64)].astype(np.uint64)
        out.append(mix(picked ^ mix(token + np.uint64(1))))
        ways.append(used | bit)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.stack(x, 1).ravel().view(np.int64)) for x in (out, ways)]
        + [batch.column(c).take(np.repeat(rows, BRANCHES)) for c in ("digest", "n")],
        ["node", "used", "digest", "before"],
    )


def _alike(
    briefs: np.ndarray, sizes: np.ndarray, brief: np.ndarray, size: int, agree: int, percent: int
) -> np.ndarray:
    """Which sets may be similar to another: their sizes allow for it, and
    they agree with it on at least ``agree`` minwise tokens."""
    fits = 100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
    return fits & (np.count_nonzero(briefs == brief, axis=1) >= agree)


def _compare_nodes(agree: int, percent: int):
    """Spanning links of each node's graph of units that agree on at least
    ``agree`` minwise tokens and are of like size. One byte of each token is compared: tokens that
    agree are never missed, and one in 256 others passes for the exact
    comparison to refute."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["node"]):
            tokens = np.frombuffer(b"".join(table.column("brief").to_pylist()), np.uint8).reshape(-1, TOKENS)
            sizes = np.asarray(table.column("n_shingles"))
            starts = group_starts(table, ["node"]).tolist()
            left, right = [], []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                apart = np.arange(a, b)
                while len(apart) > 1:
                    root, frontier, apart = apart[0], [apart[0]], apart[1:]
                    while frontier and len(apart):
                        seed = frontier.pop()
                        near = _alike(tokens[apart], sizes[apart], tokens[seed], sizes[seed], agree, percent)
                        if near.any():
                            joined = apart[near].tolist()
                            left += [root] * len(joined)
                            right += joined
                            frontier += joined
                            apart = apart[~near]
            digests = table.column("digest").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [digests.take(pa.array(left, pa.int64())), digests.take(pa.array(right, pa.int64()))], ["a", "b"]
            )

    return compare


def _low_bytes(tokens: pa.Array) -> pa.Array:
    low = (_token_matrix(tokens) & np.uint32(255)).astype(np.uint8)
    return pa.array([row.tobytes() for row in low], pa.binary())


def _briefs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One byte of every token, for comparisons inside nodes."""
    return pa.RecordBatch.from_arrays(
        [batch.column("digest"), _low_bytes(batch.column("tokens")), batch.column("n_shingles")],
        ["digest", "brief", "n_shingles"],
    )


def candidate_links(units: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links between units (``digest``, ``tokens``, ``n_shingles``) that join
    every pair of similar ones into one candidate class with high probability,
    and the nodes (``node``, ``digest``) in which such pairs have met."""
    # The tokens of a pair at the threshold agree binomially; three in a
    # hundred thousand such pairs agree on fewer than this many.
    agree = _least_agreement(percent / 100, 4)
    roots = map_arrow(units.select("digest", "tokens"), _roots, "digest binary, nodes array<long>")
    nodes = roots.select("digest", F.posexplode("nodes").alias("tree", "node")).select(
        "node", F.expr("shiftleft(3L, 2 * tree)").alias("used"), "digest", F.lit(None).cast("long").alias("before")
    )
    briefs = map_arrow(units.select("digest", "tokens", "n_shingles"), _briefs, "digest binary, brief binary, n_shingles long")
    briefs = materialize(briefs)
    links = met = None
    for depth in range(DEPTH + 1):
        # Most nodes hold one unit, which need not be shuffled to learn so.
        sizes = materialize(nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"))
        crowded = materialize(_with_ids_of(nodes, sizes, "node").join(sizes, "node"))
        small = crowded.where(F.col("n") <= NODE_LIMIT).select("node", "digest")
        small = small.join(_with_ids_of(briefs, small, "digest"), "digest")
        found = (
            small.select("node", "digest", "brief", "n_shingles")
            .repartition("node")
            .sortWithinPartitions("node", "digest")
            .mapInArrow(_compare_nodes(agree, percent), "a binary, b binary")
        )
        # Units that a branching hardly parts are near copies of each other;
        # those that only share a common passage part sooner. To branch them
        # again would repeat them in ever more nodes.
        dense = F.coalesce(3 * F.col("n") > 2 * F.col("before"), F.lit(False)) | F.lit(depth == DEPTH)
        large = crowded.where(F.col("n") > NODE_LIMIT)
        least = large.where(dense).groupBy("node").agg(F.min("digest").alias("a"))
        found = found.unionByName(large.where(dense).join(least, "node").select("a", F.col("digest").alias("b")))
        found = materialize(found.distinct())
        links = found if links is None else links.unionByName(found)
        ends = crowded.where((F.col("n") <= NODE_LIMIT) | dense).select("node", "digest")
        met = ends if met is None else met.unionByName(ends)
        large = large.where(~dense)
        if large.isEmpty():
            return links, met
        tokens = _with_ids_of(units.select("digest", "tokens"), large, "digest")
        wide = large.select("node", "used", "digest", "n").join(tokens, "digest")
        nodes = materialize(map_arrow(wide, _branch, "node long, used long, digest binary, before long"))


def _least_agreement(share: float, deviations: float) -> int:
    """The number of minwise tokens on which a pair of similarity ``share``
    agrees, less so many standard deviations."""
    return max(1, int(TOKENS * share - deviations * (TOKENS * share * (1 - share)) ** 0.5))


def _compare_sets(percent: int):
    """Spanning links of each block's graph of sets whose Jaccard similarity
    is at least ``percent``; sets that share a ``piece`` count as joined."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["class", "block"]):
            bounds = group_starts(table, ["class", "block"]).tolist()
            names, pieces, packed = (table.column(c).to_pylist() for c in ("digest", "piece", "shingles"))
            briefs = np.frombuffer(b"".join(table.column("brief").to_pylist()), np.uint8).reshape(-1, TOKENS)
            left, right = [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                rows = list({names[i]: i for i in range(a, b)}.values())
                sets = [np.frombuffer(packed[i], np.uint64) for i in rows]
                for i, j in _join_pieces(sets, briefs[rows], [pieces[i] for i in rows], percent):
                    left.append(names[rows[i]])
                    right.append(names[rows[j]])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["a", "b"])

    return compare


def _join_pieces(
    sets: list[np.ndarray], briefs: np.ndarray, pieces: list[bytes], percent: int
) -> Iterator[tuple[int, int]]:
    """Links that join all sets connected by similar pairs, each set being
    compared only with those that nothing has joined it to yet."""
    piece = np.unique(np.array(pieces, object), return_inverse=True)[1]
    if not piece.any():
        return
    # One in ten million pairs at the threshold agrees on fewer tokens.
    agree = _least_agreement(percent / 100, 6)
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ids = np.split(ids, np.cumsum(sizes)[:-1])
    marked = np.zeros(max(i.max() for i in ids) + 1, bool)
    apart = np.arange(len(sets))
    while len(apart) > 1:
        own = piece[apart] == piece[apart[0]]
        frontier, apart = apart[own].tolist(), apart[~own]
        held = briefs[apart]
        while frontier and len(apart):
            seed = frontier.pop()
            likely = apart[_alike(held, sizes[apart], briefs[seed], sizes[seed], agree, percent)]
            if not len(likely):
                continue
            marked[ids[seed]] = True
            begins = np.concatenate([[0], np.cumsum(sizes[likely])[:-1]])
            shared = np.add.reduceat(marked[np.concatenate([ids[i] for i in likely])], begins, dtype=np.int64)
            marked[ids[seed]] = False
            near = likely[100 * shared >= percent * (sizes[seed] + sizes[likely] - shared)]
            if len(near):
                for other in near.tolist():
                    yield seed, other
                joined = np.isin(piece[apart], piece[near])
                frontier += apart[joined].tolist()
                apart, held = apart[~joined], held[~joined]


def _undecided(percent: int):
    """The members of each node that may be similar to one of another piece.
    Nodes of several blocks are passed on whole."""
    agree = _least_agreement(percent / 100, 6)

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["node"]):
            bounds = group_starts(table, ["node"]).tolist()
            briefs = np.frombuffer(b"".join(table.column("brief").to_pylist()), np.uint8).reshape(-1, TOKENS)
            sizes, blocks = (np.asarray(table.column(c)) for c in ("size", "blocks"))
            piece = np.unique(np.array(table.column("piece").to_pylist(), object), return_inverse=True)[1]
            stays = blocks > 1
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                for i in range(a, b if not stays[a] else a):
                    near = _alike(briefs[a:b], sizes[a:b], briefs[i], sizes[i], agree, percent)
                    stays[i] = (near & (piece[a:b] != piece[i])).any()
            yield from table.select(["node", "digest", "main", "blocks", "parts"]).filter(pa.array(stays)).to_batches()

    return undecided


def _least_tokens(found: np.ndarray) -> np.ndarray:
    """The minwise tokens of one set."""
    least = np.full(TOKENS, 2**32 - 1, np.uint32)
    for at in range(0, len(found), 4096):
        short = (found[at : at + 4096] >> np.uint64(32)).astype(np.uint32)[:, None]
        np.minimum(least, ((short ^ _FLIP) * _TURN).min(0), out=least)
    return least


def _packed_sets(width: int):
    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(batch.column("text"), width))
        names = pa.array([_digest(s) for s in sets], pa.binary())
        table = pa.RecordBatch.from_arrays(
            [
                batch.column("digest"),
                batch.column("class"),
                pa.array([_least_tokens(s).astype(np.uint8).tobytes() for s in sets], pa.binary()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ],
            ["digest", "class", "brief", "shingles"],
        )
        return table.filter(pc.equal(names, batch.column("digest")))

    return pack


def _weight() -> Column:
    """What a set of ``shingles`` counts for in a block."""
    return F.expr("least(4, 1 + length(shingles) div 4096)")


def _crowds(members: DataFrame) -> DataFrame:
    """The classes that need several blocks: members and their weight."""
    sizes = members.groupBy("class").agg(F.count("*").alias("n"), F.sum(_weight()).alias("weight"))
    return sizes.where(F.col("weight") > BLOCK_LIMIT)


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each class to blocks; a few go to all of them."""
    sizes = _crowds(members)
    blocks = F.ceil(F.col("weight") / BLOCK_LIMIT).cast("int")
    spread = F.xxhash64("digest", F.lit(1))
    everywhere = F.pmod(spread, F.col("n")) < SHARED_MEMBERS
    own = F.array(F.coalesce(F.pmod(F.xxhash64("digest"), blocks).cast("int"), F.lit(0)))
    # Few classes are large, so the sets stay where they are.
    return members.join(F.broadcast(sizes), "class", "left").withColumn(
        "block", F.explode(F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(own))
    )


def _with_ids_of(docs: DataFrame, members: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``members``, and a few others.

    A bit map of hashed keys, of a bounded size, tells most other rows apart
    where they are read, so that they are not shuffled."""
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS))
    part, bit = F.shiftright(place, 15).alias("_part"), place.bitwiseAND(32767)
    marks = members.select(part, bit.alias("_bit")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    found = docs.withColumns({"_part": part, "_bit": bit.cast("int")}).join(F.broadcast(marks), "_part")
    byte = F.conv(F.hex(F.expr("substring(_map, _bit div 8 + 1, 1)")), 16, 10).cast("int")
    return found.where(F.call_function("getbit", byte, F.col("_bit") % 8) == 1).select(docs.columns)


def _links_in(blocks: DataFrame, percent: int) -> DataFrame:
    return (
        blocks.select("class", "block", "digest", "piece", "brief", "shingles")
        .repartition("class", "block")
        .sortWithinPartitions("class", "block")
        .mapInArrow(_compare_sets(percent), "a binary, b binary")
    )


def _join_the_rest(members: DataFrame, links: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Links between the pieces that the blocks of large classes left apart.
    They are compared within the nodes in which candidates ``met``; in a node
    that is itself large, all but its largest piece with every block."""
    crowd = _crowds(members)
    if crowd.isEmpty():
        return links
    pieces = connected_components(links).select(F.col("node").alias("digest"), F.col("root").alias("piece"))
    links = pieces.select(F.col("digest").alias("a"), F.col("piece").alias("b"))  # the same classes by fewer links
    found = members.drop("piece").join(crowd.select("class"), "class").drop("class").join(pieces, "digest", "left")
    found = found.withColumn("piece", F.coalesce("piece", "digest"))
    size = F.expr("length(shingles) div 8").alias("size")
    known = found.select("digest", "piece", "brief", size, _weight().alias("weight")).dropDuplicates(["digest"])
    met = materialize(met.join(known, "digest"))
    sizes = met.groupBy("node", "piece").agg(F.sum("weight").alias("m"))
    main = sizes.groupBy("node").agg(F.max(F.struct("m", "piece")).alias("main"), F.sum("m").alias("n"))
    rest = main.where(F.col("main.m") < F.col("n")).select(
        "node",
        F.col("main.piece").alias("main"),
        F.ceil(F.col("n") / BLOCK_LIMIT).cast("int").alias("blocks"),
        F.ceil((F.col("n") - F.col("main.m")) / BLOCK_LIMIT).cast("int").alias("parts"),
    )
    open_ = met.join(rest, "node").repartition("node").sortWithinPartitions("node")
    open_ = materialize(
        open_.mapInArrow(_undecided(percent), "node long, digest binary, main binary, blocks int, parts int")
    )
    if open_.isEmpty():
        return links
    open_ = open_.join(found, "digest").withColumnRenamed("node", "class")
    block = F.pmod(F.xxhash64("digest"), "blocks").cast("int")
    part = F.pmod(F.xxhash64("digest"), "parts").cast("int")
    numbers = F.sequence(F.lit(0), F.col("parts") - 1)
    against = open_.withColumn("part", F.explode(numbers)).withColumn("block", F.struct(block, "part"))
    numbers = F.sequence(F.lit(0), F.col("blocks") - 1)
    apart = open_.where("blocks > 1 and piece <> main").withColumn("other", F.explode(numbers))
    apart = apart.withColumn("block", F.struct(F.col("other"), part))
    columns = ["class", F.xxhash64("block").alias("block"), "digest", "piece", "brief", "shingles"]
    more = _links_in(against.select(*columns).unionByName(apart.select(*columns)), percent)
    return links.unionByName(materialize(more))


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Classes of documents whose shingle sets are linked by a Jaccard
    similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns
    are not read): ``doc_id``, ``n_shingles`` (the set's size),
    ``component_id`` (the smallest id of the class), ``kept`` (whether the
    row has that id, so one document of each class stays) and ``text_hash``
    (``xxhash64`` of the text, to tell rows apart that share an id).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows without an id are linked only through an equal set; a class that has
    no id at all has a null ``component_id`` and its rows are kept. Rows that
    repeat an id get the same verdict if their texts are equal.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, tokens binary"
    sketch = materialize(map_arrow(docs, _sketches(width), schema))
    units = materialize(
        sketch.where("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.any_value("tokens").alias("tokens"),
            F.any_value("n_shingles").alias("n_shingles"),
        )
    )
    links, met = candidate_links(units.select("digest", "tokens", "n_shingles"), percent)
    classes = connected_components(links).select(F.col("node").alias("digest"), F.col("root").alias("class"))
    members = classes.join(units, "digest").select("digest", "class", F.col("first_id").alias("doc_id"))
    members = materialize(members)
    texts = _with_ids_of(docs, members).join(members, "doc_id").select("digest", "class", "text")
    sets = materialize(
        map_arrow(texts, _packed_sets(width), "digest binary, class binary, brief binary, shingles binary")
    ).withColumn("piece", F.col("digest"))
    links = _join_the_rest(sets, materialize(_links_in(_blocks(sets), percent)), met, percent)
    joined = connected_components(links).select(F.col("node").alias("digest"), F.col("root").alias("class"))
    linked = units.join(joined, "digest").select("digest", "class", "first_id")
    ids = linked.groupBy("class").agg(F.min("first_id").alias("component_id"))
    verdict = linked.join(ids, "class").select("digest", "component_id")
    alone = units.select("digest", "first_id").join(verdict, "digest", "left")
    alone = alone.select("digest", F.coalesce("component_id", "first_id").alias("component_id"))
    return (
        sketch.select("doc_id", "text_hash", "n_shingles", "digest")
        .join(alone, "digest", "left")
        .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", "kept", "text_hash")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents (see ``near_duplicates``)."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
