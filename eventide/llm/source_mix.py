"""Mixing documents so that each source reaches a target share of words.

Every source gets a target size; target over size is how often each of its
documents is to be taken on average. The whole part is taken as copies. The
fractional part is settled by pivotal rounding: two documents exchange words
at random until one is taken fully or not at all, with odds that leave every
document's expected copies as they were and the source's total unchanged. The
other one meets the next document, and what is left of each block of
documents meets in further blocks, up to one document per source and size
class. Those few are settled against the words still missing.

Only DataFrame operations are used. No step holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 64


def word_count(text: str = "text") -> Column:
    """Number of runs without spaces and ``\\t\\n\\v\\f\\r``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets of all sources (rows ``source``, ``source_size``), as column
    ``target``.

    Sources in order of their names, null last, have the given weights in
    turn and share the sum of all sizes by weight. No target exceeds ``most``
    times its source's size; the excess goes to the others by weight. All
    windows run over one row per source.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    known = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    known = known.withColumn("_full", F.col("_cap") / F.col("_weight")).withColumn(
        "_total", F.sum("source_size").over(everything)
    )
    # In this order sources fill up one after the other as the level rises.
    order = Window.orderBy("_full", "_weight", F.asc_nulls_last("source"))
    capped = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_ = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    known = known.withColumn("_level", (F.col("_total") - capped) / open_)
    fits = F.when(F.col("_level") <= F.col("_full"), F.col("_level"))
    level = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("_cap", F.coalesce(level * F.col("_weight"), F.col("_cap")))
    return known.withColumn("target", target).select("source", "source_size", "target")


def _chance(a: Column, b: Column) -> Column:
    """A number from 0 to 1 that depends only on two documents."""
    return F.pmod(F.xxhash64(F.lit(17), a["key"], b["key"]), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _meet(state: Column, b: Column) -> Column:
    """Let the held document exchange words with the next one."""
    a = state["held"]
    room_a, room_b = a["size"] - a["mass"], b["size"] - b["mass"]
    to_a, to_b = F.least(room_a, b["mass"]), F.least(a["mass"], room_b)
    fill_a = _chance(a, b) * (to_a + to_b) < to_b
    total = a["mass"] + b["mass"]
    # The exact 0 and size, not sums that rounding could miss.
    mass_a = F.when(fill_a, F.when(room_a <= b["mass"], a["size"]).otherwise(total)).otherwise(
        F.when(a["mass"] <= room_b, F.lit(0.0)).otherwise(total - b["size"])
    )
    mass_b = F.when(fill_a, F.when(room_a <= b["mass"], total - a["size"]).otherwise(F.lit(0.0))).otherwise(
        F.when(a["mass"] <= room_b, total).otherwise(b["size"])
    )
    settled = (mass_a <= 0) | (mass_a >= a["size"])
    new_a, new_b = a.withField("mass", mass_a), b.withField("mass", mass_b)
    return F.struct(
        F.when(settled, new_b).otherwise(new_a).alias("held"),
        F.concat(state["done"], F.array(F.when(settled, new_a).otherwise(new_b))).alias("done"),
    )


def _settle(units: DataFrame) -> DataFrame:
    """Round the mass of all units (``source``, ``unit``: ``key``, ``size``,
    ``mass`` and more) to nothing or their size, source by source."""
    units = units.withColumn("class", F.floor(F.log2(F.col("unit.size"))).cast("int"))
    groups = units.groupBy("source", "class").agg(F.count("*").alias("n"))
    left, right = units.alias("u"), groups.alias("g")
    open_ = left.join(right, F.col("u.source").eqNullSafe(F.col("g.source")) & (F.col("u.class") == F.col("g.class")))
    open_ = open_.select("u.source", "u.class", "u.unit", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    open_ = materialize(open_.withColumn("block", F.pmod(F.xxhash64("unit.key", F.lit(3)), F.col("blocks"))))
    most = open_.agg(F.max("blocks")).first()[0] or 0
    settled = []
    while most:
        blocks = open_.groupBy("source", "class", "blocks", "block").agg(F.sort_array(F.collect_list("unit")).alias("all"))
        first = F.struct(F.col("all")[0].alias("held"), F.slice("all", 1, 0).alias("done"))
        met = F.aggregate(F.slice("all", 2, F.size("all")), first, _meet)
        met = materialize(blocks.select("source", "class", "blocks", "block", met.alias("met")))
        settled.append(met.select("source", F.explode("met.done").alias("unit")))
        fewer = F.ceil(F.col("blocks") / BLOCK)
        open_ = met.select(
            "source", "class", F.col("met.held").alias("unit"), fewer.alias("blocks"), F.pmod("block", fewer).alias("block")
        )
        most = 0 if most == 1 else -(-most // BLOCK)
    # One unit per source and size class is left, largest first.
    last = open_.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("unit.size", "unit")), asc=False).alias("all"))
    add = lambda field: F.aggregate("all", F.lit(0.0), lambda s, x: s + x["unit"][field])
    start = F.struct(add("mass").alias("missing"), add("size").alias("room"), F.slice(F.col("all.unit"), 1, 0).alias("done"))

    def decide(state: Column, x: Column) -> Column:
        unit, missing = x["unit"], state["missing"]
        room = state["room"] - unit["size"]  # of the smaller units still to come
        take = F.greatest(unit["size"] - missing, F.lit(0.0)) <= F.greatest(missing - room, F.lit(0.0))
        take = take | ((unit["size"] <= missing) & (missing > 0))
        mass = F.when(take, unit["size"]).otherwise(F.lit(0.0))
        return F.struct(
            (missing - mass).alias("missing"), room.alias("room"), F.concat(state["done"], F.array(unit.withField("mass", mass))).alias("done")
        )

    settled.append(last.select("source", F.explode(F.aggregate("all", start, decide)["done"]).alias("unit")))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes every document.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, ``source``;
    other columns are not read): ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source), ``copies`` and ``taken``
    (words taken, repeats counted). Texts without words are taken as often as
    the whole part says; rows that agree in id, source and size are taken
    equally often. A null source is a source of its own. Reruns agree.
    """
    counted = docs.select("doc_id", "source", word_count().alias("size"))
    units = materialize(counted.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(sizes, weights, most)
    units, targets = units.alias("u"), targets.alias("t")
    units = units.join(targets, F.col("u.source").eqNullSafe(F.col("t.source"))).select("u.*", "source_size", "target")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.withColumn("_whole", F.floor(ratio).cast("int")).withColumn("_part", ratio - F.floor(ratio))
    mass = (F.col("size") * F.col("rows")).cast("double")
    unit = F.struct(
        F.xxhash64("doc_id", "size", F.lit(5)).alias("key"),
        F.col("doc_id"),
        F.col("size").alias("words"),
        "rows",
        "source_size",
        "target",
        F.col("_whole").alias("whole"),
        mass.alias("size"),
        (mass * F.col("_part")).alias("mass"),
    )
    some = (F.col("_part") > 0) & (mass > 0)
    certain = units.where(~some).select("source", unit.withField("mass", F.lit(0.0)).alias("unit"))
    decided = certain.unionByName(_settle(units.where(some).select("source", unit.alias("unit"))))
    copies = F.col("unit.whole") + F.when((F.col("unit.mass") > 0), 1).otherwise(0)
    return decided.select(
        F.col("unit.doc_id").alias("doc_id"),
        "source",
        F.col("unit.words").alias("size"),
        F.col("unit.source_size").alias("source_size"),
        F.col("unit.target").alias("target"),
        copies.alias("copies"),
        (copies * F.col("unit.words")).alias("taken"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("unit.rows"))).alias("_row"),
    ).drop("_row")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken."""
    plan = mix_sources(docs, weights, most).select("doc_id", "source", "size", "copies").distinct().where("copies > 0")
    keyed = docs.select(F.struct(*docs.columns).alias("all"), "doc_id", "source", word_count().alias("words")).alias("d")
    plan = plan.alias("p")
    match = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("d.source").eqNullSafe(F.col("p.source"))
    taken = keyed.join(plan, match & (F.col("d.words") == F.col("p.size")))
    repeated = taken.select("d.all", F.explode(F.sequence(F.lit(1), F.col("p.copies"))))
    return repeated.select("all.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes (see ``mix_sources``)."""
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
