"""Repeated passages, found by content-defined chunks.

A rolling gear hash over the last 16 bytes decides where a text is cut, so
text inserted or deleted elsewhere moves no cut inside an unchanged passage.
Equal chunks have equal digests; a run of neighbouring chunks that an
earlier document already holds is a repeated passage.

Chunks average ``CHUNK`` bytes. A passage loses at most the chunks at its
two ends, so with short chunks nearly all of it is found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.arrow_text import BLANKS, U64, map_arrow, mix, text_chunks
from eventide.operators.ordered import materialize

CHUNK = 24
LEAST_CHUNK = 8
MOST_CHUNK = 240
WINDOW = 16

_rng = np.random.Generator(np.random.PCG64(11))
_GEAR = _rng.integers(0, 2**32, 256, dtype=np.uint32)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | U64(1)
_INSIDE = np.zeros(256, bool)
_INSIDE[0x80:0xC0] = True  # bytes inside a UTF-8 character
_BLANK = np.zeros(256, bool)
_BLANK[list(BLANKS)] = True


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every chunk of the texts that lie end to end in ``data``."""
    lengths = np.diff(offsets)
    at = np.arange(len(data)) + WINDOW * np.repeat(np.arange(len(lengths)), lengths)
    gear = np.zeros(len(data) + WINDOW * len(lengths), np.uint32)
    gear[at] = _GEAR[data]
    step = 1
    while step < WINDOW:  # the hash of 2n bytes is made of two hashes of n bytes
        gear[step:] += gear[:-step] << np.uint32(step)
        step *= 2
    cut = gear[at] < np.uint32(2**32 // CHUNK)
    starts = np.flatnonzero(cut[:-1] & ~_INSIDE[data[1:]]) + 1
    # A text's start counts as a cut, so no text moves the cuts of the next one.
    starts = np.union1d(starts, offsets[:-1][lengths > 0])
    starts = starts[(np.diff(starts, prepend=-LEAST_CHUNK) >= LEAST_CHUNK) | np.isin(starts, offsets[:-1])]
    lengths = np.diff(starts, append=len(data))
    parts = (lengths - 1) // MOST_CHUNK + 1  # text that repeats itself may hold no cut
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + inner * MOST_CHUNK


def _chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch.column("doc_id")
    parts = []
    for row, _, data, offsets in text_chunks(batch.column("text")):
        if not len(data):
            continue
        starts = _cuts(data, offsets)
        power = np.multiply.accumulate(np.full(min(len(data), 1 << 16), 0x9E3779B97F4A7C15, np.uint64))
        lengths = np.diff(starts, append=len(data))
        place = np.arange(len(data)) - np.repeat(starts, lengths)
        digest = mix(np.add.reduceat(_BYTE[data] * power[place % len(power)], starts) + lengths.astype(np.uint64))
        doc = np.searchsorted(offsets, starts, "right") - 1
        first = np.searchsorted(starts, offsets[:-1])
        characters = np.add.reduceat((~_INSIDE[data]).astype(np.int64), starts)
        ends = np.cumsum(characters)
        before = np.concatenate([[0], ends])[first][doc]
        blank = _BLANK[data]
        opens = ~blank
        opens[1:] &= blank[:-1]
        opens[starts[first[first < len(starts)]]] |= ~blank[starts[first[first < len(starts)]]]
        words = np.add.reduceat(opens.astype(np.int64), starts)
        number = np.arange(len(starts)) - first[doc]
        filled = np.flatnonzero(np.diff(offsets))
        version = np.zeros(len(offsets) - 1, np.uint64)  # tells texts under one id apart
        version[filled] = np.add.reduceat(mix(digest + number.astype(np.uint64)), first[filled])
        parts.append(
            pa.RecordBatch.from_arrays(
                [
                    pa.array(digest.view(np.int64)),
                    ids.take(pa.array(row + doc)),
                    pa.array((version >> U64(33)).astype(np.int32)[doc]),
                    pa.array(number.astype(np.int32)),
                    pa.array(ends - characters - before),
                    pa.array(ends - before),
                    pa.array(words.astype(np.int32)),
                ],
                ["digest", "doc_id", "version", "number", "start", "end", "words"],
            )
        )
    if not parts:
        names = ["digest", "doc_id", "version", "number", "start", "end", "words"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array([], k) for k in kinds], names)
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def repeated_passages(docs: DataFrame, least_words: int = 20, least_characters: int = 200) -> DataFrame:
    """Passages that a document with a smaller id already holds.

    Returns one row per passage whose whole repeated chunks hold at least
    ``least_words`` words or, as in text written without blanks,
    ``least_characters`` characters: ``doc_id``, ``start`` and ``end``
    (characters, end exclusive), ``words`` and ``first_doc_id``, the smallest
    id of a document that holds the passage's longest chunk. The first holder of a passage has no row, nor
    has text that repeats only inside one document, such as a refrain.

    Only ``doc_id`` and ``text`` are read. Rows without an id or text take no
    part. Rows that repeat an id and a text count as one.
    """
    chunks = materialize(
        map_arrow(
            docs.select("doc_id", "text").where("doc_id is not null and text is not null"),
            _chunks,
            "digest long, doc_id long, version int, number int, start long, end long, words int",
        )
    )
    holders = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    shared = holders.where("first_doc_id < last").select("digest", "first_doc_id")
    repeated = chunks.join(shared, "digest").where("first_doc_id < doc_id")
    document = Window.partitionBy("doc_id", "version").orderBy("number")
    runs = repeated.withColumn("run", F.col("number") - F.dense_rank().over(document))
    return (
        runs.dropDuplicates(["doc_id", "version", "number"])
        .groupBy("doc_id", "version", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
            F.max_by("first_doc_id", F.struct(F.col("end") - F.col("start"), -F.col("start"))).alias("first_doc_id"),
        )
        .where((F.col("words") >= least_words) | (F.col("end") - F.col("start") >= least_characters))
        .select("doc_id", "start", "end", "words", "first_doc_id")
    )


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages (``doc_id``, ``start``, ``end``) taken
    out of ``text``; all other columns and rows stay as they are."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cut"))
    last = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    kept = F.aggregate(
        "_cut",
        last,
        lambda a, s: F.struct(
            F.concat(a["text"], F.substring(F.col("text"), a["at"].cast("int") + 1, (s["start"] - a["at"]).cast("int"))).alias("text"),
            F.greatest(a["at"], s["end"]).alias("at"),
        ),
        lambda a: F.concat(a["text"], F.substring(F.col("text"), a["at"].cast("int") + 1, F.length("text"))),
    )
    rows = docs.select(F.struct(*docs.columns).alias("_all"), "doc_id", "text").join(spans, "doc_id", "left")
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(kept)
    return rows.select(F.col("_all").withField("text", text).alias("_all")).select("_all.*")


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of all documents (see ``repeated_passages``)."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
