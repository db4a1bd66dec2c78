"""A sparse matrix of documents by words, in shards.

Every task counts the words of some megabytes of texts at a time and keeps
them as one shard in compressed sparse rows. A shard stores only the columns
of words that it holds; the words of all shards then get numbers that hold in
the whole table, and these name the shard's columns. What is shuffled is one
row per word and shard, not one per word and document.

A shard is one row: ``shard``, ``about`` (the documents' other columns),
``row_ends`` (where each document's cells end, from 0), ``places`` (which of
the shard's columns each cell is in) and ``counts``. Words are maximal runs
without blanks (the space and the bytes ``\\x09-\\x0D``), as written; null
texts are empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from eventide.llm.arrow_text import text_chunks, word_array
from eventide.operators.ordered import materialize
from eventide.session import ship_package

SHARD_BYTES = 16 << 20
NUMBER_RANGES = 1024

Measure = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _count_words(measure: Measure | None, names: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column("text"), SHARD_BYTES):
                words, first = word_array(data, offsets)
                coded = words.dictionary_encode()
                size = max(1, len(coded.dictionary))
                owner = np.repeat(np.arange(b - a), np.diff(first))
                cells, counts = np.unique(owner * size + np.asarray(coded.indices), return_counts=True)
                ends = np.searchsorted(cells, np.arange(1, b - a + 1) * size)
                more = [pa.array(x) for x in measure(data, offsets)] if measure else []
                about = pa.StructArray.from_arrays([*batch.column("about").slice(a, b - a).flatten(), *more], names)
                columns = [
                    pa.array([shard]),
                    _one_list(about),
                    _one_list(pa.array(ends, pa.int64())),
                    _one_list(pa.array(cells % size, pa.int32())),
                    _one_list(pa.array(counts, pa.int32())),
                    _one_list(coded.dictionary.cast(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "about", "row_ends", "places", "counts", "words"])
                shard += 1

    return count


def number_words(words: DataFrame) -> DataFrame:
    """``words`` with ``term``, a number from 0 for each distinct ``word``.

    Words are dealt to ranges by hash and ranked inside each; the ranges take
    turns in handing out numbers, so few numbers below the largest are unused.
    """
    ranges = max(NUMBER_RANGES, int(words.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    dealt = words.withColumn("_range", F.pmod(F.xxhash64("word"), F.lit(ranges)))
    rank = F.dense_rank().over(Window.partitionBy("_range").orderBy("word")).cast("long") - 1
    return dealt.withColumn("term", rank * ranges + F.col("_range")).drop("_range")


def term_matrix(docs: DataFrame, measure: Measure | None = None, measured: str = "") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The shards of ``docs`` (``text`` and any other columns); their columns
    (``shard`` and ``terms``, the number of each column's word); and the
    dictionary (``word`` and ``term``).

    ``measure`` may add columns (``measured``, as DDL) to the documents while
    their texts are at hand; it gets the bytes of some texts and their offsets.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("about"), "text")
    about = StructType([*rows.schema["about"].dataType.fields, *(StructType.fromDDL(measured).fields if measured else [])])
    more = "row_ends array<bigint>, places array<int>, counts array<int>, words array<string>"
    schema = StructType([StructField("shard", LongType()), StructField("about", ArrayType(about)), *StructType.fromDDL(more).fields])
    counted = materialize(rows.mapInArrow(_count_words(measure, about.names), schema))
    numbered = number_words(counted.select("shard", F.posexplode("words").alias("place", "word")))
    columns = numbered.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("place", "term"))).alias("_columns"))
    columns = materialize(columns.select("shard", F.col("_columns.term").alias("terms")))
    return counted.drop("words"), columns, numbered.select("word", "term").distinct()


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ends, counts = (np.asarray(batch.column(c)[i].values) for c in ("row_ends", "counts"))
            total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            sums = [pa.array(total[ends] - total[begins]), pa.array(ends - begins)]
            yield pa.RecordBatch.from_arrays([batch.column("about")[i].values, *sums], ["about", "n_words", "n_terms"])


def row_sums(shards: DataFrame) -> DataFrame:
    """One row per document: its other columns, ``n_words`` (the sum of its
    row) and ``n_terms`` (how many cells of its row are filled)."""
    about = StructField("about", shards.schema["about"].dataType.elementType)
    schema = StructType([about, StructField("n_words", LongType()), StructField("n_terms", LongType())])
    sums = shards.select("about", "row_ends", "counts").mapInArrow(_sum_rows, schema)
    return sums.select("about.*", "n_words", "n_terms")
