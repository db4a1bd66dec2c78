"""How text filters overlap, in every order in which they could run.

A filter that runs late finds less to remove, since earlier ones have taken
some of its documents. The audit counts, for every order of the filters and
every step, what is removed there, what was gone already and what is lost
with it. Documents are first counted by the set of filters they fail, so the
orders are worked out on a few rows per part.

Filters:

* ``A``: under 50 words
* ``B``: under 65% of the words are distinct
* ``C``: over 5% of the characters are capitals ``A-Z``
* ``D``: holds one of ``#$%&*|``
* ``E``: the same text stands under a smaller ``doc_id``

Word counts come from the rows of a document-term matrix. Null texts are
empty, a null source is the part ``""``, a row without ``doc_id`` never fails
``E``, and rows that repeat an id are counted one by one. Of labels that
repeat an id, one that is 1 is enough. Without documents there are no rows.
"""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.arrow_text import count_per_text
from eventide.llm.term_matrix import row_sums, term_matrix
from eventide.operators.ordered import materialize

FILTERS = "ABCDE"


_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_MARK = np.isin(np.arange(256), list(b"#$%&*|"))
_OPENS = (np.arange(256) & 0xC0) != 0x80  # first bytes of characters


def _marks(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Whether each text has too many capitals, and whether it holds a mark."""
    capitals, characters, marks = (count_per_text(table[data], offsets) for table in (_CAPITAL, _OPENS, _MARK))
    return [100 * capitals > 5 * characters, marks > 0]


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``fails``, the letters of all filters that
    the document (``doc_id``, ``source``, ``text``) fails."""
    rows = docs.select("doc_id", "source", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    shards, _, _ = term_matrix(rows, _marks, "loud boolean, marked boolean")
    measured = materialize(row_sums(shards))
    # The first document of each text is found again by its id, so a text
    # with many copies is no hot key.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    fails = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_terms") < 65 * F.col("n_words"),
        "C": F.col("loud"),
        "D": F.col("marked"),
        "E": F.col("first").isNull() & F.col("doc_id").isNotNull(),
    }
    letters = F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in fails.items()])
    return measured.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "source", letters.alias("fails"))


def interactions(counted: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every order and step of ``filters``, per part.

    ``counted`` has ``part``, ``fails`` (letters), ``documents``, ``good`` and
    ``toxic``, the numbers of documents that fail exactly these filters.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = counted.withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    fails_here = F.expr("contains(fails, substring(filter_order, step, 1))")
    gone_before = F.expr("translate(fails, left(filter_order, step - 1), '') <> fails")
    removed = fails_here & ~gone_before

    def total(what, condition):
        return F.sum(F.when(condition, what).otherwise(0))

    documents = F.col("documents")
    # Of k failed filters, each comes first in one of k orders.
    share = (documents * math.factorial(len(filters)) / F.length("fails")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(documents, ~fails_here & ~gone_before).alias("kept"),
        total(documents, removed).alias("removed"),
        total(documents, fails_here & gone_before).alias("redundant"),
        total(documents, fails_here & (F.length("fails") == 1)).alias("unique_fails"),
        total(F.col("good"), removed).alias("good_lost"),
        total(F.col("toxic"), removed).alias("toxic_lost"),
        total(share, fails_here).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of all filters over ``docs`` by source; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``."""
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = failed_filters(docs).join(marks, "doc_id", "left")
    part = F.coalesce("source", F.lit(""))
    counted = rows.groupBy(part.alias("part"), "fails").agg(
        F.count("*").alias("documents"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )
    return interactions(counted)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps of all filters over the ``documents`` table, by source."""
    return audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
