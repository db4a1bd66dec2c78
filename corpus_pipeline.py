"""From raw documents to token ids for training, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before it kept and the folder of the tables, and returns the
documents it keeps, with the same columns; the last adds token ids.
``run(spark, root)`` applies all of them to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import credentials, near_duplicates, pieces, source_mix, toxicity
from eventide.operators.ordered import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.7."""
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = toxicity.score(docs.withColumn("_all", F.struct(*docs.columns)).select("_all", "text"), model)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("_all.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Rows that share an id but not their text are judged one by one; of rows
    that repeat both, one stays.
    """
    found = near_duplicates.near_duplicates(docs).where("not kept")
    dropped = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("_all"), "doc_id", F.xxhash64("text").alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
    copies = Window.partitionBy("doc_id", "_text").orderBy(F.lit(0))
    kept = rows.join(dropped, same, "left_anti").withColumn("_copy", F.row_number().over(copies))
    return kept.where("_copy = 1").select("_all.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mask; no document goes."""
    masked = credentials.mask_credentials(docs, credentials.learn_formats(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as its source's target share asks for."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's sentence pieces (``pieces``, ``n_pieces``)."""
    return pieces.encode_pieces(docs, pieces.PieceCodec.from_file(pieces.default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("credentials", mask_credentials),
    ("source mix", mix_sources),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written
    once and read by the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
