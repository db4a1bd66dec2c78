"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over terms on which the label depends: words, word
beginnings, and either of them occurring at least two, three or five times. A text's score comes from its nearest labelled examples by
exact cosine: each votes for its label with a weight that falls with its
distance, and a logistic curve fitted on the examples' own left-one-out
votes turns the share of votes into a probability.

The examples lie in an inverted index whose postings are cut into blocks;
the largest weight of every term in every block bounds the cosine that a
block can reach, so blocks that cannot hold a nearer example are skipped and
the result is still exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package

EXAMPLES = 10_000
TERMS = 500
NEAREST = 15
BLOCK = 64
STEMS = (4, 5, 6)
TIMES = (1, 2, 3, 5)
THRESHOLD = 0.7

_LOWER = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


@lru_cache(100_000)
def _stems(word: bytes) -> list[bytes]:
    """A word and its beginnings (cut between characters)."""
    letters = word.decode("utf-8", "ignore")
    return [word, *(letters[:n].encode() + b"-" for n in STEMS if len(letters) > n)]


def _terms(text: str | None) -> Iterator[bytes]:
    """All distinct terms of a text: stems, marked with how often they occur."""
    for stem, n in Counter(s for w in _words(text) for s in _stems(w)).items():
        for times in TIMES:
            if n >= times:
                yield b"%d %s" % (times, stem)


class NearestExamples:
    """Block-max inverted index of labelled examples."""

    def __init__(self, terms: list[bytes], idf: np.ndarray, vectors: list[dict[int, float]], labels, names) -> None:
        order = sorted(range(len(vectors)), key=lambda i: (sorted(vectors[i]), i))  # like with like: tight blocks
        stems: dict[bytes, list[tuple[int, int]]] = {}
        for i, term in enumerate(terms):
            times, stem = term.split(b" ", 1)
            stems.setdefault(stem, []).append((int(times), i))
        self.stems = {stem: i for i, stem in enumerate(stems)}
        self.terms_of = list(stems.values())
        self.idf = idf
        self.labels = np.asarray(labels, float)[order]
        self.names = np.asarray(names, np.int64)[order]
        self.n_blocks = -(-len(order) // BLOCK)
        #: By block and term: the weights of the term in the block's examples.
        self.postings = np.zeros((self.n_blocks, len(terms), BLOCK), np.float32)
        for place, i in enumerate(order):
            for t, w in vectors[i].items():
                self.postings[place // BLOCK, t, place % BLOCK] = w
        self.most = self.postings.max(2, initial=0).T.astype(float)
        self.leads = {stem[:3] for stem in self.stems}
        bare = [labels[i] for i in range(len(vectors)) if not vectors[i]]
        #: Share of the label among examples without any term; the scale of all votes.
        self.bare = (sum(bare) + 0.5) / (len(bare) + 1)
        self.prior = (sum(labels) + 0.5) / (len(labels) + 1)
        self.curve = (1.0, 0.0)
        self.memo: dict[bytes, tuple[int, ...]] = {}

    def vector(self, text: str | None) -> dict[int, float]:
        """The text's unit TF-IDF vector, by term number."""
        counts: Counter[int] = Counter()
        memo, leads = self.memo, self.leads
        for word in _words(text):
            if word[:3] not in leads:
                continue
            found = memo.get(word)
            if found is None:
                if len(memo) > 500_000:
                    memo.clear()
                found = memo[word] = tuple(self.stems[x] for x in _stems(word) if x in self.stems)
            if found:
                counts.update(found)
        held = {t: n / times for stem, n in counts.items() for times, t in self.terms_of[stem] if n >= times}
        return unit({t: (1 + np.log(n)) * self.idf[t] for t, n in held.items()})

    def nearest(self, vector: dict[int, float], k: int = NEAREST, leave: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples, nearest first;
        the example at place ``leave`` takes no part."""
        terms = np.array(sorted(vector), np.int64)
        if not len(terms):
            return np.zeros(0, np.int64), np.zeros(0)
        own = np.array([vector[t] for t in terms])
        bounds = own @ self.most[terms]
        blocks = np.argsort(-bounds, kind="stable")
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(blocks) and bounds[blocks[at]] > (cosines[-1] + 1e-12 if len(cosines) == k else 0):
            for b in blocks[at : at + step]:
                scores = own @ self.postings[b, terms]
                hit = np.flatnonzero(scores)
                hit = hit[hit + b * BLOCK != leave]
                places = np.concatenate([places, hit + b * BLOCK])
                cosines = np.concatenate([cosines, scores[hit]])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
            at += step
        return places, cosines

    def votes(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Log odds of the label by distance-weighted votes."""
        if not len(places):
            return float(np.log(self.bare / (1 - self.bare)))
        weight = cosines / (0.1 + np.sqrt(np.maximum(0, 2 - 2 * cosines)))
        share = (weight @ self.labels[places] + self.prior) / (weight.sum() + 1)
        return float(np.log(share / (1 - share)))

    def calibrate(self) -> None:
        """Fit the logistic curve on left-one-out votes of the examples."""
        vectors: list[dict[int, float]] = [{} for _ in self.labels]
        for b, t, place in np.argwhere(self.postings).tolist():
            vectors[b * BLOCK + place][t] = float(self.postings[b, t, place])
        # Examples without terms all share one vote.
        x = np.array([self.votes(*self.nearest(v, leave=i)) if v else self.votes(*self.nearest(v)) for i, v in enumerate(vectors)])
        y, (a, b) = self.labels, self.curve
        for _ in range(25):
            p = 1 / (1 + np.exp(-(a * x + b)))
            q = p * (1 - p)
            gradient = np.array([(p - y) @ x + 0.01 * (a - 1), (p - y).sum() + 0.01 * b])
            curve = np.array([[q @ (x * x) + 0.01, q @ x], [q @ x, q.sum() + 0.01]])
            change = np.clip(np.linalg.solve(curve, gradient), -1, 1)
            a, b = a - change[0], b - change[1]
        self.curve = (float(a), float(b))

    def score(self, text: str | None) -> tuple[float, list[int], list[float]]:
        places, cosines = self.nearest(self.vector(text))
        a, b = self.curve
        return float(1 / (1 + np.exp(-(a * self.votes(places, cosines) + b)))), self.names[places].tolist(), cosines.tolist()


def unit(vector: dict[int, float]) -> dict[int, float]:
    length = sum(w * w for w in vector.values()) ** 0.5
    return {t: float(w / length) for t, w in vector.items()} if length else {}


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document's label is never learned from: a third of all, by
    the checksum of the id's text. A null id is held out."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, target: str = "toxic", limit: int = EXAMPLES) -> NearestExamples:
    """Learn from at most ``limit`` labelled documents that are not held out,
    picked by the hash of their id. Labels other than 0 and 1 and ids with
    both labels are left out."""
    spark = docs.sparkSession
    ship_package(spark)
    known = (
        labels.where(F.col(target).isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.min(target).alias("_low"), F.max(target).alias("_label"))
        .where("_low = _label")
    )
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("doc_id", "_label")
    examples = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most ``limit`` ids

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[bytes, list[int]] = {}
            for text, label in zip(batch["text"], batch["_label"], strict=True):
                for term in _terms(text):
                    seen.setdefault(term, [0, 0])[int(label)] += 1
            yield pd.DataFrame({"term": list(seen), "clean": [a for a, _ in seen.values()], "marked": [b for _, b in seen.values()]})

    sizes = examples.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0))).first()
    total, marked = int(sizes[0]), int(sizes[1])
    seen = examples.mapInPandas(count, "term binary, clean long, marked long")
    seen = seen.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("marked").alias("marked"))
    # Log-likelihood ratio of term and label against independence.
    n, both = F.col("clean") + F.col("marked"), F.lit(float(max(total, 1)))
    rate = F.lit((marked + 0.5) / (total + 1))
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    gain = 2 * (part(F.col("marked"), n * rate) + part(F.col("clean"), n * (1 - rate)))
    kept = seen.withColumn("gain", gain).where("gain > 25").orderBy(F.desc("gain"), "term").limit(TERMS)
    rows = kept.withColumn("idf", F.log(1 + both / n)).collect()  # at most TERMS rows
    terms = [bytes(r["term"]) for r in rows]
    idf = np.array([r["idf"] for r in rows])
    blank = NearestExamples(terms, idf, [], [], [])

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [blank.vector(t) for t in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "label": batch["_label"], "terms": [list(v) for v in found], "weights": [list(v.values()) for v in found]}
            )

    # At most ``limit`` short vectors; copies of a row count once.
    made = examples.mapInPandas(vectors, "doc_id long, label int, terms array<int>, weights array<double>")
    made = made.dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    model = NearestExamples(
        terms,
        idf,
        [dict(zip(map(int, t), map(float, w), strict=True)) for t, w in zip(made["terms"], made["weights"], strict=True)],
        made["label"].tolist(),
        made["doc_id"].tolist(),
    )
    model.calibrate()
    return model


def score(docs: DataFrame, model: NearestExamples) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and the evidence for it, ``neighbours``
    (ids of the nearest examples) and ``cosines``; columns of these names are
    replaced. Null and empty texts hold no term and get the score of examples
    without terms."""
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kind = "struct<score:double,neighbours:array<bigint>,cosines:array<double>>"

    @F.pandas_udf(kind)
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held = shared.value
        for batch in texts:
            yield pd.DataFrame([held.score(t) for t in batch], columns=["score", "neighbours", "cosines"])

    found = docs.select(*[c for c in docs.columns if c not in ("score", "neighbours", "cosines")], scored("text").alias("_found"))
    return found.select("*", "_found.*").drop("_found")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out`` (its label was not
    learned from), ``score``, ``predicted`` (1 from a score of 0.7) and the
    nearest labelled examples."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "neighbours",
        "cosines",
    )
