"""Credentials in texts: stated patterns, and formats learned from them.

The patterns find assignments (``password=...``), access keys and long
hexadecimal strings. Their finds are labelled examples of credential
formats. From a prefix tree of such examples, states whose next-character
statistics are compatible (Hoeffding's bound) are merged into a probabilistic
automaton; another one is inferred from ordinary long tokens. Every other
long token is then scored by how much likelier its form is for a credential
than for an ordinary token, and likely ones are reported as kind ``format``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.arrow_text import map_arrow, text_chunks

EXAMPLES = 400
PARTS = 64
LEAST_TOKEN = 16
MARGIN = 1.0
BASE_KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")

_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True
_TOKEN = np.zeros(256, bool)
_TOKEN[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-")] = True
_LEADS = (b"passw", b"secret", b"token", b"api", b"akia")


def _runs(inside: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``least`` bytes of a class, cut where texts end."""
    member = np.concatenate([[False], inside, [False]])
    change = member[1:] != member[:-1]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(inside))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    cuts = cuts[np.diff(cuts, prepend=-1) > 0]  # empty texts end where others do
    edges = np.flatnonzero(change)
    starts, ends = (np.sort(np.concatenate([side, cuts])) for side in (edges[0::2], edges[1::2]))
    long = ends - starts >= least
    return starts[long], ends[long]


def _findings(texts: pa.Array) -> Iterator[list[tuple[int, int, str, str]]]:
    """Per text: pattern finds and long tokens in order, as start and end
    (characters), kind (``token`` for the latter) and value."""
    for _, _, data, offsets in text_chunks(texts):
        whole = data.tobytes()
        low = whole.lower()
        rows: list[list[tuple[int, int, str]]] = [[] for _ in range(len(offsets) - 1)]
        for kind, inside, least in (("hex", _HEX, 24), ("token", _TOKEN, LEAST_TOKEN)):
            starts, ends = _runs(inside[data], offsets, least)
            place = np.searchsorted(offsets, starts, "right") - 1
            for row, a, b in zip(place.tolist(), starts.tolist(), ends.tolist(), strict=True):
                rows[row].append((a, b, kind))
        hinted = set()
        for lead in _LEADS:
            at = low.find(lead)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, "right")) - 1
                hinted.add(row)
                at = low.find(lead, int(offsets[row + 1]))
        for row in hinted:
            a, b = int(offsets[row]), int(offsets[row + 1])
            text = whole[a:b]
            rows[row] += [(a + m.start(), a + m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
            rows[row] += [(a + m.start(), a + m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        for row, found in enumerate(rows):
            at, characters, spans = int(offsets[row]), 0, []
            for a, b, kind in sorted(found, key=lambda x: x[0]):
                characters += len(whole[at:a].decode("utf-8", "replace"))
                at = a
                spans.append((characters, characters + b - a, kind, whole[a:b].decode("ascii")))
            yield spans


def _free_tokens(found: list[tuple[int, int, str, str]]) -> Iterator[tuple[int, int, str]]:
    """The long tokens that no pattern find overlaps."""
    taken = [(a, b) for a, b, kind, _ in found if kind != "token"]
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for a, b, kind, text in found:
        if kind == "token":
            before = bisect_left(starts, b)
            if not before or reach[before - 1] <= a:
                yield a, b, text


class FormatAutomaton:
    """Probabilistic automaton inferred from example strings."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.05) -> None:
        #: Per state: how often each character follows; "" counts ends.
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        self.slack = math.sqrt(0.5 * math.log(2 / confidence))
        for text in examples:
            state = 0
            for c in text:
                self.counts[state][c] = self.counts[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.counts.append({})
                state = self.next[state][c]
            self.counts[state][""] = self.counts[state].get("", 0) + 1
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them are compatible."""
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
            if not n or not m:
                continue
            bound = self.slack * (n**-0.5 + m**-0.5)
            if bound < 1:
                for c in self.counts[a].keys() | self.counts[b].keys():
                    if abs(self.counts[a].get(c, 0) / n - self.counts[b].get(c, 0) / m) > bound:
                        return False
            # The second state is the root of a tree, so this ends.
            open_ += [(self.next[a][c], t) for c, t in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add a subtree's counts to a state and what follows it."""
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            for c, n in self.counts[b].items():
                self.counts[a][c] = self.counts[a].get(c, 0) + n
            for c, t in self.next[b].items():
                if c in self.next[a]:
                    open_.append((self.next[a][c], t))
                else:
                    self.next[a][c] = t

    def _merge_states(self) -> None:
        kept = [0]
        fringe = [(0, c) for c in sorted(self.next[0])]
        settled = {0}
        while fringe:
            source, c = fringe.pop(0)
            state = self.next[source][c]
            if state in settled:
                continue
            match = next((k for k in kept if self._alike(k, state)), None)
            if match is None:
                kept.append(state)
                settled.add(state)
                fringe += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[source][c] = match
                self._fold(match, state)
                fringe += [(k, x) for k in kept for x in sorted(self.next[k]) if self.next[k][x] not in settled]

    def likelihood(self, text: str) -> float:
        """Mean log probability of the string's characters."""
        state, total = 0, 0.0
        for c in text:
            counts = self.counts[state]
            total += math.log((counts.get(c, 0) + 0.1) / (sum(counts.values()) + 7.0))
            state = self.next[state].get(c, 0)
        return total / max(1, len(text))


class Formats:
    """Credential formats by kind, and the form of ordinary long tokens."""

    def __init__(self, examples: dict[str, list[str]]) -> None:
        self.credentials = [FormatAutomaton(examples[k]) for k in BASE_KINDS if examples.get(k)]
        self.ordinary = FormatAutomaton(examples.get("token", []))

    def score(self, token: str) -> float:
        """How much likelier each character is in a credential (log ratio)."""
        return max((a.likelihood(token) for a in self.credentials), default=-math.inf) - self.ordinary.likelihood(token)

    def spans(self, found: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, float]]:
        """The credentials among a text's findings, by start, then kind: all
        pattern finds, and likely tokens that no find overlaps."""
        out = [(a, b, kind, self.score(_value(kind, text))) for a, b, kind, text in found if kind != "token"]
        for a, b, text in _free_tokens(found):
            score = self.score(text)
            if score >= MARGIN:
                out.append((a, b, "format", score))
        return sorted(out, key=lambda x: (x[0], (*BASE_KINDS, "format").index(x[2])))


def _value(kind: str, text: str) -> str:
    """The credential itself, without the name it is assigned to."""
    return ASSIGN.fullmatch(text.encode())[2].decode() if kind == "assign" else text


def learn_formats(docs: DataFrame, limit: int = EXAMPLES) -> Formats:
    """Infer formats from the finds in all ``docs``. Of each kind at most
    ``limit`` distinct values, picked by hash, are examples."""

    def examples(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = set()
        for found in _findings(batch.column("text")):
            rows |= {(kind, _value(kind, text)[:200]) for _, _, kind, text in found if kind != "token"}
            rows |= {("token", text[:200]) for _, _, text in _free_tokens(found)}
        kinds, values = zip(*sorted(rows), strict=True) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], ["kind", "value"])

    values = map_arrow(docs.select("text"), examples, "kind string, value string").distinct()
    values = values.withColumn("part", F.pmod(F.xxhash64("value", F.lit(1)), F.lit(PARTS)))
    for group in (["kind", "part"], ["kind"]):  # a kind may hold most values
        order = Window.partitionBy(*group).orderBy(F.xxhash64("value"), "value")
        values = values.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)
    picked = values.select("kind", "value").collect()
    by_kind: dict[str, list[str]] = {}
    for row in sorted(picked):
        by_kind.setdefault(row["kind"], []).append(row["value"])
    return Formats(by_kind)


def find_credentials(docs: DataFrame, formats: Formats) -> DataFrame:
    """All credentials of every text: ``doc_id`` and ``spans``, an array of
    ``start``, ``end`` (characters, end exclusive), ``kind`` (``assign``,
    ``access``, ``hex`` or ``format``) and ``score``, by start, then kind.

    Only ``doc_id`` and ``text`` are read. Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())])

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[dict(zip(("start", "end", "kind", "score"), x, strict=True)) for x in shared.value.spans(f)] for f in _findings(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<start:bigint,end:bigint,kind:string,score:double>>"
    return map_arrow(docs.select("doc_id", "text"), find, schema)


def mask_credentials(docs: DataFrame, formats: Formats, mask: str = "[credential]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``; spans
    that overlap are masked as one. All other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    place = docs.columns.index("text")

    def cover(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(place)
        changed, rows = [], []
        for row, found in enumerate(_findings(texts)):
            spans = shared.value.spans(found)
            if spans:
                text, parts, at = texts[row].as_py(), [], 0
                for a, b, _, _ in spans:
                    if a >= at:
                        parts += [text[at:a], mask]
                    at = max(at, b)
                rows.append(row)
                changed.append("".join([*parts, text[at:]]))
        if rows:
            hit = np.zeros(batch.num_rows, bool)
            hit[rows] = True
            texts = pc.replace_with_mask(texts, pa.array(hit), pa.array(changed, texts.type))
        columns = [texts if i == place else c for i, c in enumerate(batch.columns)]
        return pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return map_arrow(docs, cover, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document: counts by pattern, the digest of the
    pattern finds' ``kind:start:end`` list, and the list of all finds with
    their format scores."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_credentials(docs, learn_formats(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("format_scores"),
    )
