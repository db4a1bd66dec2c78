"""Texts as sentence pieces and back, by the likeliest segmentation.

A piece vocabulary is laid out as a double-array trie over UTF-8 bytes. A
text is marked (``▁`` for every space, and one before the text) and cut into
words, each a run of markers with what follows; no piece reaches over a
word's start. The Viterbi path with the largest sum of log scores segments a
word; characters without a piece fall back to byte pieces.

A batch's distinct words are segmented together: each step moves all words
one byte through the trie, so no Python runs per character or per word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.arrow_text import map_arrow, text_chunks
from eventide.session import ship_package

DECODE_IDS = 1 << 18
MARK = "▁".encode()
_MARKED = np.frombuffer(MARK, np.uint8)


class DoubleArrayTrie:
    """Byte trie in two arrays: the child of ``state`` for a byte lies at
    ``base[state] + byte + 1`` if ``check`` there names the state."""

    def __init__(self, keys: Sequence[bytes], values: Sequence[int]) -> None:
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for key, value in zip(keys, values, strict=True):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = value
        size = 4 * len(children) + 2048
        base, check, value = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
        used = np.zeros(size, bool)
        used[0] = True
        place, low = {0: 0}, 1
        for node, following in enumerate(children):
            state = place.pop(node)
            value[state] = ends.get(node, -1)
            if not following:
                continue
            offsets = np.array(sorted(following)) + 1
            at, tried = 0, low
            while not at:  # the first place where all children fit
                free = np.flatnonzero(~used[tried : tried + 1024]) + tried
                if tried == low and len(free) < 32:
                    low += 1024 - 256
                fits = free[free >= offsets[0]] - offsets[0]
                fits = fits[~used[fits[:, None] + offsets].any(1)]
                at = int(fits[fits > 0][0]) if (fits > 0).any() else 0
                tried += 1024
            base[state] = at
            used[at + offsets] = True
            check[at + offsets] = state
            place.update(zip((following[o - 1] for o in offsets.tolist()), (at + offsets).tolist(), strict=True))
        self.base, self.check, self.value = (np.append(x, np.full(300, -1)) for x in (base, check, value))

    def step(self, states: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The child of every state for its byte; -1 where there is none."""
        at = self.base[states] + following + 1
        return np.where(self.check[at] == states, at, -1)


class PieceCodec:
    """Encoder and decoder for one vocabulary.

    ``pieces`` are the texts of the ids (``▁`` for a space), ``scores`` their
    log scores; ``byte_ids`` has the 256 ids of the byte pieces. Ids with an
    empty text are control pieces: never made, and decoded as nothing.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], byte_ids: Sequence[int]) -> None:
        texts = [p.encode() for p in pieces]
        usable = [i for i, p in enumerate(texts) if p and i not in set(byte_ids)]
        self.trie = DoubleArrayTrie([texts[i] for i in usable], usable)
        self.scores = np.asarray(scores, float)
        self.byte_ids = np.asarray(byte_ids, np.int64)
        #: Worse than any piece, so bytes are used only where a piece is missing.
        self.byte_score = float(self.scores[usable].min()) - 10.0
        shown = [b"" if i in set(byte_ids) else t.replace(MARK, b" ") for i, t in enumerate(texts)]
        for byte, i in enumerate(byte_ids):
            shown[i] = bytes([byte])
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.lengths = np.array([len(x) for x in shown], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    @classmethod
    def from_file(cls, path: str) -> PieceCodec:
        """Load a SentencePiece model file with byte fallback.

        Files of merge-ordered pieces store ranks, not log scores; the piece
        of rank r then gets -log(r + 2), as word frequencies fall with rank.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        hidden = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        scores = np.array([model.get_score(i) for i in ids])
        usable = [i for i in ids if i not in hidden]
        if (scores[usable] == np.round(scores[usable])).all():
            order = np.argsort(-scores[usable], kind="stable")
            scores[np.array(usable)[order]] = -np.log(np.arange(len(usable)) + 2.0)
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls(["" if i in hidden else model.id_to_piece(i) for i in ids], scores, byte_ids)

    def segment(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of many words, given as places in ``data``: all ids in
        order, and how many each word has. Longer words come last."""
        n, longest = len(starts), int(lengths.max(initial=0))
        row = np.cumsum(lengths + 1) - lengths - 1  # each word's places in the tables
        best = np.full(int((lengths + 1).sum()), -np.inf)
        came, piece = np.zeros(len(best), np.int64), np.full(len(best), -1, np.int64)
        best[row] = 0
        inside = (data & 0xC0) == 0x80
        since = 0
        for at in range(longest):
            since = int(np.searchsorted(lengths, at, "right"))  # words that reach this byte
            words = np.arange(since, n)
            words = words[~inside[starts[words] + at]]
            first = data[starts[words] + at]
            width = 1 + (first >= 0xC0) + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
            here = row[words] + at
            self._relax(best, came, piece, here, here + width, best[here] + self.byte_score, -1)
            state, end = np.zeros(len(words), np.int64), at
            while len(words):
                state = self.trie.step(state, data[starts[words] + end].astype(np.int64))
                end += 1
                alive = state >= 0
                words, state, here = words[alive], state[alive], here[alive]
                found = self.trie.value[state]
                hit = found >= 0
                self._relax(
                    best, came, piece, here[hit], here[hit] + end - at, best[here[hit]] + self.scores[found[hit]], found[hit]
                )
                more = lengths[words] > end
                words, state, here = words[more], state[more], here[more]
        # Walk all words back from their ends at once.
        at, owner, steps = row + lengths, np.arange(n), []
        while len(owner):
            more = at > row[owner]
            at, owner = at[more], owner[more]
            steps.append((owner, came[at], at, piece[at]))
            at = came[at]
        owner, begin, end, found = (np.concatenate(x) for x in zip(*steps, strict=True)) if steps else [np.zeros(0, np.int64)] * 4
        spelled = np.where(found < 0, end - begin, 1)
        order = np.argsort(begin, kind="stable")
        owner, begin, found, spelled = owner[order], begin[order], found[order], spelled[order]
        ids = np.repeat(found, spelled)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(spelled) - spelled, spelled)
        raw = ids < 0
        source = np.repeat(starts[owner] + begin - row[owner], spelled)[raw] + place[raw]
        ids[raw] = self.byte_ids[data[source]]
        return ids, np.bincount(owner, spelled, n).astype(np.int64)

    @staticmethod
    def _relax(best, came, piece, source, target, score, found) -> None:
        better = score > best[target]
        best[target[better]] = score[better]
        came[target[better]] = source[better]
        piece[target[better]] = found if np.isscalar(found) else found[better]

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """The ids of every text; none for null and empty texts."""
        return pa.concat_arrays([self._encode(data, offsets) for _, _, data, offsets in text_chunks(texts)] or [pa.array([], pa.large_list(pa.int32()))])

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
        # Write a marker before each text and for each space.
        lengths = np.diff(offsets)
        filled = np.flatnonzero(lengths)
        width = np.where(data == 32, np.uint8(3), np.uint8(1))
        width[offsets[:-1][filled]] += 3
        ends = np.cumsum(width, dtype=np.int64)
        marked = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
        marked[ends - 1] = data
        text_starts = np.concatenate([[0], ends])[offsets[:-1][filled]]
        for places in (ends[data == 32] - 3, text_starts):
            for i in range(3):
                marked[places + i] = _MARKED[i]
        del width, ends
        # Words begin at a marker that follows no marker.
        is_mark = np.zeros(len(marked) + 3, bool)
        is_mark[: len(marked)] = marked == _MARKED[0]
        is_mark[: max(0, len(marked) - 2)] &= (marked[1:-1] == _MARKED[1]) & (marked[2:] == _MARKED[2])
        begins = is_mark[: len(marked)].copy()
        begins[3:] &= ~is_mark[: max(0, len(marked) - 3)]
        begins[text_starts] = True
        starts = np.flatnonzero(begins)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(marked)).astype(np.int64)), pa.py_buffer(marked)]
        ).dictionary_encode()
        sizes = np.diff(np.frombuffer(words.dictionary.buffers()[1], np.int64, len(words.dictionary) + 1))
        order = np.argsort(sizes, kind="stable")
        table = np.frombuffer(words.dictionary.buffers()[2] or b"", np.uint8)
        ids, counts = self.segment(table, (np.cumsum(sizes) - sizes)[order], sizes[order])
        where = np.zeros(len(order), np.int64)
        where[order] = np.arange(len(order))
        used = where[np.asarray(words.indices)]
        taken = counts[used]
        first = (np.cumsum(counts) - counts)[used]
        total = np.cumsum(taken)
        flat = ids[np.repeat(first - (total - taken), taken) + np.arange(int(total[-1]) if len(total) else 0)]
        bounds = np.zeros(len(offsets), np.int64)
        per_text = np.zeros(len(lengths), np.int64)
        if len(filled):
            per_text[filled] = np.add.reduceat(taken, np.searchsorted(starts, text_starts))
        bounds[1:] = np.cumsum(per_text)
        return pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(flat.astype(np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every id list: what was encoded, exactly.

        Works through runs of about ``DECODE_IDS`` ids (or one longer list).
        """
        ends = np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(ids), 0)), dtype=np.int64)
        texts, at = [pa.array([], pa.large_string())], 0
        while at < len(ids):
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + DECODE_IDS, "right")))
            texts.append(self._decode(ids.slice(at, end - at)))
            at = end
        return pa.concat_arrays(texts)

    def _decode(self, ids: pa.Array) -> pa.Array:
        flat = np.asarray(ids.flatten()).astype(np.int64)
        counts = np.asarray(pc.fill_null(pc.list_value_length(ids), 0))
        sizes = self.lengths[flat]
        total = np.concatenate([[0], np.cumsum(sizes)])
        shown = self.shown[np.repeat(self.starts[flat] - total[:-1], sizes) + np.arange(int(total[-1]))]
        bounds = total[np.concatenate([[0], np.cumsum(counts)])]
        keep = np.ones(len(shown), bool)
        keep[bounds[:-1][np.diff(bounds) > 0]] = False  # the marker before the text
        bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
        return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(bounds), pa.py_buffer(shown[keep]))


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, codec: PieceCodec, decode: bool = False) -> DataFrame:
    """``docs`` with ``pieces`` (ids) and ``n_pieces``; columns of these names
    are replaced. Null and empty texts have no pieces. With ``decode`` also
    ``decoded``, the text that the pieces stand for.

    Batches are cut into runs of about a megabyte of text, so memory doesn't
    depend on how many rows a batch has; one longer text is a run by itself.
    """
    added = ["pieces", "n_pieces", *(["decoded"] if decode else [])]
    docs = docs.select(*[c for c in docs.columns if c not in added])
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    place = docs.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column(place)):
                ids = shared.value._encode(data, offsets).cast(pa.list_(pa.int32()))
                columns = [*batch.slice(a, b - a).columns, ids, pc.list_value_length(ids)]
                if decode:
                    columns.append(shared.value.decode(ids).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    ship_package(docs.sparkSession)
    more = "pieces array<int>, n_pieces int" + (", decoded string" if decode else "")
    return docs.mapInArrow(encode, _with(docs, more))


def decode_pieces(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """``docs`` with ``decoded``, the text of ``pieces`` (empty for null)."""
    docs = docs.select(*[c for c in docs.columns if c != "decoded"])
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    place = docs.columns.index("pieces")

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = shared.value.decode(batch.column(place)).cast(pa.string())
        return pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return map_arrow(docs, decode, _with(docs, "decoded string"))


def _with(docs: DataFrame, more: str):
    from pyspark.sql.types import StructType

    return StructType([*docs.schema.fields, *StructType.fromDDL(more).fields])


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document as pieces, and the text decoded from them."""
    codec = PieceCodec.from_file(model or default_model())
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, codec, decode=True).drop("text")
