"""Neighbour search, sentence pieces and web archives against brute force and
exact round trips, on rows made up for these tests."""

import gzip
import io
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import neighbour_graph, pieces, web_archives


def test_nearest_rows_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 8)).astype("float32")
    vectors[40:80] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [1.0] * 7 + [math.nan]), (2003, [None] * 8), (None, [1.0] * 8), rows[5]]
    df = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    found = neighbour_graph.nearest_rows(df, F.col("id") % 20 == 0).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found):
        by_query.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    hit = 0
    assert set(by_query) == set(range(0, 1500, 20))
    for q, got in by_query.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        assert len(got) == 10 and all(s == pytest.approx(distance[i]) for i, s in got)
        hit += len(set(best.tolist()) & {i for i, _ in got})
    assert hit / (10 * len(by_query)) >= 0.9
    assert [i for i, _ in by_query[60]] == [40, *range(41, 50)]
    few = neighbour_graph.nearest_rows(df.where("id < 3"), F.col("id") == 0).collect()
    assert sorted(r["id"] for r in few) == [1, 2]
    assert neighbour_graph.nearest_rows(df.limit(0), F.col("id") == 0).count() == 0


def test_measured_recall_is_that_of_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 24)).astype("float32")
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<float>")
    nodes = neighbour_graph.materialize(rows)
    graph = neighbour_graph.materialize(neighbour_graph.build_graph(nodes, links=6))
    queries = nodes.where("node % 15 = 0").select(F.col("node").alias("query"), "vector", F.array("node").alias("start"))
    around, measured = neighbour_graph.surroundings(nodes, graph), []
    for beam in (12, 100):
        near = neighbour_graph.search_graph(nodes, around, queries, beam)
        found = {(r["query"], r["node"]) for r in near.collect()}
        distance = ((vectors[::15, None].astype(float) - vectors) ** 2).sum(2)
        best = distance.argsort(1)[:, 1:11]
        truth = sum((15 * q, n) in found for q, row in enumerate(best.tolist()) for n in row) / best.size
        measured.append(neighbour_graph.recall(near, nodes, queries, 10))
        assert measured[-1] == pytest.approx(truth)
    assert measured[0] < measured[1] and measured[1] >= 0.95


def test_groups_far_apart_still_give_all_neighbours(spark):
    rng = np.random.default_rng(9)
    rows = [(i, (rng.normal(size=4) + 1000 * (i % 4)).tolist()) for i in range(36)]
    found = neighbour_graph.nearest_rows(spark.createDataFrame(rows, "id long, vector array<float>"), F.lit(True))
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {10}


def best_path(word: bytes, scores: dict[bytes, float], unknown: float) -> float:
    best = {0: 0.0}
    for i in range(len(word)):
        if i in best:
            for j in range(i + 1, len(word) + 1):
                if word[i:j] in scores:
                    best[j] = max(best.get(j, -math.inf), best[i] + scores[word[i:j]])
            width = 1 + (word[i] >= 0xC0) + (word[i] >= 0xE0) + (word[i] >= 0xF0)
            best[i + width] = max(best.get(i + width, -math.inf), best[i] + unknown)
    return best[len(word)]


def test_pieces_are_the_likeliest_and_decode_exactly(monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcé", k=rng.randint(1, 5))) for _ in range(40)]
    vocabulary = sorted({*texts, *("▁" + t for t in texts[:20]), "a", "b", "▁"})
    scores = [-rng.random() * 10 for _ in vocabulary]
    codec = pieces.PieceCodec([*[""] * 256, *vocabulary], [*[0.0] * 256, *scores], range(256))
    known = {p.encode(): s for p, s in zip(vocabulary, scores, strict=True)}
    words = ["".join(rng.choices("abcé日🎉", k=rng.randint(1, 12))) for _ in range(200)]
    encoded = codec.encode(pa.array(words))
    assert codec.decode(encoded).to_pylist() == words
    monkeypatch.setattr(pieces, "DECODE_IDS", 7)
    assert codec.decode(encoded.slice(3)).to_pylist() == words[3:]
    for word, ids in zip(words, encoded.to_pylist(), strict=True):
        total, raw = sum(codec.scores[i] for i in ids if i >= 256), bytes(i for i in ids if i < 256)
        total += codec.byte_score * len(raw.decode())
        assert total == pytest.approx(best_path(("▁" + word).encode(), known, codec.byte_score))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_memory_of_encoding_does_not_grow_with_the_batch():
    codec = pieces.PieceCodec([*[""] * 256, "▁", "a", "▁ab"], [*[0.0] * 256, -2.0, -2.0, -1.0], range(256))
    texts = pa.array(["ab aab " * 150] * 4000)
    tracemalloc.start()
    for _, _, data, offsets in pieces.text_chunks(texts):
        codec._encode(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20, peak


def test_documents_round_trip(spark):
    codec = pieces.PieceCodec.from_file(pieces.default_model())
    texts = ["", None, " two  spaces ", "tab\tand\r\nbreak", "ﬁ 日本 🎉 é", "word " * 3000, "x" * 20_000, " "]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    found = pieces.decode_pieces(pieces.encode_pieces(docs, codec), codec).orderBy("doc_id").collect()
    assert [r["decoded"] for r in found] == [t or "" for t in texts]
    assert [r["n_pieces"] for r in found[:2]] == [0, 0]
    both = pieces.encode_pieces(docs, codec, decode=True).orderBy("doc_id").collect()
    assert [tuple(r) for r in both] == [tuple(r) for r in found]
    assert pieces.encode_pieces(docs.limit(0), codec, decode=True).count() == 0


def arc(version: str, records: list[tuple[str, str, bytes]]) -> bytes:
    about = f"{version} 0 made up\nURL ...\n\n".encode()
    out = f"filedesc://x 0.0.0.0 19990101000000 text/plain {len(about)}\n".encode() + about
    for url, date, content in records:
        more = "" if version == "1" else " 200 - - 0 x.arc"
        out += f"{url} 192.0.2.7 {date} text/html{more} {len(content)}\n".encode() + content + b"\n"
    return out


def test_both_arc_versions_become_equivalent_records(spark, tmp_path):
    page = lambda n, body: f"HTTP/1.0 200 OK\r\nContent-Length: {len(body)}\r\nX-Page-Id: {n}\r\n\r\n".encode() + body
    first = [("http://a/", "20000101000005", page(5, b"same\r\n\r\nWARC/1.0 text")), ("http://b/", "20000101000007", page(7, b""))]
    second = [("http://c/", "20000101000003", page(3, b"same\r\n\r\nWARC/1.0 text")), ("http://d/", "20000101000009", page(9, "é".encode()))]
    for name, data in (("one", arc("1", first)), ("two", arc("2", second)), ("none", arc("1", []))):
        (tmp_path / f"{name}.arc.gz").write_bytes(gzip.compress(data))
    paths = spark.createDataFrame([(str(p),) for p in tmp_path.glob("*.arc.gz")], "path string")
    found = {r["page_id"]: tuple(r)[1:] for r in web_archives.archived_pages(paths).collect()}
    assert {k: (v[0], v[2], v[3]) for k, v in found.items()} == {
        3: (21, "response", None),
        5: (21, "revisit", 3),
        7: (0, "response", None),
        9: (2, "response", None),
    }
    assert found[7][1] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    with pytest.raises(ValueError):
        list(web_archives.read_arc(io.BytesIO(arc("1", first)[:-30])))
