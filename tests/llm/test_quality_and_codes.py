"""Repetition rules, filter audits and vector codes against plain versions, on
rows made up for these tests."""

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import filter_audit, repetition, term_matrix, vector_codes

BLANK = re.compile(r"[\x20\x09-\x0D]+")


def split(text):
    return [w for w in BLANK.split(text or "") if w]


def odd_texts(seed, n=120):
    """Random texts that repeat words, lines and whole stretches."""
    rng = random.Random(seed)
    words = ["a", "b", "B", "#c", "dé", "日本", "x|", "E"]
    texts = [None, "", " \n ", "word", "same line\nsame line\n same line", "a " * 3000, "x" * 5000]
    for _ in range(n):
        some = rng.choices(words[: rng.randint(2, 8)], k=rng.randint(1, 60))
        text = "".join(w + rng.choice(" \n\t") for w in some)
        texts.append(text * rng.choice([1, 1, 2]) + rng.choice(["", "\x85tail", " "]))
    return texts


def plain_repeats(words, width):
    seen = {}
    for i in range(len(words) - width + 1):
        seen.setdefault(tuple(words[i : i + width]), []).append(i)
    return len({i + k for places in seen.values() if len(places) > 1 for i in places for k in range(width)})


def test_repetition_measures(spark):
    texts = odd_texts(1)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = {r["doc_id"]: r for r in repetition.judge_texts(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, r, lines = split(text), found[i], [x for x in (text or "").split("\n") if split(x)]
        assert r["n_words"] == len(words)
        assert r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == plain_repeats(words, 8)
        assert r["n_short_repeat_words"] == plain_repeats(words, 3)
        if len(words) < 200:
            longest = max((k for k in range(1, len(words)) if plain_repeats(words, k)), default=0)
            assert r["longest_repeat"] == longest
        assert r["base_failed"] == (len(words) < 20 or 100 * plain_repeats(words, 8) > 30 * len(words))
    assert repetition.judge_texts(docs.limit(0)).count() == 0


def test_only_repeating_texts_are_dropped(spark):
    rng = random.Random(2)
    clean = " ".join(str(rng.randrange(10**6)) for _ in range(200))
    stutter = " ".join(w for w in clean.split()[:30] for _ in range(7))
    docs = spark.createDataFrame([(1, clean), (2, stutter), (3, clean + " " + clean)], "doc_id long, text string")
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in repetition.judge_texts(docs).collect()}
    assert found == {1: (False, True), 2: (False, False), 3: (True, False)}


def test_term_matrix_counts_every_word(spark):
    texts = odd_texts(3)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row long, text string").repartition(4)
    shards, columns, dictionary = term_matrix.term_matrix(docs)
    names = {r["term"]: r["word"] for r in dictionary.collect()}
    assert set(names.values()) == {w for t in texts for w in split(t)}
    terms = {r["shard"]: r["terms"] for r in columns.collect()}
    found = {}
    for shard in shards.collect():
        begin = 0
        for about, end in zip(shard["about"], shard["row_ends"], strict=True):
            cells = zip(shard["places"][begin:end], shard["counts"][begin:end], strict=True)
            found[about["row"]] = {names[terms[shard["shard"]][place]]: n for place, n in cells}
            begin = end
    assert found == {i: {w: split(t).count(w) for w in set(split(t))} for i, t in enumerate(texts)}


def plain_audit(docs, labels):
    rows = []
    for doc_id, source, text in docs:
        text = text or ""
        words, fails = split(text), set()
        fails |= {"A"} if len(words) < 50 else set()
        fails |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else set()
        fails |= {"D"} if set(text) & set("#$%&*|") else set()
        same = [d for d, _, t in docs if (t or "") == text and d is not None and doc_id is not None and d < doc_id]
        fails |= {"E"} if same else set()
        rows.append((source or "", fails, *labels.get(doc_id, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        mine, shapley = [r[1:] for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for k, f in enumerate(order):
                removed, kept = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                gone = sum(f in r[0] for r in mine) - len(removed)
                only = sum(r[0] == {f} for r in mine)
                shapley[f] += len(removed)
                lost = [sum(r[j] == 1 for r in removed) for j in (1, 2)]
                out[part, order, k + 1] = [len(kept), len(removed), gone, only, *lost]
                left = kept
        for (p, order, k), values in out.items():
            if p == part:
                values.append(shapley[order[k - 1]])
    return out


def test_filter_audit_runs_every_order(spark):
    rng = random.Random(4)
    texts = odd_texts(5, 150) + ["", None]
    docs = [(i, rng.choice(["s", "t", None, ""]), t) for i, t in enumerate(texts)] + [(None, "s", ""), (None, "s", "a b c")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)}
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, text string, digest int")
    right = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(left.repartition(5), right)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in columns] for r in found.collect()}
    assert got == plain_audit(docs, labels)
    assert filter_audit.audit_filters(left.limit(0), right).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks in whole Python integers."""
    ints = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    width = len(next(iter(ints.values()))) // parts
    cut = {i: [v[k * width : (k + 1) * width] for k in range(parts)] for i, v in ints.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(e, part, strict=True)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(book, v[k])[1], []).append(v[k])
            for j, mine in members.items():
                book[j] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    found = {i: [nearest(book, part) for book, part in zip(books, v, strict=True)] for i, v in cut.items()}
    return {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_against_whole_search(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(9, 12))
    vectors = {i: (centres[rng.integers(9)] + rng.normal(size=12) * 0.1).astype("float32").tolist() for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 430)} | {430: [0.0] * 12, 431: [-5000.25] * 12}
    rows = [(i, v, None if i % 3 else i % 2) for i, v in vectors.items()]
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [math.inf] * 12, 1), (903, [math.nan] * 12, 1), (904, [1.0], 1), (905, [], 1)]
    df = spark.createDataFrame(rows + odd, "id long, vector array<float>, label int").repartition(5)
    codebooks = vector_codes.learn_codebooks(df, entries=60)
    expected, books = plain_codes(vectors, 4, 60, 4)
    assert [book.tolist() for book in codebooks] == books
    assert {r["id"]: (r["code"], r["error"]) for r in vector_codes.encode_vectors(df, codebooks).collect()} == expected
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    assert vector_codes.codebooks_digest(codebooks) == hashlib.sha256(flat.encode()).hexdigest()
    assert vector_codes.learn_codebooks(df.where("id > 899")) != []  # one of an odd length is left
    empty = df.limit(0)
    assert vector_codes.learn_codebooks(empty) == [] and vector_codes.encode_vectors(empty, []).count() == 0


@pytest.mark.parametrize("spread", [3, 2**21])
def test_split_tree_finds_the_lowest_of_equal_entries(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (300, 4))
    queries = np.concatenate([rng.integers(-spread, spread, (500, 4)), points])
    found, distance = vector_codes.nearest_entries(vector_codes.build_tree(points), queries)
    whole = ((queries[:, None] - points) ** 2).sum(2)
    assert (found == whole.argmin(1)).all() and (distance == whole.min(1)).all()
    with pytest.raises(OverflowError):
        vector_codes.squared_distances(points, np.full((1, 4), 2**31))


def test_label_errors_add_up(spark, tmp_path):
    rows = [(i, [float(i % 7), float(i)] * 4, None if i % 2 else 1) for i in range(50)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path)).agg(F.sum("error"), F.sum_distinct("label_error")).first()
    assert found[0] == found[1]
