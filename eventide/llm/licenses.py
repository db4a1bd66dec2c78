"""License notices in texts: stated phrases, and runs of words that hold a notice.

A notice template is found wherever a run of ``BLOCK`` words in a line holds at
least a given share of its distinct words. Notices are often wrapped, so a run
may also cross line breaks if it is about as short as the notice; common words
that are far apart in a text make no notice. The join is exact and looks for few templates in a text: words
are ordered by how many texts of the whole collection hold them, and a text
that reaches the share must hold one of the template's rarest words (prefix
filter), have enough words (length filter), and have enough template words
left behind the first shared one in that order (positional filter).
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package

SHARE = 0.8
BLOCK = 64
WRAPPED = 1.5  # longest run over line breaks, per distinct word of the notice

#: Phrases whose words, standing in a row, name a license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices, by label. Variants of a license have notices of their own.
NOTICES = {
    "agpl": [
        "this work is licensed under the gnu affero general public license version",
        "you can redistribute it and or modify it under the terms of the gnu affero general public license",
    ],
    "apache-2.0": ["licensed under the apache license version 2 0"],
    "boost": ["distributed under the boost software license version 1 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by": ["licensed under cc by", "licensed under a creative commons attribution international license"],
    "cc-by-nc": [
        "licensed under cc by nc",
        "licensed under a creative commons attribution noncommercial international license",
    ],
    "cc-by-nc-nd": [
        "licensed under cc by nc nd",
        "licensed under a creative commons attribution noncommercial noderivatives international license",
    ],
    "cc-by-nc-sa": [
        "licensed under cc by nc sa",
        "licensed under a creative commons attribution noncommercial sharealike international license",
    ],
    "cc-by-nd": [
        "licensed under cc by nd",
        "licensed under a creative commons attribution noderivatives international license",
    ],
    "cc-by-sa": [
        "licensed under cc by sa",
        "licensed under a creative commons attribution sharealike international license",
    ],
    "cc0": ["has waived all copyright and related or neighboring rights to this work"],
    "epl": ["made available under the terms of the eclipse public license"],
    "gpl": [
        "this work is licensed under the gnu general public license version",
        "you can redistribute it and or modify it under the terms of the gnu general public license",
    ],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": [
        "this work is licensed under the gnu lesser general public license version",
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license",
    ],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ],
    "mpl": ["subject to the terms of the mozilla public license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}

#: Lower-cases A-Z; line breaks stay, other bytes outside words become spaces.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 or c == 10 else 32 for c in range(256)
)


class TemplateIndex:
    """Prefix index of templates under one global order of their words."""

    def __init__(self, templates: Mapping[str, Sequence[str]], frequency: Mapping[bytes, int], share: float) -> None:
        self.share = share
        rank = lambda w: (frequency.get(w, 0), w)
        self.templates = [
            (label, sorted(set(text.encode().split()), key=rank)) for label, texts in templates.items() for text in texts
        ]
        self.needed = [max(1, math.ceil(share * len(words) - 1e-9)) for _, words in self.templates]
        #: Rare word: the templates, and its place in each.
        self.prefix: dict[bytes, list[tuple[int, int]]] = {}
        for t, (_, words) in enumerate(self.templates):
            for place, word in enumerate(words[: len(words) - self.needed[t] + 1]):
                self.prefix.setdefault(word, []).append((t, place))

    def _held(self, block: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Every template that the block holds, and how many of its words."""
        words, first = set(block), {}
        for word in words & self.prefix.keys():
            for t, place in self.prefix[word]:
                first[t] = min(place, first.get(t, place))
        for t, place in first.items():
            template = self.templates[t][1]
            if len(words) >= self.needed[t] and len(template) - place >= self.needed[t]:
                held = sum(w in words for w in template[place:])
                if held >= self.needed[t]:
                    yield t, held

    def match(self, block: Sequence[bytes]) -> list[tuple[str, float]]:
        """Label and share of every template that the block holds."""
        return [(self.templates[t][0], held / len(self.templates[t][1])) for t, held in self._held(block)]

    def find(self, text: bytes) -> list[tuple[str, int, int, float]]:
        """Label, first and end word, and share of every notice in a text. Of
        notices that overlap, such as those of a license and its variants, the
        one with the most words found counts, then the most complete."""
        words = text.split()
        lines = [n for n, line in enumerate(text.split(b"\n")) for _ in line.split()]
        found = []
        for t, _ in self._held(words):
            label, template = self.templates[t]
            wrapped = math.ceil(WRAPPED * len(template))
            for start, end, held in _runs(words, lines, set(template), self.needed[t], max(BLOCK, wrapped), wrapped):
                found.append((-held, -held / len(template), end - start, start, end, label))
        kept: list[tuple[int, int, str, float]] = []  # by place, none overlapping
        for _, share, _, start, end, label in sorted(found):
            at = bisect(kept, (start,))
            if (not at or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (start, end, label, -share))
        return [(label, start, end, share) for start, end, label, share in kept]


def word_frequency(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many texts each of the given words stands."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(words.intersection((text or "").encode("utf-8", "replace").translate(_WORDS).split()))
        yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    rows = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}  # at most one row per template word


def _runs(
    words: Sequence[bytes], lines: Sequence[int], template: set[bytes], needed: int, width: int, wrapped: int
) -> Iterator[tuple[int, int, int]]:
    """Runs of at most ``width`` words in a line, or ``wrapped`` words over
    several, that hold ``needed`` distinct words of the template: first and end
    word, and how many. Of runs that overlap, the fullest counts, then the
    shortest."""
    inside: deque[int] = deque()
    held: Counter[bytes] = Counter()
    best = None
    for i, word in enumerate(words):
        if word not in template:
            continue
        inside.append(i)
        held[word] += 1
        while inside[0] <= i - (width if lines[inside[0]] == lines[i] else wrapped) or held[words[inside[0]]] > 1:
            gone = words[inside.popleft()]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
        if len(held) >= needed:
            run = inside[0], i + 1, len(held)
            if best and run[0] >= best[1]:
                yield best
                best = None
            if not best or (run[2], run[0] - run[1]) > (best[2], best[0] - best[1]):
                best = run
    if best:
        yield best


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    share: float = SHARE,
) -> DataFrame:
    """Phrases and notices in every text.

    Returns per row ``doc_id``, ``n_words``, ``phrases`` (array of ``label``
    and ``word``, the place of its first word from 0) and ``notices`` (array
    of ``label``, ``start``, ``end`` in words, and ``share``). A notice stands
    within ``BLOCK`` words of a line or, if wrapped, within ``WRAPPED`` times
    its number of distinct words. Only ``doc_id`` and ``text`` are read; a null text is empty.
    """
    ship_package(docs.sparkSession)
    words = {w for texts in notices.values() for t in texts for w in t.encode().split()}
    index = TemplateIndex(notices, word_frequency(docs, words), share)
    spelled = [(p.encode().split(), label) for p, label in phrases.items()]
    hints = index.prefix.keys() | {p[0] for p, _ in spelled}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                plain = (text or "").encode("utf-8", "replace").translate(_WORDS)
                words, said, held = plain.split(), [], []
                if not hints.isdisjoint(words):
                    for i, word in enumerate(words):
                        if word in hints:
                            said += [{"label": label, "word": i} for p, label in spelled if word == p[0] and words[i : i + len(p)] == p]
                    held = [{"label": label, "start": a, "end": b, "share": s} for label, a, b, s in index.find(plain)]
                rows.append((len(words), said, held))
            out = pd.DataFrame(rows, columns=["n_words", "phrases", "notices"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        find,
        "doc_id long, n_words long, phrases array<struct<label:string,word:bigint>>, "
        "notices array<struct<label:string,start:bigint,end:bigint,share:double>>",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document. ``score`` is 1 where a phrase stands,
    else the largest share of a notice that stands in the text, else 0."""
    found = find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    base, more = F.transform("phrases", lambda p: p["label"]), F.transform("notices", lambda n: n["label"])
    places = F.transform("phrases", lambda p: p["word"])
    shares = F.transform("notices", lambda n: n["share"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(shares), F.lit(0.0))).alias("score"),
    )
