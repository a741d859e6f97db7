"""Ranked search against scores computed document by document in plain Python."""

import collections
import math
import random
import re

import pytest

from nimbus.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str) -> collections.Counter:
    return collections.Counter(TERM.findall(text.translate(LOWER)))


def expected(documents: list[tuple], items: dict[int, str], best: int) -> list[tuple]:
    corpus = [(name, terms(text)) for name, text in documents if text is not None and TERM.search(text)]
    size, total = len(corpus), sum(sum(found.values()) for _, found in corpus)
    holding = collections.Counter(term for _, found in corpus for term in found)
    rows = []
    for item, text in items.items():
        scores = []
        for name, found in corpus:
            norm = 25 + 75 * sum(found.values()) * size // total
            score = 0
            for term, repeats in terms(text).items():
                if found[term]:
                    weight = math.floor(1000 * math.log((2 * size + 2) / (2 * holding[term] + 1)))
                    score += repeats * weight * (10**9 * found[term] // (1000 * found[term] + 8 * norm))
            if score > 0 and name is not None:
                scores.append((-score, name))
        rows += [(item, k + 1, name, -score) for k, (score, name) in enumerate(sorted(scores)[:best])]
    return sorted(rows)


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    draw = random.Random(3)
    words = ["Cat", "cat", "dog's", "élan", "ÉLAN", "東京", "x1", "the", "the", "THE", "-", "\u0085", "a b"]
    rows = [(k, draw.choice([" ", "\n", ", "]).join(draw.choices(words, k=draw.randrange(30)))) for k in range(300)]
    rows += [(1000 + k, "the cat the dog") for k in range(30)] + [(7, "cat cat")] * 3
    return rows + [(500, None), (501, ""), (502, "--"), (None, "cat"), (503, "cat the " * 200_000)]


def test_scores(spark, documents, monkeypatch):
    items = {1: "The cat and the dog", 2: "cat", 3: "élan 東京 a b", 4: "nowhere", 5: "", 6: "x1 " * 50 + "cat"}
    frame = spark.createDataFrame([(d, t, "taken") for d, t in documents], "doc_id long, text string, terms string")
    queries = spark.createDataFrame([*items.items(), (2, "cat"), (9, None)], "item_id int, text string")
    found = sorted(tuple(r) for r in lexical_search.best_documents(frame, queries).collect())
    assert found == expected(documents, items, 10)
    # The same in several blocks of items and small slices of documents.
    for name, value in {"BLOCK_CHARS": 60, "SLICE_BYTES": 500, "CELLS": 50}.items():
        monkeypatch.setattr(lexical_search, name, value)
    few = [d for d in documents if len(d[1] or "") < 1000]
    found = lexical_search.best_documents(spark.createDataFrame(few, "doc_id long, text string"), queries, best=3)
    assert sorted(tuple(r) for r in found.collect()) == expected(few, items, 3)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, item_id int, text string")
    something = spark.createDataFrame([(1, 1, "cat")], nothing.schema)
    for documents, items in ((nothing, something), (something, nothing), (something, something)):
        assert lexical_search.best_documents(documents, items).count() == (documents is items)
