"""Near copies, benchmark leaks, source mix, token files and web-archive records on small
made-up documents."""

import itertools
import os
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from nimbus.llm import curriculum, leaks, near_copies, web_archive
from nimbus.session import work_dir


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(count)]


def edited(text: list[str], seed: int, changes: int) -> list[str]:
    draw, out = random.Random(seed), list(text)
    for k in draw.sample(range(len(out)), changes):
        out[k] = "changed"
    return out


def test_near_copies_equal_brute_force(spark):
    base = words(1, 300)
    texts = [" ".join(edited(base, k, k % 9)) for k in range(60)]
    texts += [" ".join(words(k, 5 + k)) for k in range(100, 130)] + ["a b", "A B", "a", "", None, texts[3]]
    likeness = near_copies.Likeness(3, 90)
    shingles = []
    for text in texts:
        w = (text or "").lower().split()
        shingles.append({tuple(w[k : k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both, either = len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])
            if both and 100 * both >= 90 * either and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(documents, likeness).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(shingles)}


def test_short_texts_may_be_near_copies(spark):
    base = words(2, 10)  # six shingles of five words; one word more gives seven
    rows = [(4, " ".join(base)), (7, " ".join(base + ["more"])), (9, " ".join(words(3, 10)))]
    groups = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {4: 4, 7: 4, 9: 9}


def test_a_common_passage_does_not_tie_texts(spark):
    passage = " ".join(f"common{k}" for k in range(60))
    texts = [f"{passage} " + " ".join(f"own{n}x{k}" for k in range(240)) for n in range(40)]
    rows = [*enumerate(texts), (40, texts[7] + " end")]
    signed = spark.createDataFrame(rows, "id long, text string").mapInArrow(
        near_copies._signatures(near_copies.Likeness(5, 80)), near_copies.SIGNATURE
    )
    ties = near_copies._ties(signed, signed.selectExpr("id AS member"))
    assert {tuple(r) for r in ties.collect()} == {(40, 7)}


def test_large_families_are_cut_into_parts(spark, monkeypatch):
    """Copies of several sizes that share a passage, so that all fall into one family."""
    rng = random.Random(5)
    passage = [f"p{k}" for k in range(40)]
    rows = []
    for group in range(12):
        words = passage + [f"g{group}w{k}" for k in range(20 + 25 * group)]
        for copy in range(6):
            edited = [w if rng.random() > 0.02 else f"e{copy}" for w in words]
            rows.append((len(rows), " ".join(edited[: len(edited) - copy])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r.component_id for r in near_copies.near_copies(documents).collect()}
    monkeypatch.setattr(near_copies, "PART_SHINGLES", 500)
    parts = {r.doc_id: r.component_id for r in near_copies.near_copies(documents).collect()}
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for _, t in rows]
    expected = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if 100 * len(one & other) >= 80 * len(one | other):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if label == high else label for label in expected]
    assert whole == parts == dict(enumerate(expected))


def test_leaks_survive_edits_but_not_unrelated_text(spark):
    item = " ".join(words(7, 40))
    changed = item.upper().replace(" ", ",  ", 5)[:60] + "x" + item[70:]
    rows = [(1, "before " + item + " after"), (2, changed), (3, " ".join(words(8, 200))), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(11, item), (12, None), (13, "short")], "item_id long, text string")
    found = {r.doc_id: r for r in leaks.find_leaks(documents, benchmark).collect()}
    assert set(found) == {1, 2} and found[1].edits == 0
    assert rows[0][1][found[1].start : found[1].end] == item
    assert leaks.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_leaks_start_anywhere_in_an_item(spark):
    item = "".join(words(9, 38))[:186]
    quotes = [item[24:140], item[70:115], item[33:80] + "x" + item[81:130], item[:30], item[90:120]]
    rows = [(k, f"{'z' * 50} {quote} {'y' * 50}") for k, quote in enumerate(quotes)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(11, item)], "item_id long, text string")
    found = {r.doc_id: r for r in leaks.find_leaks(documents, benchmark).collect()}
    assert {k: (r.letters, r.edits) for k, r in found.items()} == {0: (116, 0), 1: (45, 0), 2: (97, 1)}
    assert all(rows[k][1][r.start : r.end] == quotes[k] for k, r in found.items())


def test_repetitive_text_shares_few_runs_at_a_time(monkeypatch):
    """Blocks of shared q-grams leave the runs as they are."""
    index = leaks.ItemIndex([(1, "0" * 120), (2, "ab" * 70)])
    data = np.frombuffer(b"0" * 300 + b"ab" * 100 + b"nothing shared here at all", np.uint8)
    starts = np.array([0, 300, 500, len(data)])
    whole = index.search(data, starts)
    monkeypatch.setattr(leaks, "PAIRS", 50)
    assert sorted(index.search(data, starts).T.tolist()) == sorted(whole.T.tolist())
    assert {(row, item) for row, item in whole[:2].T.tolist()} == {(0, 1), (1, 2)}
    assert whole[4].max() == 140


def test_leaks_need_enough_shared_letters_in_a_band():
    """A passage within the edit budget is found; scattered runs of an item are not."""
    draw = random.Random(8)
    item = "".join(draw.choice("abcdefghijklmnop") for _ in range(400))
    quote = item[100:130] + "zz" + item[132:160]  # two edits in 60 letters
    pieces = "".join(item[k : k + 13] + "zyx" * 9 for k in range(0, 400, 80))
    data = np.frombuffer((quote + pieces).encode(), np.uint8)
    found = leaks.ItemIndex([(5, item)]).search(data, np.array([0, len(quote), len(data)]))
    assert set(found[0].tolist()) == {0}
    assert found[4].max() == 60 and found[5].min() == 2


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (k % 7), "abc"[k % 3] if k % 50 else None) for k in range(3000)] + [(9999, None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = curriculum.plan_mix(documents).toPandas()
    plan["taken"] = plan["size"] * plan["positions"].map(len)
    assert abs(plan.groupby("source_size").agg({"target": "first"}).target.sum() / plan["size"].sum() - 1.5) < 1e-9
    for _, own in plan.groupby("source_size"):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 7
    assert (plan.taken <= 2 * plan["size"]).all()
    assert all(0 <= p <= 1 for row in plan.positions for p in row)
    again = curriculum.plan_mix(documents.repartition(5)).toPandas()
    both = plan.merge(again, on="doc_id")
    assert all(list(a) == list(b) for a, b in zip(both.positions_x, both.positions_y))


def stored(spark, rows):
    folder = work_dir(spark, "test-documents")
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(folder)
    return spark.read.parquet(folder)


def test_repeated_rows_are_kept_once(spark):
    rows = [(k // 5, " ".join(words(k // 5, 20)), "a") for k in range(20)]
    kept = corpus_pipeline.keep_one_copy(spark, stored(spark, rows), "")
    assert sorted(map(tuple, kept.collect())) == rows[::5]


def test_mix_takes_repeated_rows_one_by_one(spark):
    rows = [(k % 4, f"word {k % 4}", "a") for k in range(40)]
    mixed = corpus_pipeline.mix_sources(spark, stored(spark, rows), "")
    assert abs(mixed.count() - 60) <= 1  # one and a half times as many words


def test_signing_long_texts_takes_little_memory():
    texts = pa.array([" ".join(f"word{k * j % 9973}" for j in range(4000)) for k in range(1, 200)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["id", "text"])
    near_copies.POWERS.clear()
    tracemalloc.start()
    signed = sum(len(part) for part in near_copies._signatures(near_copies.Likeness(5, 80))(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert signed == len(texts)
    assert most < 50_000_000


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_corpus_is_written_in_training_order(spark):
    order = [7, 3, 9, 3, 1, 8, 7, 2] * 20
    files = corpus_pipeline.write_corpus(spark, stored(spark, [(k, f"text {k}", "a") for k in order]), "")
    assert [r.doc_id for r in sorted(files.collect(), key=lambda r: r.start)] == order


def test_archive_records_refer_to_their_response(spark):
    page = "<html><head><title>t</title></head><body><p>One &amp; two</p><script>x()</script><p>three</p></body>"
    rows = [("<urn:a>", "http://a/", "2024", "HTTP/1.1 200 OK\r\nServer: s\r\nServer: t\r\n\r\n" + page), (None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload string")
    records = web_archive.derive_records(responses).collect()
    assert len(records) == 4
    text = next(r for r in records if r.record_type == "conversion" and r.refers_to)
    assert (text.refers_to, text.content, text.source_headers) == ("<urn:a>", "One & two\nthree", {"server": "s"})


def test_payloads_without_headers(spark):
    lines = "a line: of text\n" * 100_000
    payloads = [lines, "\n\n" + "text", "HTTP/1.1 200 OK\nA: b\n\r\n" + lines, "HTTP/1.1 204 No Content\r\n\r\n"]
    rows = [(str(k), "http://a/", "2024", payload) for k, payload in enumerate(payloads)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload string")
    records = [r for r in web_archive.derive_records(responses).collect() if r.record_type == "conversion"]
    found = {r.refers_to: (r.source_headers, r.content.count("text")) for r in records}
    assert found == {"0": ({}, 100_000), "1": ({}, 1), "2": ({"a": "b"}, 100_000), "3": ({}, 0)}


def test_plain_text_decodes_all_character_references(spark):
    page = "<p>&copy; 2024 &middot; caf&eacute;&nbsp;&#8217;s &#x2014; &amp;lt; &lt;b&gt;</p><p>a &amp; b</p>"
    pages = spark.createDataFrame([(page,), (None,)], "html string")
    texts = [r[0] for r in pages.select(web_archive.plain_text(pages.html)).collect()]
    assert texts == ["© 2024 · café ’s — &lt; <b>\na & b", None]
