"""Ranked lexical search: the documents whose words fit a set of query items best.

No index of the documents is kept. One automaton holds every term of the items between two
guard blanks, so a single pass over a text finds all whole-word occurrences at once. The counts
it leaves per document give the corpus statistics, and then the scores; each task keeps only the
best documents per item.

Items go to the tasks in blocks of bounded size, each run against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.text import read_table
from nimbus.session import work_dir

BEST = 10
BLOCK_CHARS = 1_000_000

#: Bytes of documents scanned at once; a longer text is scanned alone.
SLICE_BYTES = 4_000_000
#: Scores, or products that go into them, held at once.
CELLS = 4_000_000

#: A document of average length has the norm 100; this share of it follows the length.
LENGTH_SHARE = 75

GUARD = 0x20
#: Bytes of a text as terms know them: A-Z in lower case, letters, digits and bytes of other scripts
#: as they are, all else a guard.
TERM_BYTES = bytes(
    byte if byte >= 128 else ord(chr(byte).lower()) if chr(byte).isalnum() else GUARD for byte in range(256)
)


def terms_of(text: str) -> list[bytes]:
    return [term for term in text.encode().translate(TERM_BYTES).split(b" ") if term]


class ItemTerms(NamedTuple):
    """The terms of a block of items, and how often each item has each of them: the entries
    starts[t] to starts[t + 1] of `items` and `repeats` belong to term t."""

    terms: list[bytes]
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(texts: list[str]) -> ItemTerms:
        number: dict[bytes, int] = {}
        pairs = [(number.setdefault(term, len(number)), k) for k, text in enumerate(texts) for term in terms_of(text)]
        found = np.array(pairs, np.int64).reshape(-1, 2)
        distinct, repeats = np.unique(found, axis=0, return_counts=True)
        terms, items = distinct.T
        return ItemTerms(list(number), np.searchsorted(terms, np.arange(len(number) + 1)), items, repeats)


def guarded_automaton(terms: list[bytes]):
    """Finds whole terms only. It reads bytes as characters, so places are places of bytes."""
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def count_terms(texts: list[bytes], automaton, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, and the text, number and count of each item term found."""
    scanned = (b" " + b" ".join(texts) + b" ").translate(TERM_BYTES)
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    inside = np.frombuffer(scanned, np.uint8) != GUARD
    sizes = np.diff(np.searchsorted(np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, starts))
    found = np.fromiter(chain.from_iterable(automaton.iter(scanned.decode("latin-1"))), np.int64).reshape(-1, 2)
    # A match ends at the guard behind its term.
    rows = np.searchsorted(starts, found[:, 0] - 1, side="right") - 1
    keys, counts = np.unique(rows * n_terms + found[:, 1], return_counts=True)
    return sizes, *np.divmod(keys, n_terms), counts


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows whose sizes add up to `most`, or a larger one alone."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, to
        at = to


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int64()))


class BestDocuments:
    """The best documents per item so far, equal scores by ascending id."""

    def __init__(self, n_items: int, best: int):
        self.best = best
        self.kept = np.empty((3, 0), np.int64)  # item, score, id
        self.least = np.ones(n_items, np.int64)  # a score needs this much to be kept

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in a score for each document (row) and item (column)."""
        if len(ids) > self.best:
            in_slice = np.partition(scores, len(ids) - self.best, axis=0)[len(ids) - self.best]
            rows, items = np.nonzero(scores >= np.maximum(self.least, in_slice))
        else:
            rows, items = np.nonzero(scores >= self.least)
        found = np.concatenate([self.kept, np.stack([items, scores[rows, items], ids[rows]])], axis=1)
        found = found[:, np.lexsort([found[2], -found[1], found[0]])]
        starts = np.searchsorted(found[0], np.arange(len(self.least) + 1))
        rank = np.arange(found.shape[1]) - starts[found[0]]
        self.kept = found[:, rank < self.best]
        last = self.kept[:, rank[rank < self.best] == self.best - 1]
        self.least[last[0]] = last[1]


def _scan(shared, n_terms: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            lengths = pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)
            for at, to in _slices(lengths, SLICE_BYTES):
                texts = batch.column(1).slice(at, to - at).cast(pa.binary()).to_pylist()
                sizes, rows, terms, counts = count_terms(texts, automaton, n_terms)
                starts = np.searchsorted(rows, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, to - at),
                        pa.array(sizes, pa.int64()),
                        _lists(starts, terms),
                        _lists(starts, counts),
                    ],
                    ["id", "n", "terms", "counts"],
                )

    return scan


def _score(items: ItemTerms, n_items: int, weights: np.ndarray, n_documents: int, n_all: int, best: int):
    """Scores are sums of 64-bit integers."""
    per_term = np.diff(items.starts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = BestDocuments(n_items, best)
        for batch in batches:
            ids, n = (batch.column(k).to_numpy() for k in (0, 1))
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * n * n_documents // n_all
            ends = batch.column(2).offsets.to_numpy().astype(np.int64)
            terms, counts = (batch.column(k).flatten().to_numpy() for k in (2, 3))
            rows, ends = np.repeat(np.arange(len(ids)), np.diff(ends)), ends - ends[0]
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[rows]))
            products = np.concatenate([[0], np.cumsum(per_term[terms])])
            for at, to in _slices(np.maximum(np.diff(products[ends]), n_items), CELLS):
                scores = np.zeros((to - at) * n_items, np.int64)
                own = slice(ends[at], ends[to])
                for low, high in _slices(per_term[terms[own]], CELLS):
                    part = slice(own.start + low, own.start + high)
                    times = per_term[terms[part]]
                    entry = np.repeat(items.starts[terms[part]] - np.cumsum(times) + times, times) + np.arange(times.sum())
                    cells = np.repeat((rows[part] - at) * n_items, times) + items.items[entry]
                    np.add.at(scores, cells, np.repeat(values[part], times) * items.repeats[entry])
                top.add(ids[at:to], scores.reshape(-1, n_items))
        item, value, name = top.kept
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (item, name, value)], ["item", "id", "score"])

    return score


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Items in blocks of about BLOCK_CHARS characters, by a hash; one is held at a time."""
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item"), F.lit(blocks)) == block
        yield [tuple(r) for r in items.where(own).select("item", "text").collect()]


def best_documents(
    documents: DataFrame,
    items: DataFrame,
    best: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The highest-scoring documents of each item: item_id, rank, id and score.

    Terms are runs of letters, digits and characters outside ASCII, A-Z in lower case. A term that
    few documents have weighs more, repeats in a document count less and less, and long documents
    are held back; a term counts as often as the item has it. Only scores above 0 count; equal ones
    rank by ascending id. NULL and wordless texts are not part of the corpus, and documents with a
    NULL id are part of it but not returned. Repeated rows of a document are ranked each; those of an
    item count once, and different texts of one item together. Empty tables give no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    queries = (
        items.where(F.col(item_text).isNotNull())
        .groupBy(F.col(item_column).alias("item"))
        .agg(F.array_join(F.sort_array(F.collect_set(item_text)), " ").alias("text"))
    )
    kind = items.schema[item_column].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, id long, score long")]
    for block in _blocks(queries):
        terms = ItemTerms.of([text for _, text in block])
        if not terms.terms:
            continue
        folder = work_dir(spark, "term-counts")
        automaton = spark.sparkContext.broadcast(guarded_automaton(terms.terms))
        scan = _scan(automaton, len(terms.terms))
        texts.dropna(subset=["text"]).mapInArrow(scan, "id long, n long, terms array<long>, counts array<long>").where(
            "n > 0"
        ).write.parquet(folder)
        counted = spark.read.parquet(folder)
        n_documents, n_all = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_documents:
            continue
        # One row per term of the block.
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        spread = np.array([holding.get(k, 0) for k in range(len(terms.terms))])
        weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * spread + 1))).astype(np.int64)
        score = _score(terms, len(block), weights, n_documents, n_all, best)
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], f"item long, item_id {kind}")
        scored = counted.where("id is not null").mapInArrow(score, "item long, id long, score long")
        found.append(scored.join(F.broadcast(names), "item").select("item_id", "id", "score"))
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return (
        reduce(DataFrame.unionByName, found)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= best)
        .select("item_id", "rank", F.col("id").alias(id_column), "score")
    )


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, to look for its source or for leaks."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
