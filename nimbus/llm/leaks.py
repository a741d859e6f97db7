"""Benchmark decontamination: find passages of benchmark items in documents, edited ones too.

Texts compare by their letters and digits alone. A quote with at most one edit per
EDIT_SPACING letters keeps a known number of its q-grams, and edits move the rest by a few places
at most. So the q-grams that a document shares with an item are counted in overlapping bands of
diagonals (place in the text less place in the item). Where a band reaches that number, its runs
of shared letters are aligned to both sides until the edits are used up. Nearly all text drops
out at the first look-up.

The benchmark goes to the tasks in blocks of bounded size, each run against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.text import read_table

Q = 12
EDITS = 5  # per passage
EDIT_SPACING = 20  # letters of a passage per edit
MIN_PASSAGE = 40  # letters; shorter ones are common phrases
BLOCK_CHARS = 4_000_000
SLICE_BYTES = 4_000_000
PAIRS = 1_000_000  # shared q-grams held at once; repetitive texts have far more

#: Q-grams that the shortest passage with any number of edits still shares: each edit spoils Q.
LEAST_SHARED = min(
    max(MIN_PASSAGE, EDIT_SPACING * edits) - Q + 1 - Q * edits for edits in range(EDITS + 1)
)

#: Five-bit codes of bytes: letters without case, digits folded onto letters, all bytes of other
#: scripts; 0 for blanks and punctuation, which do not count. Runs are compared exactly.
FOLDED = np.zeros(256, np.uint8)
for _byte in range(256):
    _char = chr(_byte)
    if _byte >= 128 or _char.isalnum():
        FOLDED[_byte] = ord(_char.lower()) if _byte < 128 else _byte
CODES = np.where(FOLDED > 0, FOLDED % 31 + 1, 0).astype(np.uint8)


def _grams(codes: np.ndarray) -> np.ndarray:
    """Every run of Q codes packed into 60 bits."""
    wide = codes.astype(np.uint64)
    two = wide[:-1] | wide[1:] << np.uint64(5)
    four = two[:-2] | two[2:] << np.uint64(10)
    eight = four[:-4] | four[4:] << np.uint64(20)
    return eight[: len(codes) - Q + 1] | four[8 : 8 + len(codes) - Q + 1] << np.uint64(40)


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def _grow(
    item: np.ndarray, item_at: np.ndarray, item_left: np.ndarray,
    text: np.ndarray, text_at: np.ndarray, text_left: np.ndarray, step: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Align what follows each run, forwards (step 1) or backwards (-1), within EDITS edits.

    Returns two arrays. The first has the letters of item and text that each number of edits
    reaches, up to a letter that matches. The second has the edits up to the item's end (more
    than EDITS if it is out of reach) and the letters of text up to there.
    """
    offsets, allowed = np.arange(-EDITS, EDITS + 1), np.arange(EDITS + 1)
    reach = np.zeros((2, len(item_at), EDITS + 1), np.int64)
    whole = np.stack([np.where(item_left > 0, EDITS + 1, 0), np.zeros(len(item_at), np.int64)])
    live = np.flatnonzero(item_left > 0)
    # A row has the edits after so many letters of the item, by how far the text is ahead.
    row = np.tile(np.where(offsets < 0, EDITS + 1, offsets), (len(live), 1))
    done = 0
    while len(live):
        place = done + offsets
        known = (place >= 0) & (place < text_left[live, None])
        letters = text[np.where(known, text_at[live, None] + step * place, 0)]
        same = known & (letters == item[item_at[live] + step * done][:, None])
        matched = np.where(same, row, EDITS + 1)
        skipped = np.pad(row[:, 1:] + 1, ((0, 0), (0, 1)), constant_values=EDITS + 1)
        row = np.minimum.accumulate(np.minimum(row + ~same, skipped) - offsets, axis=1) + offsets
        done += 1
        which, edits = np.nonzero(matched.min(1)[:, None] <= allowed)
        reach[0, live[which], edits] = done
        reach[1, live[which], edits] = done + offsets[matched.argmin(1)[which]]
        ended, least = item_left[live] == done, row.min(1)
        whole[0, live[ended]] = least[ended]
        whole[1, live[ended]] = np.minimum(done + offsets[row.argmin(1)], text_left[live])[ended]
        going = ~ended & (least <= EDITS)
        live, row = live[going], row[going]
    return reach, whole


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs (place in the text, in the items, size) with those that continue each other as one."""
    text, place, size = runs[:, np.lexsort([runs[0], runs[0] - runs[1]])]
    breaks = (np.diff(text - place) != 0) | (text[1:] + Q - 1 != text[:-1] + size[:-1])
    firsts = np.flatnonzero(np.append(True, breaks)[: len(text)])
    lasts = np.append(firsts, len(text))[1:] - 1
    return np.stack([text[firsts], place[firsts], text[lasts] + size[lasts] - text[firsts]])


def _in_full_bands(pair: np.ndarray, diagonal: np.ndarray, grams: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Which runs lie in a band with enough q-grams. A band is two neighbouring strips of
    EDITS + 1 diagonals, so every passage fits into one; pair numbers the row and item."""
    strip = diagonal // (EDITS + 1)
    order = np.lexsort([strip, pair])
    pair, strip = pair[order], strip[order]
    firsts = np.flatnonzero(np.append(True, (np.diff(pair) != 0) | (np.diff(strip) != 0))[: len(pair)])
    if not len(firsts):
        return np.zeros(0, bool)
    counts = np.add.reduceat(grams[order], firsts)
    adjacent = (np.diff(pair[firsts]) == 0) & (np.diff(strip[firsts]) == 1)
    above = np.append(np.where(adjacent, counts[1:], 0), 0)
    below = np.append(0, np.where(adjacent, counts[:-1], 0))
    best = np.repeat(counts + np.maximum(above, below), np.diff(firsts, append=len(pair)))
    full = np.empty(len(order), bool)
    full[order] = best >= needed[order]
    return full


class ItemIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        coded = [(item, FOLDED[np.frombuffer(text.encode(), np.uint8)]) for item, text in items]
        coded = [(item, letters[letters > 0]) for item, letters in coded]
        coded = [(item, letters) for item, letters in coded if len(letters) >= Q]
        self.items = np.array([item for item, _ in coded], np.int64)
        self.starts = np.cumsum([0, *(len(letters) for _, letters in coded)])
        self.letters = np.concatenate([np.empty(0, np.uint8), *(letters for _, letters in coded)])
        grams = [_grams((letters % 31 + 1).astype(np.uint8)) for _, letters in coded]
        values = np.concatenate([np.empty(0, np.uint64), *grams])
        places = [np.arange(len(g)) + start for g, start in zip(grams, self.starts[:-1], strict=True)]
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.places = np.concatenate([np.empty(0, np.int64), *places])[order]
        self.bits = max(16, int(len(values)).bit_length() + 4)
        self.present = np.zeros(1 << self.bits, bool)
        self.present[_slots(self.values, self.bits)] = True

    def _runs(self, codes: np.ndarray, letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest runs that rows and items share: place in the text, in the items, size."""
        grams = _grams(codes)
        hits = np.flatnonzero(self.present[_slots(grams, self.bits)])
        low = np.searchsorted(self.values, grams[hits])
        high = np.searchsorted(self.values, grams[hits], side="right")
        inside = hits + Q <= ends[np.searchsorted(ends, hits, side="right")]
        counts = np.where(inside, high - low, 0)
        total, at = np.cumsum(counts), 0
        runs = [np.empty((3, 0), np.int64)]
        while at < len(hits):
            to = max(at + 1, int(np.searchsorted(total, total[at] - counts[at] + PAIRS, side="right")))
            count = counts[at:to]
            text = np.repeat(hits[at:to], count)
            entry = np.repeat(low[at:to] - np.cumsum(count) + count, count) + np.arange(len(text))
            place = self.places[entry]
            same = np.ones(len(text), bool)
            for k in range(Q):
                same &= letters[text + k] == self.letters[place + k]
            runs.append(_joined(np.stack([text[same], place[same], np.full(same.sum(), Q)])))
            at = to
        return _joined(np.concatenate(runs, axis=1))

    def search(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Row, item, first byte, end byte, letters and edits of each passage found in the rows
        of a buffer, as columns; starts has the first byte of each row and the end."""
        codes = CODES[data]
        at = np.flatnonzero(codes)
        if len(at) < Q or not len(self.values):
            return np.empty((6, 0), np.int64)
        letters, bounds = FOLDED[data[at]], np.searchsorted(at, starts)
        text, place, size = self._runs(codes[at], letters, bounds)
        row = np.searchsorted(bounds, text, side="right") - 1
        item = np.searchsorted(self.starts, place, side="right") - 1
        # A short item also counts as a whole, with more edits; then one shared q-gram will do.
        needed = np.where(np.diff(self.starts)[item] < EDITS * EDIT_SPACING, 1, LEAST_SHARED)
        full = _in_full_bands(row * len(self.items) + item, text - place, size - Q + 1, needed)
        text, place, size, row, item = (values[full] for values in (text, place, size, row, item))
        before, whole_before = _grow(
            self.letters, place - 1, place - self.starts[item], letters, text - 1, text - bounds[row], -1
        )
        after, whole_after = _grow(
            self.letters, place + size, self.starts[item + 1] - place - size,
            letters, text + size, bounds[row + 1] - text - size, 1,
        )
        # The longest passage over all ways to spend the edits on both sides.
        spent = np.add.outer(np.arange(EDITS + 1), np.arange(EDITS + 1))
        length = before[0][:, :, None] + size[:, None, None] + after[0][:, None, :]
        fits = (spent <= EDITS) & (length >= np.maximum(MIN_PASSAGE, EDIT_SPACING * spent))
        ranked = np.where(fits, length * (EDITS + 1) - spent, -1).reshape(-1, spent.size)
        best, each = ranked.argmax(1), np.arange(len(text))
        left, right = np.divmod(best, EDITS + 1)
        found = np.stack(
            [
                text - before[1][each, left],
                text + size + after[1][each, right],
                length.reshape(-1, spent.size)[each, best],
                left + right,
            ]
        )
        # A short item counts as a whole with more edits than a passage of its length.
        total, items = whole_before[0] + whole_after[0], np.diff(self.starts)[item]
        allowed = np.where(items < MIN_PASSAGE, items // EDIT_SPACING, EDITS)
        whole = (total <= allowed) & (items < EDITS * EDIT_SPACING)
        found = np.where(
            whole, np.stack([text - whole_before[1], text + size + whole_after[1], items, total]), found
        )
        kept = whole | (ranked[each, best] >= 0)
        start, end, length, edits = found[:, kept]
        return np.stack([row[kept], self.items[item[kept]], at[start], at[end - 1] + 1, length, edits])


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of about BLOCK_CHARS characters; only one block is held at a time."""
    so_far = F.sum(F.length("text")).over(Window.orderBy("item", "text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).dropna()
    numbered = items.withColumn("block", F.floor(so_far / BLOCK_CHARS))
    for (block,) in numbered.select("block").distinct().orderBy("block").toLocalIterator():
        yield [tuple(r) for r in numbered.where(F.col("block") == block).select("item", "text").collect()]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Benchmark passages in documents: id, item_id, start, end (code points, end exclusive),
    passages found, letters of the longest and fewest edits in one of them; one row per
    document and item.

    A leak is any stretch of at least MIN_PASSAGE letters and digits of an item with at most
    one edit per EDIT_SPACING of them; a passage ends after EDITS edits, and the next one goes
    on. An item of fewer than EDITS * EDIT_SPACING letters also counts as a whole within EDITS
    edits, if Q letters in a row are left. Letters outside ASCII count as their UTF-8 bytes.
    An item below MIN_PASSAGE letters counts as a whole only, with one edit per EDIT_SPACING of them;
    one below Q letters is no passage, and NULLs are ignored. Repeated rows of an id
    count as one; empty tables give an empty result.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, item_id bigint, start int, end int, letters int, edits int"
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    spark = documents.sparkSession
    found = []
    for items in _blocks(benchmark, item_column, item_text):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                ids, column = batch.column(0), batch.column(1)
                offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
                data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
                rows, at = [], 0
                while at < len(column):
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
                    base = offsets[at]
                    part = data[base : offsets[to]]
                    rows_at = offsets[at : to + 1] - base
                    found = index.search(part, rows_at)
                    if found.size:
                        characters = np.cumsum((part & 0xC0) != 0x80)
                        for r, item, start, end, letters, edits in found.T.tolist():
                            before = characters[rows_at[r]] - 1
                            begin, until = characters[start] - 1 - before, characters[end - 1] - before
                            rows.append((ids[at + r].as_py(), item, begin, until, letters, edits))
                    at = to
                frame = pd.DataFrame(rows, columns=["id", "item_id", "start", "end", "letters", "edits"])
                yield pa.RecordBatch.from_pandas(frame, schema=arrow, preserve_index=False)

        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
        found.append(texts.mapInArrow(search, schema))
    passages = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
    return (
        passages.distinct()
        .groupBy("id", "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.count(F.lit(1)).alias("passages"),
            F.max("letters").alias("letters"),
            F.min("edits").alias("edits"),
        )
        .withColumnRenamed("id", id_column)
    )


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, to be left out of training."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
