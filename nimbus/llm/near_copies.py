"""N-gram Jaccard join: documents whose sets of word shingles overlap nearly entirely.

The search tree has its upper levels in Spark and its lower ones in the tasks:

1. Documents with equal sets become one member.
2. Each set is cut into pieces by ranges of shingle hashes, more pieces than a partner may
   have differences. Partners therefore share a number of whole pieces that is known beforehand,
   and members that share fewer, such as those with a common passage, are not tied. Members tied
   to each other form a family, and no link leaves its family.
3. A family's members go into a signature tree: a node holds the union of its members' token
   bitmaps and their range of sizes. Pairs of nodes are walked down together and dropped once
   they share no piece or their largest possible overlap is too small; the pairs left are
   compared exactly.

Links already implied by others are not compared again, so a group of thousands of near copies
costs about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.text import BLANKS, read_table
from nimbus.operators.quality import connected_components
from nimbus.session import work_dir

#: Texts are hashed in slices of so many bytes; each takes about 70 bytes of memory meanwhile.
SLICE_BYTES = 250_000

#: Shingles of one size band of a family that a task holds at most, twice; a larger band is cut
#: into parts and each pair of parts is a task of its own.
PART_SHINGLES = 5_000_000

#: Width of a size band, in steps from a size to that of its largest possible partner.
BAND_WIDTH = 3

#: A piece of more members is widespread: its members are not paired.
PAIRED = 16

#: Pieces are looked up in so many turns, each with its part of the shuffle files.
TURNS = 4

LEAF, FANOUT = 32, 8
MATRIX = 12_000  # nodes of a level whose pairs are looked up in a matrix


class Likeness(NamedTuple):
    """Shingle length in words, and the least intersection as a percentage of the union."""

    words: int
    percent: int


U = np.uint64
ODD = 0x9E3779B97F4A7C15
BLANK_BYTES = np.isin(np.arange(256), list(BLANKS.encode()))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> U(30))) * U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U(27))) * U(0x94D049BB133111EB)
    return values ^ (values >> U(31))


def _byte_hashes() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += U(32)  # A-Z as a-z
    return _mix((folded + U(1)) * U(ODD))


BYTE_HASHES = _byte_hashes()


POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64; the latest size is kept."""
    if size in POWERS:
        return POWERS[size]
    up, down = np.full(size, ODD, np.uint64), np.full(size, pow(ODD, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    POWERS.clear()
    POWERS[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return POWERS[size]


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text in a buffer of bytes; starts has the
    first byte of each text and the end."""
    blank = np.ones(len(data) + 1, bool)
    blank[:-1] = BLANK_BYTES[data]
    begins = ~blank[:-1]
    begins[1:] &= blank[:-2]
    inner = starts[:-1][starts[:-1] < starts[1:]]
    begins[inner] = ~blank[inner]
    first = np.flatnonzero(begins)
    if not len(first):
        return [np.empty(0, np.uint64)] * (len(starts) - 1)
    ends_word = ~blank[:-1] & blank[1:]
    ends_word[starts[1:][starts[1:] > 0] - 1] |= ~blank[starts[1:][starts[1:] > 0] - 1]
    last = np.flatnonzero(ends_word) + 1
    up, down = _powers(max(2 * SLICE_BYTES, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASHES[data] * up[: len(data)], out=sums[1:])
    word = _mix((sums[last] - sums[first]) * down[first])
    row_words = np.searchsorted(first, starts)
    count = max(0, len(word) - words + 1)
    shingles = word[:count].copy()
    for k in range(1, words):
        shingles = _mix(shingles * U(ODD) + word[k : k + count])
    sets = []
    for a, b in zip(row_words[:-1], row_words[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(shingles[a : b - words + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = _mix(whole * U(ODD) ^ word[k : k + 1])
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A text column as slices of its bytes: first row, bytes, and starts within them."""
    texts = batch.column(column)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    data, at = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield at, data[offsets[at] : offsets[to]], (offsets[at : to + 1] - offsets[at]).astype(np.int64)
        at = to


class Pieces:
    """Keys of the pieces of a set, such that partners share at least one.

    Of two partners with s and t shingles, at most (1 - p) / (1 + p) * (s + t) are not shared.
    Sizes fall into classes; a set is cut for its own class and, if a partner may be there, for
    the next. Each class has one more piece than differences, and spare ones since empty pieces
    do not count. Partners share all filled pieces of a set but one for each difference; sets for
    which that may be none share a key of their own. The last CLASS_BITS of a key are its class.
    """

    CLASS_BITS = 8

    def __init__(self, percent: int):
        self.percent = percent
        self.ratio = max(1.25, 110 / percent)
        self.bounds = [1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(max(self.bounds[-1] + 1, int(self.bounds[-1] * self.ratio)))
        self.edges: dict[int, np.ndarray] = {}

    def _cut(self, hashes: np.ndarray, sums: np.ndarray, size_class: int) -> tuple[np.ndarray, int]:
        """The keys for a class, and how many of them each partner there shares at least."""
        largest = self.bounds[size_class + 1] - 1
        differences = (100 - self.percent) * 2 * largest // (100 + self.percent)
        if differences == 0:
            return np.empty(0, np.uint64), 0  # partners have equal sets
        spare = 2 + differences * (100 - self.percent) // 100
        count = differences + 1 + spare
        if count not in self.edges:
            self.edges[count] = np.arange(1, count, dtype=np.uint64) * U(2**64 // count)
        cuts = np.concatenate([[0], np.searchsorted(hashes, self.edges[count]), [len(hashes)]])
        filled = np.flatnonzero(np.diff(cuts))
        salt = _mix(np.array([size_class + 1], np.uint64) * U(ODD))
        keys = _mix((sums[cuts[filled + 1]] - sums[cuts[filled]]) ^ salt)
        partner = min(largest, len(hashes) * 100 // self.percent)
        shared = len(filled) - (100 - self.percent) * (len(hashes) + partner) // (100 + self.percent)
        if shared < 1:
            keys = np.append(keys, salt)
        return keys >> U(self.CLASS_BITS) << U(self.CLASS_BITS) | U(size_class), shared

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return self.keys_and_shared(hashes)[0]

    def keys_and_shared(self, hashes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """All keys, and by class how many of them each partner shares at least."""
        size = len(hashes)
        if not size:
            return np.empty(0, np.uint64), []
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_mix(hashes), out=sums[1:])
        size_class = int(np.searchsorted(self.bounds, size, side="right")) - 1
        classes = [size_class]
        if size * 100 >= self.bounds[size_class + 1] * self.percent:
            classes.append(size_class + 1)
        keys, shared = zip(*(self._cut(hashes, sums, c) for c in classes), strict=True)
        return np.concatenate(keys), list(zip(classes, shared, strict=True))


SIGNATURE = "id long, n_shingles long, sum1 long, sum2 long, pieces array<long>, shared map<long, long>"


def _signatures(likeness: Likeness):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(likeness.percent)
        for batch in batches:
            for at, data, starts in _texts(batch, 1):
                sets = shingle_sets(data, starts, likeness.words)
                keys, shared = zip(*map(pieces.keys_and_shared, sets), strict=True)
                signed = lambda values: pa.array(np.asarray(values, np.uint64).view(np.int64))
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        signed([s.sum() for s in sets]),
                        signed([_mix(s).sum() for s in sets]),
                        pa.ListArray.from_arrays(ends, signed(np.concatenate(keys))),
                        pa.array(shared, pa.map_(pa.int64(), pa.int64())),
                    ],
                    ["id", "n_shingles", "sum1", "sum2", "pieces", "shared"],
                )

    return sign


class SignatureTree:
    """Members of a family in order of their least shingle hash, which near copies mostly share,
    under nodes of OR-combined bitmaps."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        bits = max(64, 1 << int(min(4 * self.sizes.max(), 1 << 16)).bit_length())  # whole numbers of 64 bits
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, hashes in zip(maps, sets, strict=True):
            places = (hashes & U(bits - 1)).astype(np.int64)
            set_bits = np.zeros(bits, bool)
            set_bits[places] = True
            row[:] = np.packbits(set_bits)
        self.maps = maps.view(np.uint64)
        # Shingles beyond one for each bit: so many more may hide behind shared bits.
        self.hidden = self.sizes - np.bitwise_count(self.maps).sum(1, dtype=np.int64)
        self.labels = np.arange(len(sets))
        self.groups = [[k] for k in range(len(sets))]
        spans = [(a, min(a + LEAF, len(sets))) for a in range(0, len(sets), LEAF)]
        self.levels = [spans]
        while len(spans) > 1:
            spans = [(g[0][0], g[-1][1]) for g in (spans[k : k + FANOUT] for k in range(0, len(spans), FANOUT))]
            self.levels.append(spans)
        self.nodes = [
            [
                (
                    np.bitwise_or.reduce(self.maps[a:b]),
                    self.sizes[a:b].min(),
                    self.sizes[a:b].max(),
                    self.hidden[a:b].max(),
                )
                for a, b in level
            ]
            for level in self.levels
        ]
        self.touching = self._touching()

    def _touching(self) -> dict[int, np.ndarray]:
        """By level, which pairs of nodes have a piece in common; no others hold partners. Level -1
        has the members. Levels of more than MATRIX nodes are left out."""
        counts = [len(self.sets), *map(len, self.levels)]
        lowest = next(k for k, count in enumerate(counts, -1) if count <= MATRIX)
        width = 1 if lowest < 0 else LEAF * FANOUT**lowest
        pieces = Pieces(self.percent)
        keys = [pieces.keys(s) for s in self.sets]
        nodes = np.repeat(np.arange(len(keys)) // width, [len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys, nodes = keys[order], nodes[order]
        distinct = np.append(True, (np.diff(keys) != 0) | (np.diff(nodes) != 0))[: len(keys)]
        keys, nodes = keys[distinct], nodes[distinct]
        touching = np.eye(counts[lowest + 1], dtype=bool)
        if len(keys):
            # Pieces of one passage lie in the same nodes; one of them will do.
            firsts = np.flatnonzero(np.append(True, np.diff(keys) != 0))
            sizes = np.diff(firsts, append=len(keys))
            _, chosen = np.unique(np.add.reduceat(_mix(nodes.astype(np.uint64) + U(1)), firsts), return_index=True)
            kept = np.repeat(np.isin(np.arange(len(firsts)), chosen), sizes)
            keys, nodes = keys[kept], nodes[kept]
            at, ahead = np.arange(len(keys)), 1
            while len(at := at[at + ahead < len(keys)]) and len(at := at[keys[at] == keys[at + ahead]]):
                touching[nodes[at], nodes[at + ahead]] = True
                ahead += 1
        found = {lowest: touching}
        for level in range(lowest + 1, len(self.levels)):
            groups = np.arange(0, len(touching), FANOUT if level else LEAF)
            touching = np.logical_or.reduceat(np.logical_or.reduceat(touching, groups, 0), groups, 1)
            found[level] = touching
        return found

    def _needed(self, s, t):
        """The least intersection of partners with s and t shingles."""
        return -(-self.percent * (s + t) // (100 + self.percent))

    def _may_link(self, level: int, i: int, j: int) -> bool:
        if level in self.touching and not self.touching[level][i, j]:
            return False
        (a, b), (c, d) = self.levels[level][i], self.levels[level][j]
        (map_a, low_a, high_a, hidden_a), (map_b, low_b, high_b, hidden_b) = (
            self.nodes[level][i],
            self.nodes[level][j],
        )
        if self.percent * max(low_a, low_b) > 100 * min(high_a, high_b):
            return False
        if (self.labels[a:b] == self.labels[a]).all() and (self.labels[c:d] == self.labels[a]).all():
            return False  # linked already
        overlap = int(np.bitwise_count(map_a & map_b).sum(dtype=np.int64)) + min(hidden_a, hidden_b)
        return overlap >= self._needed(low_a, low_b)

    def _compare(self, i: int, j: int) -> None:
        (a, b), (c, d) = self.levels[0][i], self.levels[0][j]
        s, t = self.sizes[a:b, None], self.sizes[None, c:d]
        open_pairs = self.labels[a:b, None] != self.labels[None, c:d]
        if -1 in self.touching:
            open_pairs &= self.touching[-1][a:b, c:d]
        x, y = (np.argwhere(open_pairs & (self.percent * np.maximum(s, t) <= 100 * np.minimum(s, t))) + (a, c)).T
        x, y = x[x < y], y[x < y]
        shared = np.bitwise_count(self.maps[x] & self.maps[y]).sum(1, dtype=np.int64)
        needed = self._needed(self.sizes[x], self.sizes[y])
        likely = shared + np.minimum(self.hidden[x], self.hidden[y]) >= needed
        for x, y, least in zip(x[likely], y[likely], needed[likely], strict=True):
            if self.labels[x] != self.labels[y]:
                if len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True)) >= least:
                    self._unite(self.labels[x], self.labels[y])

    def _unite(self, one: int, other: int) -> None:
        """Give the smaller group the label of the larger."""
        if len(self.groups[one]) < len(self.groups[other]):
            one, other = other, one
        self.labels[self.groups[other]] = one
        self.groups[one] += self.groups[other]
        self.groups[other] = []

    def join(self) -> np.ndarray:
        """A label for each member, equal for members connected by links; found by dual
        traversal from the root."""
        pairs = [(len(self.levels) - 1, 0, 0)]
        while pairs:
            level, i, j = pairs.pop()
            if len(self.sets) > LEAF and not self._may_link(level, i, j):
                continue
            if level == 0:
                self._compare(i, j)
                continue
            below = lambda k: range(k * FANOUT, min((k + 1) * FANOUT, len(self.levels[level - 1])))
            children = [(level - 1, x, y) for x in below(i) for y in below(j) if x <= y]
            pairs += sorted(children, key=lambda p: p[1] - p[2])  # the nearest are popped first
        return self.labels


def _family_links(likeness: Likeness):
    """Streams members sorted by family and part pair; one tree at a time is held."""

    def link(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        """Each connected member with the smallest id of its group."""
        order = sorted(range(len(ids)), key=lambda k: sets[k][0])
        labels = SignatureTree([sets[k] for k in order], likeness.percent).join()
        members = np.array(ids)[order]
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, labels, members)
        linked = members != least[labels]
        return pa.RecordBatch.from_arrays(
            [pa.array(members[linked], pa.int64()), pa.array(least[labels][linked], pa.int64())], ["a", "b"]
        )

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []
        for batch in batches:
            families = list(zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True))
            members = batch.column(0).to_pylist()
            for at, data, starts in _texts(batch, 1):
                for k, hashes in enumerate(shingle_sets(data, starts, likeness.words), at):
                    if families[k] != current:
                        if len(ids) > 1:
                            yield link(ids, sets)
                        current, ids, sets = families[k], [], []
                    ids.append(members[k])
                    sets.append(hashes)
        if len(ids) > 1:
            yield link(ids, sets)

    return stream


def contract(edges: DataFrame) -> DataFrame:
    """Edges (id, first), first being the smaller, with the same components but hardly more than one
    for each id: an id and its other neighbours are all tied to its smallest neighbour."""
    least = F.min("first").over(Window.partitionBy("id"))
    tied = edges.select("id", "first", least.alias("least")).checkpoint()
    others = tied.where("first > least").select(F.col("first").alias("id"), F.col("least").alias("first"))
    return tied.select("id", F.col("least").alias("first")).distinct().unionByName(others.distinct())


def _ties(signed: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (id, first) of members, first being the smaller, that tie all partners together.

    Members are paired by their common pieces, unless these are widespread, and tied if they have
    as many as partners must. A member that may share nothing but widespread pieces with a
    partner is tied to the first such member of each.
    """
    spark = signed.sparkSession
    folder = work_dir(spark, "shared-pieces")
    for turn in range(TURNS):
        in_turn = F.filter("pieces", lambda p: F.pmod(F.shiftright(p, Pieces.CLASS_BITS), F.lit(TURNS)) == turn)
        (
            signed.select("id", in_turn.alias("pieces"))
            .where(F.size("pieces") > 0)
            .join(members.select("member"), F.col("id") == F.col("member"), "left_semi")
            .select("id", F.explode("pieces").alias("piece"))
            .withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("piece")))
            .where("holders > 1")
            .write.mode("append")
            .parquet(folder)
        )
    size_class = F.col("piece").bitwiseAND((1 << Pieces.CLASS_BITS) - 1).alias("class")
    held = spark.read.parquet(folder).select("id", "piece", "holders", size_class)
    widespread, paired = held.where(F.col("holders") > PAIRED), held.where(F.col("holders") <= PAIRED)
    counted = work_dir(spark, "least-shared")
    (
        signed.select("id", F.explode("shared").alias("class", "shared"))
        .join(widespread.groupBy("id", "class").agg(F.count(F.lit(1)).alias("wide")), ["id", "class"], "left")
        .select("id", "class", (F.col("shared") - F.coalesce("wide", F.lit(0))).alias("least"))
        .write.parquet(counted)
    )
    least = spark.read.parquet(counted)
    least_of_first = spark.read.parquet(counted).toDF("first", "class", "of_first")
    before = Window.partitionBy("piece").orderBy("id").rowsBetween(-PAIRED, -1)
    pairs = (
        paired.withColumn("others", F.collect_list("id").over(before))
        .withColumn("first", F.explode("others"))
        .where("id > first")
        .groupBy("id", "first", "class")
        .agg(F.count(F.lit(1)).alias("common"))
        .join(least, ["id", "class"])
        .join(least_of_first, ["first", "class"])
        .where("common >= least AND common >= of_first")
        .select("id", "first")
    )
    stars = (
        widespread.join(least.where("least < 1"), ["id", "class"], "left_semi")
        .withColumn("first", F.min("id").over(Window.partitionBy("piece")))
        .where("id > first")
        .select("id", "first")
    )
    return pairs.unionByName(stars)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each step once its result is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def near_copies(
    documents: DataFrame,
    likeness: Likeness = Likeness(5, 80),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group of near copies per document: id, n_shingles, component_id.

    Two documents are linked when their shingle sets (A-Z in lower case) have at least the
    stated percentage of their union in common; component_id is the smallest id reachable by
    links, the document's own included. A text with fewer words than a shingle is one shingle.
    NULL, empty and blank texts have an empty set and are linked with nothing. Ids are
    integers; rows with a NULL id come back with a NULL component, and rows that repeat an id
    are each returned.
    """
    with shuffles_removed(documents.sparkSession):
        return _grouped(documents, likeness, id_column, text_column)


def _grouped(documents: DataFrame, likeness: Likeness, id_column: str, text_column: str) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    folder = work_dir(spark, "shingles")
    texts.mapInArrow(_signatures(likeness), SIGNATURE).write.parquet(folder)
    signed = spark.read.parquet(folder)

    content = ["n_shingles", "sum1", "sum2"]
    members = signed.where("n_shingles > 0").groupBy(*content).agg(F.min("id").alias("member"))
    families = connected_components(spark, contract(_ties(signed, members)), "id", "first").select(
        F.col("v").alias("id"), F.col("label").alias("family")
    )
    # Partners are of similar size, so a family falls into bands of sizes. A member close below the
    # next band may have partners there and joins it too.
    reach = max(log(100 / likeness.percent), 0.01)
    band = lambda ahead: F.floor(F.log("n_shingles") / (BAND_WIDTH * reach) + ahead)
    families = families.join(signed.select("id", "n_shingles"), "id").withColumn(
        "band", F.explode(F.sequence(band(0.0), band(1 / BAND_WIDTH + 1e-9)))
    )
    parts = families.groupBy("family", "band").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    # A member of a band in several parts meets each other part once.
    pairs = F.when(F.col("parts") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(
            F.array_remove(F.sequence(F.lit(0), F.col("parts").cast("int") - 1), F.col("own")),
            lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j")),
        )
    )
    placed = (
        families.join(parts, ["family", "band"])
        .withColumn("own", own)
        .select("id", F.struct("family", "band").alias("family"), F.explode(pairs).alias("pair"))
        .select("id", F.xxhash64("family").alias("family"), "pair.i", "pair.j")
    )
    links = (
        texts.join(placed, "id")
        .select("id", "text", "family", "i", "j")
        .repartition("family", "i", "j")
        .sortWithinPartitions("family", "i", "j")
        .mapInArrow(_family_links(likeness), "a long, b long")
        .checkpoint()
    )
    components = connected_components(spark, links, "a", "b").select(
        F.col("v").alias("member"), F.col("label").alias("component")
    )
    groups = members.join(components, "member", "left").select(
        *[F.col(c).alias(f"of_{c}") for c in content], F.coalesce("component", "member").alias("component")
    )
    same = [F.col(c) == F.col(f"of_{c}") for c in content]
    return (
        signed.drop("pieces", "shared")
        .join(groups, same, "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, at nine tenths of their word triples."""
    return near_copies(read_table(spark, tables_dir, "documents"), Likeness(3, 90))
