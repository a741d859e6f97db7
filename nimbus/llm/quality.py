"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text: its length, the share of symbols or stop words, or
the share of repeated lines and passages. `compile_rules` turns the table into one boolean
column, so a new rule is a new line of the table and no function runs per row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.text import BLANK_CLASS, bind, read_table, words_of


class Rule(NamedTuple):
    """A document passes when low <= measure <= high; None leaves that side open."""

    measure: str
    low: float | None
    high: float | None


#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "die", "und", "der", "de", "la", "et", "que")

#: Words in windows of this length that occur twice or more count as repeated.
WINDOW = 5

#: Fewer words, or a larger percentage of repeated words, fail a document outright.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Prose passes these; symbol noise, shouting and tables do not.
RULES = (
    Rule("mean_word_chars", 2, 20),
    Rule("symbols_per_word", None, 0.5),
    Rule("shouts_per_word", None, 0.5),
    Rule("missing_stop_words", None, 1),
    Rule("repeated_line_share", None, 0.5),
)


def compile_rules(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """One boolean column: every rule of the table holds."""
    passed = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        if rule.low is not None:
            passed = passed & (value >= rule.low)
        if rule.high is not None:
            passed = passed & (value <= rule.high)
    return passed


def _without(words: Column, unwanted: tuple[str, ...]) -> Column:
    for word in unwanted:
        words = F.array_remove(words, word)
    return words


def _windows(words: Column) -> Column:
    """A hash of each window of five words, combined from the hashes of word pairs."""
    rest = lambda values, start: F.slice(values, start, 2**30)
    both = lambda x, y: F.xxhash64(x, y)
    pairs = F.zip_with(words, rest(words, 2), both)
    hashes = bind(
        pairs,
        lambda two: F.zip_with(F.zip_with(two, rest(two, 3), both), rest(words, WINDOW), both),
    )
    return F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows found twice or more: once sorted, equal windows are
    neighbours."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    same = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"]))
    twice = bind(placed, lambda w: F.zip_with(w, F.slice(w, 2, 2**30), same))
    places = F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull())))
    start = F.struct(F.lit(-WINDOW).alias("place"), F.lit(0).alias("words"))
    return F.aggregate(
        F.sort_array(places),
        start,
        lambda acc, place: F.struct(
            place.alias("place"),
            (acc["words"] + F.least(F.lit(WINDOW), place - acc["place"])).alias("words"),
        ),
    )["words"]


def measure_quality(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_document: bool = False
) -> DataFrame:
    """Measures and verdict per document.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (counts),
    base_failed, kept, and the ratios the rules judge. Only the id and the text are read, so
    other columns may have any name. A NULL, empty or blank text has no words, fails the
    base rules and is not kept; a repeated row is judged like any other; an empty table gives
    an empty result. Two windows are equal when their 64-bit hashes are. `with_document` adds the
    judged row as the struct `document`, to filter rows by their own verdict without a join.
    """
    document = [F.struct("*").alias("document")] if with_document else []
    carried = ["document"] if with_document else []
    hashed = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        words_of(F.col(text_column)).alias("words"),
        *document,
    ).select(
        "id",
        *carried,
        F.length("text").alias("n_chars"),
        F.regexp_replace("text", "[^#*$%&|<>!]+", "").alias("marks"),
        F.filter(F.split("text", "\n", -1), lambda x: x.rlike(f"[^{BLANK_CLASS}]")).alias("lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.size("words") - F.size(_without(F.col("words"), STOP_WORDS))).alias("n_stop_words"),
        _windows(F.col("words")).alias("windows"),
    )
    counted = hashed.select(
        "id",
        *carried,
        "n_words",
        "word_chars",
        F.length(F.translate("marks", "!", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            _repeated_words(F.col("windows")),
        )
        .otherwise(0)
        .cast("long")
        .alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        (F.length("marks") - F.length(F.translate("marks", "!", ""))).alias("n_shouts"),
        "n_stop_words",
    )
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "mean_word_chars": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "shouts_per_word": per_word("n_shouts"),
        # Against one in fifty words, so that a short text may have none by chance.
        "missing_stop_words": F.col("n_words") / 50 - F.col("n_stop_words"),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return counted.select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & compile_rules(RULES, measures)).alias("kept"),
        *[value.alias(name) for name, value in measures.items()],
        *carried,
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, with the measures that decide it."""
    return measure_quality(read_table(spark, tables_dir, "documents"))
