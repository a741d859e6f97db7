"""Secret scan: key assignments, access keys, long hex runs, and tokens that look random.

Fixed patterns find the known shapes. Every other long token goes through a battery of
randomness tests on the alphabet of its likely encoding: evenness of character counts
(chi-squared), number of runs, and correlation of neighbours. Ordinary long words are far
from even, and the longer a token, the surer that verdict; so each token gets the chance that
an ordinary word of its length looks as random, and a false-discovery bound over the
document's tokens decides which ones are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.text import bind, in_blocks, read_table, spans_of

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "(?<![0-9a-f])[0-9a-f]{16,}+"
MIN_ASSIGNED = 12

#: Tokens long enough to judge.
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}"
HEX_DIGITS = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

#: Excess of an ordinary word's sum of squared character shares over an even spread, times the
#: alphabet's size: in chi-squared units per character.
ORDINARY_EXCESS = {16: 0.6, 32: 1.2, 64: 3.0}

#: Share of reported tokens that may be ordinary words.
FALSE_DISCOVERIES = 0.05

#: A random token fails the runs or correlation test with about this chance.
RANDOM_REJECTED = 0.001

SPAN = "array<struct<start:int,kind:int,end:int,name:string>>"


def _normal_cdf(z: Column) -> Column:
    """Standard normal distribution function by its logistic approximation."""
    return 1 / (1 + F.exp(-F.least(F.lit(500.0), F.greatest(F.lit(-500.0), 1.5976 * z + 0.07056 * z * z * z))))


def _tests(token: Column) -> Column:
    """(ordinary, random): the chance that an ordinary word looks as even as this token, and
    whether the order of its characters passes for random."""
    hexadecimal = token.rlike("^[0-9a-fA-F]+$")
    capitals = token.rlike("^[A-Z2-7]+=*$")
    alphabet = (
        F.when(hexadecimal, F.lit(HEX_DIGITS)).when(capitals, F.lit(BASE32)).otherwise(F.lit(BASE64))
    )
    plain = F.when(hexadecimal, F.lower(token)).otherwise(F.translate(token, "-_=", "+/"))

    def judge(x: Column) -> Column:
        codes, size = x["codes"], x["size"]
        n = F.size(codes).cast("double")
        squares = F.aggregate(
            F.array_distinct(codes),
            F.lit(0.0),
            lambda acc, c: acc + F.pow(n - F.size(F.array_remove(codes, c)), F.lit(2.0)),
        )
        chi = size * squares / n - n
        excess = F.element_at(
            F.create_map(*[F.lit(v) for k, e in ORDINARY_EXCESS.items() for v in (float(k), e)]), size
        )
        mean = size - 1 + n * excess
        ordinary = _normal_cdf((chi - mean) / F.sqrt(2 * (size - 1 + 2 * n * excess)))
        upper = F.transform(codes, lambda c: F.when(c * 2 >= size, 1.0).otherwise(0.0))
        ones = F.aggregate(upper, F.lit(0.0), lambda a, b: a + b)
        changes = F.aggregate(
            F.zip_with(upper, F.slice(upper, 2, 2**30), lambda a, b: F.abs(a - b)),
            F.lit(0.0),
            lambda a, b: a + F.coalesce(b, F.lit(0.0)),
        )
        expected = 2 * ones * (n - ones) / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        runs_z = (changes - expected) / spread
        centre = F.aggregate(codes, F.lit(0.0), lambda a, b: a + b) / n
        variance = F.aggregate(codes, F.lit(0.0), lambda a, b: a + (b - centre) * (b - centre))
        shared = F.aggregate(
            F.zip_with(codes, F.slice(codes, 2, 2**30), lambda a, b: (a - centre) * (b - centre)),
            F.lit(0.0),
            lambda a, b: a + F.coalesce(b, F.lit(0.0)),
        )
        serial_z = shared / F.greatest(variance, F.lit(1e-9)) * F.sqrt(n)
        rejected = lambda z: 2 * _normal_cdf(-F.abs(z)) < RANDOM_REJECTED
        return F.struct(
            ordinary.alias("ordinary"), (~rejected(runs_z) & ~rejected(serial_z)).alias("random")
        )

    codes = F.transform(
        F.split(plain, ""), lambda c: F.greatest(F.instr(alphabet, c) - 1, F.lit(0)).cast("double")
    )
    return bind(F.struct(codes.alias("codes"), F.length(alphabet).cast("double").alias("size")), judge)


def _random_tokens(text: Column) -> Column:
    """Spans of the tokens reported as random. The k-th likeliest of m tokens needs a chance
    of at most k/m of the allowed share; all up to the last that meets it are reported."""
    judged = F.sort_array(
        F.transform(
            spans_of(text, TOKEN),
            lambda s: bind(
                _tests(s["found"]),
                lambda t: F.struct(
                    F.when(t["random"], t["ordinary"]).otherwise(1.0).alias("chance"),
                    s["start"].alias("start"),
                    s["end"].alias("end"),
                ),
            ),
        )
    )

    def accept(ranked: Column) -> Column:
        passed = F.transform(
            ranked,
            lambda t, i: F.when(t["chance"] <= (i + 1) * FALSE_DISCOVERIES / F.size(ranked), i + 1).otherwise(0),
        )
        return F.slice(ranked, 1, F.coalesce(F.array_max(passed), F.lit(0)))

    return bind(judged, accept)


def _named(spans: Column, kind: int, name: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), F.lit(name).alias("name")
        ),
    ).cast(SPAN)


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ","
    )


def _bounded_blocks(spans: Column) -> Column:
    """Spans in blocks, each with its least start and greatest end."""
    return F.transform(
        in_blocks(spans),
        lambda block: F.struct(
            F.array_min(F.transform(block, lambda s: s["start"])).alias("start"),
            F.array_max(F.transform(block, lambda s: s["end"])).alias("end"),
            block.alias("spans"),
        ),
    )


def _clear_of(spans: Column, blocks: Column) -> Column:
    """The spans that overlap none of the blocks' spans."""
    overlap = lambda a, b: F.coalesce((a["start"] < b["end"]) & (b["start"] < a["end"]), F.lit(False))
    return F.filter(
        spans,
        lambda r: ~F.exists(blocks, lambda b: overlap(b, r) & F.exists(b["spans"], lambda s: overlap(s, r))),
    )


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secret spans per document.

    Returns the id; `base`, the spans of the fixed patterns (assign, access, hex); and `spans`,
    those and the random-looking tokens that overlap none of them. A span is (start, kind,
    end, name) in code points, end exclusive. A NULL or empty text has no spans; repeated rows
    are scanned alike; other columns are ignored.
    """
    text = F.col("text")
    lowered = F.lower(text)
    hinted = F.lit(False)
    for word in ASSIGN_WORDS:
        hinted = hinted | lowered.contains(word)
    value = lambda found: F.length(F.regexp_extract(found, ASSIGN, 1))
    nothing = F.array().cast(SPAN)
    assigned = F.filter(spans_of(text, ASSIGN), lambda s: value(s["found"]) >= MIN_ASSIGNED)
    based = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).select(
        "id",
        F.when(hinted, _named(assigned, 0, "assign")).otherwise(nothing).alias("assign"),
        F.when(text.contains("AKIA"), _named(spans_of(text, ACCESS), 1, "access"))
        .otherwise(nothing)
        .alias("access"),
        _named(spans_of(text, HEX), 2, "hex").alias("hex"),
        F.when(text.rlike(TOKEN), _named(_random_tokens(text), 3, "random")).otherwise(nothing).alias("random"),
    ).select("id", F.concat("assign", "access", "hex").alias("base"), "random")
    apart = bind(_bounded_blocks(F.col("base")), lambda blocks: _clear_of(F.col("random"), blocks))
    return based.select(F.col("id").alias(id_column), "base", F.concat("base", apart).alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry secrets, and where, so that they can be masked or dropped."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
