"""The manifest's climb against hash trees built step by step in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from nimbus.llm import manifest


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbs(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and per digest the siblings on its left and right on each level."""
    paths = [[] for _ in digests]
    nodes = [(digest, [k]) for k, digest in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            names = [digest for digest, _ in run]
            for slot, (_, members) in enumerate(run):
                for member in members:
                    paths[member].append((names[:slot], names[slot + 1 :]))
            above.append((joined(*names), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    leaf = lambda source, text: joined(*("-" if v is None else f"{len(v.encode())}:{v}" for v in (source, text)))
    if not rows:
        return []
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {
        s: sorted(((r[0], leaf(s, r[2]), leaf(s, r[3])) for r in rows if r[1] == s), key=lambda r: (-1 if r[0] is None else r[0], *r[1:]))
        for s in sources
    }
    trees = {s: climbs([r[1] for r in own[s]]) for s in sources}
    root, tops = climbs([trees[s][0] for s in sources])
    found = []
    for s, top in zip(sources, tops, strict=True):
        for (name, digest, folded), path in zip(own[s], trees[s][1], strict=True):
            siblings = [x for left, right in path + top for x in left + right]
            for left, right in path + top:
                folded = joined(*left, folded, *right)
            found.append((name, digest, trees[s][0], root, joined(*siblings), folded, folded == root))
    return found


@pytest.mark.parametrize(
    "sizes",
    [{}, {"a": 1}, {"a": 17}, {None: 1, "b": 300, "ä": 16, "": 2}, {f"source {k}": 1 + k % 3 for k in range(40)}],
    ids=["empty", "one leaf", "one source", "a large source", "many sources"],
)
def test_climb(spark, sizes):
    rows = [(k, s, f"Text {k} of {s}", f"Text {k} of {s}") for s, n in sizes.items() for k in range(n)]
    if len(sizes) == 4:
        rows += [(5, "b", "again", "again")] * 2 + [(None, "b", None, None), (7, "b", "then", "now")]
        rows += [(10_000, "b", "ü" * 100_000, "ü" * 99_999)]
    digest = lambda text: manifest.leaf_digest(F.col("source"), F.col(text))
    frame = spark.createDataFrame(rows, "id long, source string, text string, now string").select(
        "id", "source", digest("text").alias("leaf"), digest("now").alias("presented")
    )
    found = [tuple(r) for r in manifest.verify(manifest.build_manifest(frame)).collect()]
    known = lambda rows: sorted(rows, key=lambda r: (r[0] is not None, *map(str, r)))
    assert known(found) == known(expected(rows))
    assert sum(not r[-1] for r in found) == (2 if len(sizes) == 4 else 0)
