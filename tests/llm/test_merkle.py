"""The hash tree against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelkit.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, tree string, n string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])


def climb(hashes: list[str], at: int, present: str) -> tuple[str, str, list[str]]:
    """The top over ``hashes``, the one with ``present`` at ``at`` instead, and the siblings on the way."""
    path = []
    while len(hashes) > 1:
        first = at - at % 8
        run = hashes[first:first + 8]
        path += run[:at - first] + run[at - first + 1:]
        present = sha(*run[:at - first], present, *run[at - first + 1:])
        hashes, at = [sha(*hashes[i:i + 8]) for i in range(0, len(hashes), 8)], at // 8
    return hashes[0], present, path


def expected(rows: list[tuple]) -> Counter:
    key = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    leaves = sorted(((r[2], r[0], leaf(r[0], r[3], r[2], r[4], r[1]), leaf(r[0], r[3], r[2], r[4], r[1] and r[1].replace("A", "a"))) for r in rows),
                    key=lambda x: (key(x[0]), key(x[1]), x[2]))
    langs = sorted({r[2] for r in rows}, key=key)
    trees = [[x for x in leaves if x[0] == lang] for lang in langs]
    subroots = [climb([x[2] for x in tree], 0, "")[0] for tree in trees]
    found = Counter()
    for place, tree in enumerate(trees):
        for at, (_, doc_id, plain, present) in enumerate(tree):
            subroot, folded, path = climb([x[2] for x in tree], at, present)
            root, folded, more = climb(subroots, place, folded)
            found[doc_id, plain, subroot, root, sha(*path, *more), folded, folded == root] += 1
    return found


@pytest.mark.parametrize("langs", [["en"], ["en", "de", None, "é", "fr"], [f"l{i}" for i in range(70)]])
def test_proofs(spark, langs):
    rows = [(i, ("A" if i % 3 else "b") * (i % 40), langs[0] if i % 2 else langs[i % len(langs)], "s", i, "x", "y", "z") for i in range(600)]
    rows += [rows[5], rows[5], (None, None, None, None, None, None, None, None), (700, "A" * 100_000, "only", None, 1, "", "", ""), (701, "", "", "", None, "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = merkle.verify(merkle.build(docs, F.replace("text", F.lit("A"), F.lit("a"))))
    assert Counter(map(tuple, got.collect())) == expected(rows)


@pytest.mark.parametrize("count", [0, 1, 8, 9])
def test_small_trees(spark, count):
    rows = [(i, "text", "en", "s", 4, "", "", "") for i in range(count)]
    got = merkle.verify(merkle.build(spark.createDataFrame(rows, SCHEMA))).collect()
    assert Counter(map(tuple, got)) == expected(rows) and all(r.verified for r in got)
