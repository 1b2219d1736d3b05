"""Licenses found by joins against a plain search of every block."""

from __future__ import annotations

import random
import re

import pytest

from funnelkit.llm import license_scan
from funnelkit.llm.license_notices import NOTICES, PHRASES

SCHEMA = "doc_id long, text string, row string, words string, notices string"


def plain_search(text: str | None) -> tuple:
    """Words, phrase places, and the best share of each notice's words over all blocks."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
    step = max(len(license_scan.split_words(n)) for _, n in NOTICES)
    best = {}
    for start in range(0, max(len(words) - step, 1), step):
        block = set(words[start:start + 2 * step])
        for label, notice in NOTICES:
            wanted = set(license_scan.split_words(notice))
            share = len(wanted & block) / len(wanted)
            if share >= license_scan.CONTAINMENT:
                best[label] = max(best.get(label, 0), share)
    return len(words), places, sorted(best.items())


def test_licenses(spark):
    rng = random.Random(3)
    common = "the of to and in is a this for with license software public general use any copy version under".split()
    filler = lambda n: " ".join(rng.choice(common + ["wordé", "tea", "9"]) for _ in range(n))
    texts = [None, "", " .\n", "Released under the MIT\nLicense.", "CC BY-NC 4.0, cc by nc; CC-BY-NC", "under the mitlicense", "é" * 10, filler(30_000)]
    for label, notice in NOTICES:
        words = notice.split()
        for change in (0, 1, 2, 4, 8):  # a notice with some of its words replaced, anywhere in a text
            edited = [w if i not in set(rng.sample(range(len(words)), min(change, len(words)))) else "changed" for i, w in enumerate(words)]
            texts.append(f"{filler(rng.randrange(200))} {' '.join(edited).upper()} {filler(rng.randrange(200))} under the MIT license")
    rows = [(i // 2, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, texts[10], None, None, None), (5, texts[10], None, None, None)]
    got = license_scan.licenses(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    order = lambda found: sorted(found, key=str)
    assert order((r.doc_id, r.n_words, [tuple(p) for p in r.places], [(n.label, pytest.approx(n.share)) for n in r.notices]) for r in got) == order(
        (i, *plain_search(t)) for i, t, *_ in rows)
    assert {n.label for r in got for n in r.notices} == {label for label, _ in NOTICES}


def test_no_documents(spark):
    assert license_scan.licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_notices(spark):
    got = license_scan.licenses(spark.createDataFrame([(1, "under the mit license", "", "", "")], SCHEMA), notices=[]).first()
    assert got.notices == [] and got.places[0].start == 0
