"""Operators on documents against plain Python, on small tables with odd rows."""

from __future__ import annotations

import asyncio
import hashlib
import logging
import os
import random
import re
import socket
import ssl
import string
import unittest.mock
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelkit.llm import exact_dedup, minhash_dedup, mixing, packing, passages, quality, secret_scan, sharding
from funnelkit.llm.tables import may_match
from funnelkit.llm.tokens import word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, key string, row string"


def words(seed: int, n: int) -> list[str]:
    """Invented words."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghinorst"), 6)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, empty, null, short and very long texts, and
    repeated, null and tied rows; the further columns clash with names used inside."""
    base, shared = words(1, 200), words(2, 60)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 200, 12)]
    texts = [" ".join(base)] * 15 + near + ["", None, " \t\n", "one two", "One TWO", "é" * 50, " ".join(words(3, 30_000))]
    texts += [" ".join(words(10 + i, 80) + shared + words(50 + i, 80)) for i in range(12)]
    found = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", None, "x", "y", "z") for i, t in enumerate(texts)]
    return found + [found[3], found[3], (None, "no id", *found[0][2:]), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_copy_groups(docs, rows):
    got = exact_dedup.copy_groups(docs).collect()
    ids = {}
    for r in rows:
        ids.setdefault(r[1] or "", []).append(r[0])
    expected = []
    for r in rows:
        same = ids[r[1] or ""]
        keep = max((i for i in same if i is not None), default=None)
        expected.append((r[0], keep, len(same), r[0] == keep, hashlib.sha256((r[1] or "").encode()).hexdigest()))
    assert Counter(map(tuple, got)) == Counter(expected)


def test_drop_copies_keeps_one_whole_row(docs, rows):
    got = exact_dedup.drop_copies(docs)
    assert got.columns == docs.columns
    assert Counter((r.text or "") for r in got.collect()) == Counter({r[1] or "" for r in rows})


def test_near_duplicates(docs, rows):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    for r in minhash_dedup.near_duplicates(docs).where("doc_id is not null").collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), component[r.doc_id], r.doc_id == component[r.doc_id])


def test_byte_shards(docs, rows):
    got = sharding.byte_shards(docs.where("length(text) < 5000 or text is null"), 4).toPandas()
    assert len(got) == len(rows) - 1
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))
    assert got.dropna(subset="doc_id").sort_values(["shard", "slot"]).doc_id.is_monotonic_increasing
    text = {r[0]: r[1] or "" for r in rows}
    assert all(r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) for r in got.dropna(subset="doc_id").itertuples())


def test_mix_meets_targets(spark):
    made = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 7).cast("int") + 1).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.lit("large")).when(F.col("id") % 30 == 0, F.lit("small")).alias("source"))
    got = mixing.mixed_sizes(made, 8).toPandas()
    by_source = got.groupby("target").agg(taken=("taken", "sum"), size=("size", "sum"), all=("source_size", "first")).reset_index()
    assert (by_source["size"] == by_source["all"]).all()
    assert (abs(by_source.taken - by_source.target) <= 7).all()
    assert (got.taken <= 3 * got["size"]).all() and got["size"].sum() == pytest.approx(by_source.target.sum())
    again = mixing.mixed_sizes(made.repartition(3), 8).toPandas()
    assert (got.set_index("doc_id").taken.sort_index() == again.set_index("doc_id").taken.sort_index()).all()
    times = {int(i): int(taken // size) for i, taken, size in zip(got.doc_id, got.taken, got["size"]) if taken}
    assert Counter(r.doc_id for r in mixing.mix(made, 8).select("doc_id").collect()) == times


def test_target_sizes_reshare_what_exceeds():
    assert mixing.target_sizes({"a": 10, "b": 100, None: 90}, {"a": 1.0, "b": 1.0, None: 2.0}) == pytest.approx({"a": 30, "b": 170 / 3, None: 340 / 3})


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack_documents(docs.where("doc_id is not null"), path, 2, packing.Limits(512, 6, 512)).toPandas()
    per = got.groupby("sequence_id")
    assert per.length.sum().max() <= 512 and per.size().max() <= 6
    for _, part in per:
        part = part.sort_values("offset")
        assert list(part.offset) == [0, *part.length.cumsum()[:-1]]
    from tokenizers import Tokenizer

    plain, copies = Tokenizer.from_file(path), Counter(r[0] for r in rows)
    for doc_id, part in got.groupby("doc_id"):
        if copies[doc_id] == 1:
            text = next(r[1] for r in rows if r[0] == doc_id) or ""
            ids = np.concatenate(list(part.sort_values("start").ids))
            assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
            assert set(part.doc_tokens) == {len(ids)}


@pytest.mark.parametrize("text", ["", "İstanbul a.", "x<|endoftext|>Y", "a\x1cb\x85c　e", "Don't '. ,, .a, a.. ́ ﬁ ß", "Σας ΣΑΣ."])
def test_words_encode_as_whole_texts(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert word_tokenizer(path).encode(text.encode()).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_repeated_passages(docs, rows):
    found = {(r.doc_id, r.first_id) for r in passages.repeated_passages(docs).collect()}
    first = next(r[0] for r in rows if r[1] and len(r[1].split()) == 220)
    assert {(i, first) for i in range(first + 1, first + 12)} <= found
    assert not any(a >= first and b < first for a, b in found)


def _shared(spark, texts):
    """Pairs of documents with a common passage, as (document, earlier one)."""
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {(r.doc_id, r.first_id) for r in found.collect()}


def test_passages_with_a_word_more_or_less(spark):
    texts = []
    for i in range(60):
        passage, at = words(1000 + i, 60), 6 + 4 * (i % 12)
        edited = passage[:at] + ["inserted"] + passage[at:] if i % 2 else passage[:at] + passage[at + 1:]
        texts += [" ".join(words(2000 + 4 * i + k, 70) + p + words(2002 + 4 * i + k, 70)) for k, p in enumerate((passage, edited))]
    assert _shared(spark, texts) == {(2 * i + 1, 2 * i) for i in range(60)}


def test_passages_behind_a_shorter_version(spark):
    texts = []
    for i in range(30):
        passage, n = words(3000 + i, 50), (40, 45, 49)[i % 3]
        parts = passage[:n] if i % 2 else passage[-n:], passage, passage
        texts += [" ".join(words(4000 + 6 * i + k, 60) + p + words(4003 + 6 * i + k, 60)) for k, p in enumerate(parts)]
    assert _shared(spark, texts) == {(3 * i + 2, 3 * i + 1) for i in range(30)}


def test_edited_passages_behind_a_shorter_version(spark):
    texts = []
    for i in range(30):
        passage, at = words(8000 + i, 50), 5 + i
        parts = passage[:45] if i % 2 else passage[-45:], passage, passage[:at] + ["changed"] + passage[at + 1:]
        texts += [" ".join(words(9000 + 6 * i + k, 60) + p + words(9003 + 6 * i + k, 60)) for k, p in enumerate(parts)]
    assert _shared(spark, texts) == {(3 * i + 2, 3 * i + 1) for i in range(30)}


def test_many_edited_passages_behind_a_shorter_version_need_few_pairs(spark):
    passage = words(8500, 50)
    parts = [passage[:45]] + [passage[:5 + i] + [f"changed{i}"] + passage[6 + i:] for i in range(40)]
    found = _shared(spark, [" ".join(words(9500 + 2 * k, 60) + p + words(9501 + 2 * k, 60)) for k, p in enumerate(parts)])
    assert {a for a, _ in found} == set(range(2, 41))
    assert len(found) < 780 / 4  # not each pair


def _around_a_key(texts):
    """A block of surroundings, all of them searched, with the key at place 45."""
    rows = [{"doc_id": i, "place": 45, "searched": searched, "near": np.array(text, np.uint32).tobytes()}
            for searched in (True, False) for i, text in enumerate(texts)]
    return pa.Table.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("place", pa.int32()), ("searched", pa.bool_()), ("near", pa.binary())]))


def test_common_words_too_few_for_a_passage_are_not_aligned():
    rng = np.random.default_rng(1)
    common = rng.integers(1, 2**31, 41)
    texts = [[*rng.integers(1, 2**31, 25), *common, *rng.integers(1, 2**31, 25)] for _ in range(60)]
    with unittest.mock.patch.object(passages, "_shared_passage") as aligned:
        assert passages._partners(_around_a_key(texts)).num_rows == 0
    assert not aligned.called


def test_every_edited_passage_around_a_key_has_a_partner():
    rng = np.random.default_rng(2)
    text, texts = rng.integers(1, 2**31, 91), []
    for _ in range(60):
        other = text.copy()
        for start in rng.choice([*range(40), *range(46, 86)], rng.integers(1, 5)):
            other[start:start + 5] = rng.integers(1, 2**31, 5)  # a changed word changes five shingles
        other[45] = text[45]
        texts.append(other)
    near = [np.array(t, np.uint32) for t in texts]
    expected = {i for i in range(60) if any(passages._shared_passage(near[i], near[j], 45, 45) for j in range(i))}
    assert 30 < len(expected)
    assert set(passages._partners(_around_a_key(texts))["doc_id"].to_pylist()) == expected


def test_passages_with_a_changed_word(spark):
    texts = []
    for i in range(80):
        passage, at = words(5000 + i, 50), 5 + i % 40
        edited = passage[:at] + ["changed"] + passage[at + 1:]
        texts += [" ".join(words(6000 + 4 * i + k, 60) + p + words(6002 + 4 * i + k, 60)) for k, p in enumerate((passage, edited))]
    assert _shared(spark, texts) == {(2 * i + 1, 2 * i) for i in range(80)}


def test_repeated_ids_and_words_that_repeat_over_and_over(spark):
    passage, often = words(7000, 60), ["tick"] * 300
    texts = [(1, passage + words(7001, 400)), (1, words(7002, 50)), (2, words(7003, 500) + passage), (2, ["short"]),
             (3, words(7004, 30) + often), (4, words(7005, 90) + often[:80] + words(7006, 90)), (5, passage[:30] + often[:30] + passage[30:])]
    rows = [(i, " ".join(t), i, "x", "y") for i, t in texts] * 2  # further columns clash with names used inside
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id int, text string, key int, place string, first_id string")).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(2, 1), (4, 3)}
    assert all(r.end_word - r.start_word >= 50 for r in found)
    assert {w for r in found if r.doc_id == 4 for w in range(r.start_word, r.end_word)} == set(range(90, 170))


def test_windows_match_the_tree_cut_at_each_smallest_element():
    def nodes(order, left, right, least):
        if right - left + 1 < least:
            return []
        place = min(range(left, right + 1), key=lambda i: (order[i], i))
        return [(left, place, right), *nodes(order, left, place - 1, least), *nodes(order, place + 1, right, least)]

    rng = np.random.default_rng(8)
    for size, values in ((400, 10**9), (400, 20), (45, 9), (46, 1), (0, 1)):
        parts = [rng.integers(1, values + 1, size), rng.integers(1, values + 1, 100)]
        order = np.concatenate([[0], parts[0], [0], parts[1], [0]]).astype(np.uint64)
        for least in (1, 7, 46):
            expected = nodes(order, 1, size, least) + nodes(order, size + 2, size + 101, least)
            assert sorted(zip(*map(np.ndarray.tolist, passages.compact_windows(order, least)))) == sorted(expected)


def _rows_shuffled(df):
    """The most rows that one shuffle wrote while ``df`` was computed."""
    df.collect()
    most, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            most = max(most, node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return most


def test_only_texts_that_share_words_are_shuffled(spark):
    texts = spark.createDataFrame([(i, " ".join(words(i % 299, 60)).encode()) for i in range(300)], "doc_id long, text binary")
    shared = spark.createDataFrame([(0, 0, 0, 0), (299, 0, 0, 0)], "doc_id long, place int, first_id long, first_place int")
    compared = passages._compared(shared, texts)
    assert 2 <= _rows_shuffled(compared) < 10
    assert [(r.doc_id, r.first_id, r.start_word, r.end_word) for r in compared.collect()] == [(299, 0, 0, 60)]


def test_rows_that_may_match(spark):
    rows = spark.range(20_000).selectExpr("id", "cast(id % 7 as int) as word")
    keys = rows.where("id % 100 = 0")
    found = {r.id for r in may_match(rows, keys, "id", "word").collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 250
    assert may_match(rows, keys.limit(0), "id").count() == 0


def test_quality_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels, chosen=F.col("doc_id") % 4 != 2)
    held = quality.score_documents(docs, model).selectExpr("score", "row.doc_id").join(labels, "doc_id").where("doc_id % 4 = 2").toPandas()
    assert ((held.score >= quality.ACCEPT) == (held.quality == 1)).mean() > 0.97


def test_secrets_in_long_texts(spark):
    # Credentials made up for the test, in texts of several pieces, against plain regular expressions.
    rng = random.Random(3)
    parts = ["word", "password = hunter2hunter2", "token:   'abcdef123'", "secret   =abc.def/1", "AKIA" + "Z9" * 10, "0123456789abcdef" * 2, "é𝄞", "api_key", "="]
    texts = [rng.choice(["", " "]).join(rng.choice(parts) + rng.choice([" ", " ", "\n", ", ", ""]) for _ in range(n)) for n in (5, 700, 3000) for _ in range(4)]
    got = secret_scan.secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for doc_id, found in got:
        for kind, (pattern, group, least) in secret_scan.PATTERNS.items():

            expected = [m.span() for m in re.finditer(pattern, texts[doc_id]) if len(m[group]) >= least]
            assert [(s.start, s.end) for s in found if s.kind == kind] == expected


def test_secrets(spark):
    # Credentials made up for the test.
    texts = ["password: hunter22 x", "Token = 'abc' é api_key=\"k3y-k3y\"", "AKIA" + "A1" * 8, "é " + "0a" * 12 + " 0a0a",
             "secret: token: abcdefgh", None, "", "𝄞 passwd=abcdef"]
    got = secret_scan.secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    spans = {r[0]: r[1] for r in got.select("doc_id", secret_scan.spans_text(F.col("secrets"))).collect()}
    assert spans == {0: "assign:0:18", 1: "assign:16:32", 2: "access:0:20", 3: "hex:2:26", 4: "", 5: "", 6: "", 7: "assign:2:15"}


def test_random_strings_without_keyword(spark):
    # Random strings made up for the test; the identifiers are names from the standard library.
    rng = np.random.default_rng(77)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    kinds = {"base64": (lower + upper + digits + "+/", 40), "letters and digits": (lower + upper + digits, 32),
             "upper": (upper + digits, 24), "lower": (lower + digits, 24)}
    drawn = [(kind, "".join(rng.choice(list(letters), n))) for kind, (letters, n) in kinds.items() for _ in range(300)]
    names = {name for module in (asyncio, logging, os, socket, ssl, unittest.mock) for name in dir(module) if len(name) >= 20}
    rows = drawn + [("name", name) for name in names]
    found = secret_scan.secrets(spark.createDataFrame([(i, f"see {value} there") for i, (_, value) in enumerate(rows)], "doc_id int, text string"))
    hits = Counter(rows[r.doc_id][0] for r in found.where("size(secrets) > 0").collect())
    assert len(names) > 100 and hits["name"] <= 0.02 * len(names)
    assert all(hits[kind] >= 0.95 * 300 for kind in kinds)


def test_empty_tables(spark, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_dedup.copy_groups(no_docs), exact_dedup.drop_copies(no_docs), minhash_dedup.near_duplicates(no_docs),
                   sharding.byte_shards(no_docs, 3), mixing.mixed_sizes(no_docs, 3), mixing.mix(no_docs, 3), secret_scan.secrets(no_docs),
                   passages.repeated_passages(no_docs), packing.pack_documents(no_docs, path, 2), quality.keep_good(no_docs, labels)):
        assert result.count() == 0
