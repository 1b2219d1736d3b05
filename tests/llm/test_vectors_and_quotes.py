"""Near-duplicate vectors against all pairs, and conversations from hand-made replies."""

from __future__ import annotations

import numpy as np

from funnelkit.llm import quotations
from funnelkit.llm.embedding_dedup import near_duplicates
from funnelkit.llm.quotations import build_conversations


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((40, 16))
    x = np.repeat(centre, 12, axis=0) + rng.standard_normal((480, 16)) * rng.choice([0.05, 0.3], (480, 1))
    x[100:130] = x[100]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16), (None, x[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(480)
    for _ in range(480):
        component = np.array([component[row].min() for row in linked])
    for i in range(480):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, component[i], component[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_links_among_vectors_that_lie_close_together(spark):
    # Pairs with a cosine of about 0.93, all in one cluster with a mean cosine of 0.8.
    rng = np.random.default_rng(8)

    def unit(v):
        return v / np.linalg.norm(v, axis=-1, keepdims=True)

    apart = unit(rng.standard_normal((2000, 64)))
    x = unit(np.repeat(0.8**0.5 * unit(rng.standard_normal(64)) + 0.13**0.5 * apart, 2, axis=0) + 0.07**0.5 * unit(rng.standard_normal((4000, 64))))
    linked = (x @ x.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()}
    found = sum(got.values())
    assert linked.sum() > 1000 and found <= linked.sum()
    assert found >= 0.998 * linked.sum()


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_conversations(spark):
    # Messages made up for the test.
    rows = [
        (1, "Shall we meet?\nOn Monday."),
        (2, "Yes.\n> Shall we meet?\n> On Monday."),
        (3, "Where?\n> Yes.\n>> Shall we   meet?\n> > On Monday."),
        (4, "No.\n> shall we meet?\n> on monday."),
        (5, "> quoted from elsewhere\nWhat is this?"),
        (6, None), (7, ""), (None, "> Yes."),
    ]
    got = {r.message_id: r for r in build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in got.items() if i} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None), 6: (6, 0, None), 7: (7, 0, None)}
    assert got[3].text == "Where?" and got[5].text == "What is this?" and got[None].conversation_id is None
    assert build_conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_conversations_that_open_alike_stay_apart(spark, monkeypatch):
    # Messages made up for the test. Replies quote the turn before them, with what that one quotes.
    monkeypatch.setattr(quotations, "BLOCKS", 5)
    rows = []
    for c in range(40):
        first = 100 * c
        rows += [(first, "Hello"), (first + 1, "Hi\n> Hello"), (first + 2, "Hello\n> Hi\n> > Hello"), (first + 3, f"Bye {c}\n> Hello\n> > Hi"), (first + 9, "Late\n> Hello")]
    rows += [rows[0], rows[1]]
    df = spark.createDataFrame([(*r, 0, "x", "y") for r in rows], "message_id long, text string, depth int, hash string, block string")
    got = {(r.message_id, r.conversation_id, r.depth) for r in build_conversations(df).collect()}
    assert got == {(100 * c + i, 100 * c, depth) for c in range(40) for i, depth in ((0, 0), (1, 1), (2, 2), (3, 3), (9, 1))}
