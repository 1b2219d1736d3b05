"""Passages that repeat across documents, found by compact windows.

A text is the sequence of its five-word shingles. For each of a few hash functions, a
Cartesian tree over the shingles' hashes groups all long enough subsequences that share
their smallest hash into one compact window: an interval around the shingle that has it.
Two documents that share a passage have windows with the same smallest shingle, placed in
the same way. A window is therefore looked up by that shingle together with the one a
stretch before or after it; every passage of ``WORDS`` words holds one of these pairs.

Windows with a common key are compared with the first document that has it, so a passage
in a million documents costs a million comparisons. Both texts are then aligned from the
windows' places on, across changed, inserted and deleted words, and the passage is as far
as it stays similar.

The first document may hold only a part of what later ones share. Where a comparison gave
no passage, every run of ``WORDS`` words around the window is therefore looked up as a
whole, in all documents with the window's key. What is still open, such as an edited
passage behind a shorter version, is searched in the words around the key of every earlier
document that has it, and compared with the first one that shares a passage there and with
later ones that share more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shingles import WIDTH, mixed, shingle_hashes, word_hashes
from funnelkit.llm.tables import may_match, shuffles_removed, stored
from funnelkit.sources.workspace import new_run_dir, remove_run_dir

#: Least length of a passage, in words, and least share of its shingles that agree.
WORDS, SIMILARITY = 50, 0.75
#: Accepted chance to miss a passage of ``WORDS`` words with one word changed, inserted or
#: deleted, and the chance that one hash function gives both texts a common key, measured
#: on random texts with the edit at its worst place. A second edit would take the
#: shingles that so short a passage has in common below 0.75 of all that it has.
MISSED, FOUND = 0.001, 0.78
#: Hash functions; each is another chance to find a passage that was edited.
HASHES = math.ceil(math.log(MISSED) / math.log(1 - FOUND))
#: Shingles of short texts that are worked on at once.
TOGETHER = 200_000
#: Surroundings of a common key, of either kind, that are compared in one task.
BLOCK = 100
_SHINGLES = WORDS - WIDTH + 1
_STRETCH = _SHINGLES // 4
_SEEDS = np.random.default_rng(50).integers(1, 2**63, HASHES, dtype=np.uint64)


def _nearest_smaller(values: np.ndarray, step: int, or_equal: bool) -> np.ndarray:
    """For each value, the place of the next smaller (or equal) one in direction ``step``.

    Zeros, also the first and the last value, are edges that no search passes.
    """
    found = np.clip(np.arange(len(values)) + step, 0, len(values) - 1)
    open_ = np.flatnonzero(values)
    while len(open_):
        # All that lies before a value's nearest smaller one is larger, so a search skips it.
        near = values[found[open_]]
        open_ = open_[near > values[open_] if or_equal else near >= values[open_]]
        found[open_] = found[found[open_]]
    return found


def compact_windows(order: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left end, place of the smallest and right end of each large node of the Cartesian trees over ``order``.

    Zeros part the trees and stand at both ends. Windows have at least ``least`` elements, bounds
    included; of equal elements the first is the smallest.
    """
    def sliding(smallest: np.ufunc, values: np.ndarray) -> np.ndarray:
        width = 1
        while width < least:
            more = min(width, least - width)
            values, width = smallest(values[:-more], values[more:]), width + more
        return values

    if len(order) <= least:
        return (np.zeros(0, np.int64),) * 3
    # A large node is the smallest element of some window of that length. Its ancestors are too,
    # and they are what bounds it.
    lowest = np.pad(sliding(np.minimum, order), least - 1)
    nodes = np.flatnonzero((sliding(np.maximum, lowest) == order) | (order == 0))
    values = order[nodes]
    left = nodes[_nearest_smaller(values, -1, True)] + 1
    right = nodes[_nearest_smaller(values, 1, False)] - 1
    large = (values > 0) & (right - left + 1 >= least)
    return left[large], nodes[large], right[large]


def _apart(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Numbers of the rows to keep so that a key stands once in ``_SHINGLES`` places.

    Words that are repeated over and over give the same key at every place.
    """
    rows = np.lexsort((places, keys))
    keys, places = keys[rows], places[rows]
    new = np.ones(len(rows), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (places[1:] - places[:-1] >= _SHINGLES)
    since = places - places[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
    new[1:] |= since[1:] // _SHINGLES != since[:-1] // _SHINGLES
    kept = rows[new]
    return kept[np.argsort(places[new], kind="stable")]  # in the text's order, which takes less room


def _window_keys(ids: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
    """The keys of the windows of some texts, each given by its shingles."""
    edge = np.zeros(1, np.uint64)
    shingles = np.concatenate([edge, *[part for text in texts for part in (text, edge)]])
    edges = np.cumsum([0, *[len(text) + 1 for text in texts]])
    keys, places = [], []
    for seed in _SEEDS:
        order = np.maximum(mixed(shingles ^ seed), 1)
        order[edges] = 0
        left, place, right = compact_windows(order, _SHINGLES)
        for shift in (-_STRETCH, _STRETCH):
            at = place[(place + shift >= left) & (place + shift <= right)]
            keys.append(mixed(shingles[at] + mixed(shingles[at + shift] + np.uint64(shift > 0))))
            places.append(at)
    key, at = np.concatenate(keys), np.concatenate(places)
    text = np.searchsorted(edges, at) - 1
    kept = _apart(mixed(key + text.astype(np.uint64)), at)
    key, at, text = key[kept], at[kept], text[kept]
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(np.array(ids, np.int64)[text]), pa.array((at - edges[text] - 1).astype(np.int32))],
        ["key", "doc_id", "place"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            shingles = shingle_hashes(word_hashes(text.as_py()))
            if len(shingles) >= _SHINGLES:
                ids.append(doc_id)
                texts.append(shingles)
                size += len(shingles)
            if size >= TOGETHER:
                yield _window_keys(ids, texts)
                ids, texts, size = [], [], 0
    if texts:
        yield _window_keys(ids, texts)


def _run(a: np.ndarray, b: np.ndarray) -> int:
    """Number of elements at the start of both that agree."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        differ = a[at:min(at + step, end)] != b[at:min(at + step, end)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return end


def _runs(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs that agree (start in both, length), each the nearest after the one before."""
    found, i, j = [], 0, 0
    while n := _run(a[i:], b[j:]):
        found.append((i, j, n))
        i, j = i + n, j + n
        x, y = np.nonzero(a[i:i + WORDS, None] == b[j:j + WORDS])
        if len(x):
            nearest = (x + y).argmin()
            i, j = i + int(x[nearest]), j + int(y[nearest])
    return found


def _chain(a: np.ndarray, b: np.ndarray, place: int, other: int) -> np.ndarray:
    """Runs that agree on both sides of ``a[place]``, which equals ``b[other]``, as rows of
    start in a, start in b and length."""
    before = [(place + 1 - i - n, other + 1 - j - n, n) for i, j, n in _runs(a[place::-1], b[other::-1])][::-1]
    after = _runs(a[place:], b[other:])
    i, j, n = before[-1]
    return np.array([*before[:-1], (i, j, n + after[0][2] - 1), *[(place + i, other + j, n) for i, j, n in after[1:]]])


def _holds(runs: np.ndarray, place: int, other: int) -> int | None:
    """The number of the run in which ``a[place]`` stands against ``b[other]``."""
    at = int(np.searchsorted(runs[:, 0], place, "right")) - 1
    i, j, n = runs[at].tolist() if at >= 0 else (0, 0, 0)
    return at if place < i + n and other - j == place - i else None


def similar_stretch(runs: np.ndarray, middle: int) -> np.ndarray:
    """The runs of the longest similar stretch around run ``middle``.

    Together they have the share ``SIMILARITY`` of the stretch's mean length in both texts.
    """
    start, length = runs[:, 0] + runs[:, 1], runs[:, 2]
    agreed = np.cumsum(length)
    first = (agreed - length - SIMILARITY / 2 * start)[:middle + 1]
    last = (agreed - SIMILARITY / 2 * (start + 2 * length))[middle:]
    # A start with a lower value than all before it, from the left, serves all ends from its value on.
    lowest = np.minimum.accumulate(first)
    begin = np.searchsorted(-lowest, -last - 1e-9)  # the leftmost start that each end allows
    good = np.flatnonzero(begin <= middle)
    spans = (runs[:, 0] + length)[middle:][good] - runs[begin[good], 0]
    best = good[spans.argmax()]
    return runs[begin[best]:middle + best + 1]


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each run of ``WORDS`` words around the places; every fifth shingle tells it."""
    for batch in batches:
        for doc_id, places, text in zip(batch["doc_id"].to_pylist(), batch["places"].to_pylist(), batch["text"]):
            shingles = shingle_hashes(word_hashes(text.as_py()))
            near = np.zeros(max(0, len(shingles) - _SHINGLES + 1), bool)
            for place in places:
                near[max(0, place - _SHINGLES + 1):place + 1] = True
            at, keys = np.flatnonzero(near), np.uint64(0)
            for shift in range(0, _SHINGLES, WIDTH):
                keys = mixed(shingles[at + shift] + keys)
            if len(at):
                kept = _apart(keys, at)
                keys, at = keys[kept], at[kept]
            else:
                keys = np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(at), doc_id), pa.int64()), pa.array(at.astype(np.int32))],
                                             ["key", "doc_id", "place"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of all passages of ``WORDS`` words that hold a place, for each place with its key.

    Half of each hash is enough to choose what to compare. Places that no such passage holds are left out.
    """
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("alone", pa.bool_()), ("near", pa.binary())])
    for batch in batches:
        rows = []
        for doc_id, places, text in zip(batch["doc_id"].to_pylist(), batch["places"].to_pylist(), batch["text"]):
            shingles = shingle_hashes(word_hashes(text.as_py())).astype(np.uint32)
            if len(shingles) >= _SHINGLES:
                rows += [(p["key"], doc_id, p["place"], p["alone"], shingles[max(0, p["place"] - _SHINGLES + 1):p["place"] + _SHINGLES].tobytes())
                         for p in places if p["place"] < len(shingles)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 5, schema)], schema=schema)


def _reach(common: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    """How far a passage around place ``at`` can start and end at most, for each row.

    A row tells which shingles of a text another one has too. Of a passage's shingles they are
    at least the share that is left where the other text has nothing else in between.
    """
    share = SIMILARITY / (2 - SIMILARITY)
    more = np.pad(np.cumsum(common, axis=1), ((0, 0), (1, 0))) - share * np.arange(common.shape[1] + 1)
    starts = np.where(common[:, :at + 1], more[:, :at + 1], np.inf)
    ends = np.where(common[:, at:], more[:, at + 1:], -np.inf)
    first = (starts <= ends.max(axis=1, keepdims=True) + 1e-6).argmax(axis=1)
    last = (ends >= starts.min(axis=1, keepdims=True) - 1e-6)[:, ::-1].argmax(axis=1)
    return first, common.shape[1] - last


def _partners(rows: pa.Table) -> pa.Table:
    """For each searched row of a block, the earlier documents that share passages around the key.

    A later one of them counts only where its passage goes beyond those of the ones before.
    Only texts with enough common shingles in the right places for that are aligned.
    """
    rows = rows.sort_by("doc_id")
    ids, places = rows["doc_id"].to_numpy(), rows["place"].to_numpy()
    searched = rows["searched"].to_numpy()
    near = [np.frombuffer(n, np.uint32) for n in rows["near"].to_pylist()]
    at = np.minimum(places, _SHINGLES - 1).tolist()
    others = np.flatnonzero(~searched)
    kinds, numbers = np.unique(np.concatenate(near), return_inverse=True)
    numbers = np.split(numbers, np.cumsum([len(n) for n in near])[:-1])
    held = np.zeros((len(others), len(kinds)), bool)
    for row, o in enumerate(others):
        held[row, numbers[o]] = True

    found = []
    for i in np.flatnonzero(searched):
        earlier = held[:np.searchsorted(ids[others], ids[i])]
        common = earlier[:, numbers[i]]
        first, last = _reach(common, at[i])
        possible = np.flatnonzero(common[:, at[i]] & (last - first >= _SHINGLES))
        start = stop = at[i]
        for o, low, high in zip(others[possible].tolist(), first[possible].tolist(), last[possible].tolist()):
            if low >= start and high <= stop:
                continue
            passage = _shared_passage(near[i], near[o], at[i], at[o])
            if passage and (passage[0] < start or passage[1] > stop):
                found.append((ids[i], places[i], ids[o], places[o]))
                start, stop = min(start, passage[0]), max(stop, passage[1])
    columns = list(zip(*found)) or [[]] * 4
    return pa.table({name: pa.array(c, kind) for name, c, kind in zip(
        ["doc_id", "place", "first_id", "first_place"], columns, [pa.int64(), pa.int32()] * 2)})


def _shared_passage(a: np.ndarray, b: np.ndarray, place: int, other: int) -> tuple[int, int] | None:
    """Start and end in ``a`` of the passage that holds ``a[place]`` and ``b[other]``, if it has ``WORDS`` words."""
    if a[place] != b[other]:
        return None
    chain = _chain(a, b, place, other)
    runs = similar_stretch(chain, _holds(chain, place, other))
    start, stop = int(runs[0, 0]), int(runs[-1, 0] + runs[-1, 2])
    return (start, stop) if stop - start >= _SHINGLES else None


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages, and rows without first_id for the places that are in none."""
    last_text, b = b"", np.zeros(0, np.uint64)  # rows with the same first document mostly follow each other
    for batch in batches:
        rows = []
        for doc_id, first_id, places, text, first_text in zip(
                batch["doc_id"].to_pylist(), batch["first_id"].to_pylist(), batch["places"].to_pylist(), batch["text"], batch["first_text"]):
            a = shingle_hashes(word_hashes(text.as_py()))
            if first_text.as_py() != last_text:
                last_text = first_text.as_py()
                b = shingle_hashes(word_hashes(last_text))
            # Of texts with the same id, only those that the places belong to agree there.
            anchors = [(i, j) for i, j in sorted({(p["place"], p["first_place"]) for p in places}) if i < len(a) and j < len(b) and a[i] == b[j]]
            covered: dict[int, int] = {}  # for each shift between the texts, the end of the last run compared
            within, chain = np.zeros(len(a), bool), np.zeros((1, 3), np.int64)
            for place, first_place in anchors:
                if place >= covered.get(first_place - place, 0):
                    middle = _holds(chain, place, first_place)
                    if middle is None:
                        chain = _chain(a, b, place, first_place)
                        middle = _holds(chain, place, first_place)
                    runs = similar_stretch(chain, middle)
                    start, stop = int(runs[0, 0]), int(runs[-1, 0] + runs[-1, 2])
                    whole = stop - start >= _SHINGLES
                    for i, j, n in runs.tolist():
                        if whole or i <= place < i + n:
                            covered[j - i] = max(covered.get(j - i, 0), i + n)
                    if whole:
                        within[start:stop] = True
                        rows.append((doc_id, first_id, start, stop + WIDTH - 1, int(runs[0, 1])))
            rows += [(doc_id, None, place, None, None) for place in {place for place, _ in anchors} if not within[place]]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["doc_id", "first_id", "start_word", "end_word", "first_start"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``WORDS`` words that a document shares with an earlier one.

    Returns doc_id, first_id (an earlier document with the passage), start_word and end_word
    (end exclusive) in the document, and first_start, the passage's first word in the other
    one; one row per passage and place. The first and the last five words of a passage agree.
    Case of A-Z is ignored. Null, empty and shorter texts and rows without doc_id have no
    passages. Ids should be unique; a row that repeats an id is not compared with the others
    of that id. Repeats within one document are left alone. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    with shuffles_removed(docs.sparkSession):
        windows = _shared(texts.mapInArrow(_windows, "key long, doc_id long, place int"), "windows")
        aligned = stored(_compared(windows, texts), "aligned_windows")
        alone = aligned.where("first_id is null").select("doc_id", F.col("start_word").cast("int").alias("place")).distinct()
        near = _around(windows, alone, texts)
        runs = _shared(near.mapInArrow(_whole_runs, "key long, doc_id long, place int"), "whole_runs")
        repeated = stored(_compared(runs, texts), "aligned_runs").where("first_id is not null")
        within = (alone["doc_id"] == repeated["doc_id"]) & alone["place"].between(repeated["start_word"], repeated["end_word"] - WIDTH)
        still_alone = stored(alone.join(repeated, within, "left_anti"), "open_windows")
        others = _compared(_alike(windows, still_alone, texts), texts)
        return aligned.union(repeated).union(others).where("first_id is not null").distinct()


def _around(windows: DataFrame, alone: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents that have a key of the windows ``alone``, with the places of these keys."""
    near = stored(_with_keys_of(windows, alone).groupBy("doc_id").agg(F.collect_set("place").alias("places")), "open_places")
    return near.join(may_match(texts, near, "doc_id"), "doc_id").select("doc_id", "places", "text")


def _with_keys_of(windows: DataFrame, alone: DataFrame) -> DataFrame:
    """All windows that have a key of the windows ``alone``."""
    own = may_match(windows, alone, "doc_id", "place").join(alone, ["doc_id", "place"])
    keys = stored(own.select("key").distinct(), "open_keys")
    return may_match(windows, keys, "key").join(keys, "key")


def _alike(windows: DataFrame, alone: DataFrame, texts: DataFrame) -> DataFrame:
    """The windows ``alone`` with the earlier documents that share a passage around their key.

    Of documents with the same words around a key, the first one stands for all: the others
    share these words with it. Rows of a common key are dealt into blocks, each of which is
    searched in one task, so pairs of documents without a passage are never written.
    """
    places = (_with_keys_of(windows, alone).join(alone.withColumn("alone", F.lit(True)), ["doc_id", "place"], "left")
              .groupBy("doc_id").agg(F.collect_list(F.struct("key", "place", F.col("alone").isNotNull().alias("alone"))).alias("places")))
    near = stored(places, "alone_places")
    around = (near.join(may_match(texts, near, "doc_id"), "doc_id").select("doc_id", "places", "text")
              .mapInArrow(_surroundings, "key long, doc_id long, place int, alone boolean, near binary"))
    kinds = stored(around.groupBy("key", "near").agg(F.min(F.struct("doc_id", "place", "alone")).alias("first"))
                   .select("key", "near", "first.*"), "surroundings")
    sizes = (kinds.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                      F.ceil(F.count_if("alone") / BLOCK).cast("int").alias("searched_blocks"),
                                      F.count(F.lit(1)).alias("n"))
             .where("n > 1 and searched_blocks > 0"))
    sized = kinds.join(sizes, "key")

    def dealt(rows: DataFrame, own: str, other: str, searched: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("doc_id"), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return (rows.select("key", mine, every, F.lit(searched).alias("searched"), "doc_id", "place", "near")
                .select("key", "blocks", "searched_blocks", "searched", "doc_id", "place", "near"))

    blocks = dealt(sized.where("alone"), "searched_blocks", "blocks", True).union(dealt(sized, "blocks", "searched_blocks", False))
    return (blocks.groupBy("key", "blocks", "searched_blocks")
            .applyInArrow(_partners, "doc_id long, place int, first_id long, first_place int"))


def _shared(rows: DataFrame, name: str) -> DataFrame:
    """The rows whose key several documents have, with the first of these and its place.

    One shuffle by key serves both the search for the first document and the join with it.
    No key is in more than a few of a document's many rows, so none is hot.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, f"work/{name}")
    rows.write.parquet(path)
    dealt = spark.read.parquet(path).repartition("key")
    first = (dealt.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last_id"))
             .where("first.doc_id < last_id").select("key", F.col("first.doc_id").alias("first_id"), F.col("first.place").alias("first_place")))
    found = stored(dealt.join(first, "key"), f"shared_{name}")
    remove_run_dir(spark, path)  # most rows are in one document only, and no longer needed
    return found


def _compared(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """Align each document with the first one that has its keys, around their places."""
    places = (shared.where("doc_id > first_id")
              .groupBy("doc_id", "first_id", (F.col("first_place") - F.col("place")).alias("shift"))
              .agg(F.collect_set(F.struct("place", "first_place")).alias("places"))
              .groupBy("doc_id", "first_id").agg(F.flatten(F.collect_list("places")).alias("places")))
    found = stored(places, "passage_pairs")
    ids = found.select(F.explode(F.array("doc_id", "first_id")).alias("doc_id"))
    dealt = may_match(texts, ids, "doc_id").repartition("doc_id")  # one shuffle of the texts serves both joins
    pairs = (found.join(dealt, "doc_id")
             .join(dealt.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text")), "first_id"))
    return (pairs.select("doc_id", "first_id", "places", "text", "first_text")
            .mapInArrow(_align, "doc_id long, first_id long, start_word long, end_word long, first_start long"))
