"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct five-word shingles. Documents whose MinHash values
agree in a whole band are candidates. Each document's MinHash values are also folded into
an odd sketch: a bitmap in which every value flips one bit, so that the XOR of two
sketches has about as many bits as the values that differ. Its population count
estimates the similarity of a pair and drops most chance candidates; what is left is
confirmed on the full sets of both texts.

Equal sets are combined before all this, so copies cost nothing beyond one grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.pairs import linked_within_groups
from funnelkit.llm.shingles import mixed, resemblance, shingle_set
from funnelkit.llm.tables import stored

#: Least similarity of a link, in percent.
SIMILARITY = 75
#: A pair at exactly this similarity shares no band with a probability of (1 - 0.75^5)^36 = 0.00006.
BANDS, ROWS = 36, 5
#: Bits of an odd sketch.
SKETCH_BITS = 1024
#: Candidates are dropped if the sketches put them this far below SIMILARITY, about five standard deviations.
MARGIN = 22

_rng = np.random.default_rng(75)
_SCALE = _rng.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_PLACE = _rng.integers(0, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(least, (x[at:at + 2048] * _SCALE + _SHIFT).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different for each band."""
    return mixed((mixed(least.astype(np.uint64) + _PLACE) * _PLACE).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64))


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """A bitmap whose bits tell whether an odd number of values fell on them."""
    bit = mixed(least.astype(np.uint64) * _PLACE + np.arange(len(least), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bit.astype(np.int64), minlength=SKETCH_BITS) % 2 == 1).view(np.int64)


def most_different_bits(percent: float) -> int:
    """Bits in which the sketches of sets of this similarity are expected to differ."""
    changed = 2 * BANDS * ROWS * (1 - percent / 100)
    return int(SKETCH_BITS * (1 - (1 - 2 / SKETCH_BITS) ** changed) / 2)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_set(text.as_py())
            if len(shingles):
                least = minhashes(shingles)
                rows.append((len(shingles), int(shingles.sum().view(np.int64)), int(mixed(shingles).sum().view(np.int64)),
                             band_keys(least).view(np.int64), odd_sketch(least)))
            else:
                rows.append((0, 0, 0, None, None))
        columns = list(zip(*rows)) or [[]] * 5
        lists = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, lists) for c in columns[3:])],
            ["doc_id", "n_shingles", "sum1", "sum2", "bands", "sketch"])


def _confirm_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = []
        for x, y in zip(batch["text_a"], batch["text_b"]):
            common, union = resemblance(shingle_set(x.as_py()), shingle_set(y.as_py()))
            same.append(100 * common >= SIMILARITY * union)
        found = batch.filter(pa.array(same, pa.bool_()))
        yield pa.RecordBatch.from_arrays([found["a"], found["b"]], ["a", "b"])


def _confirm_block(rows: pa.Table) -> pa.Table:
    """Links from the searched documents of a block to other components, one to each.

    All sets of the block are sorted together, so a search costs as much as it finds."""
    searched = np.array(rows["searched"].to_pylist())
    ids, components = rows["id"].to_numpy(), rows["component_id"].to_numpy()
    sets = [shingle_set(t.as_py()) for t in rows["text"]]
    others = np.flatnonzero(~searched)
    sizes = np.array([len(sets[i]) for i in others])
    values = np.concatenate([sets[i] for i in others]) if len(others) else np.zeros(0, np.uint64)
    order = np.argsort(values)
    values, owner = values[order], np.repeat(np.arange(len(others)), sizes)[order]
    links = []
    for i in np.flatnonzero(searched):
        start, end = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], "right")
        length = end - start
        at = np.repeat(start - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        common = np.bincount(owner[at], minlength=len(others))
        linked = (100 * common >= SIMILARITY * (len(sets[i]) + sizes - common)) & (components[others] != components[i])
        _, one = np.unique(components[others[linked]], return_index=True)
        links += [(ids[i], b) for b in ids[others[linked]][one]]
    a, b = zip(*links) if links else ([], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of near duplicates that each document belongs to.

    Documents are linked if 100 times the shingles they share are at least ``SIMILARITY``
    times those of both together. Returns doc_id, n_shingles, component_id (smallest
    doc_id reachable by links) and kept (is it the document itself?), one row per input
    row. Texts with fewer than five words are one shingle; null texts and those without
    words have none and are linked with nothing. A row without doc_id is linked with
    nothing, has a null component_id and is kept. Ids should be unique: of rows that
    repeat one, each follows its own text, and may follow the others' too. Other columns
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    described = stored(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>, sketch array<long>"), "minhash")
    known = described.where("doc_id is not null and n_shingles > 0")
    same_set = ["n_shingles", "sum1", "sum2"]
    classes = stored(known.groupBy(*same_set).agg(F.min("doc_id").alias("id")), "equal_sets")
    chosen = known.join(classes.select(*same_set, F.col("id").alias("doc_id")), [*same_set, "doc_id"], "left_semi")

    sketches = chosen.select(F.col("doc_id").alias("id"), "sketch")
    far = F.aggregate(F.zip_with("x.sketch", "y.sketch", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, n: s + n)

    def confirm(pairs: DataFrame) -> DataFrame:
        near = (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.id")).join(sketches.alias("y"), F.col("b") == F.col("y.id"))
                .where(far <= most_different_bits(SIMILARITY - MARGIN)).select("a", "b"))
        full = (stored(near, "candidates")
                .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
        return stored(full.select("a", "b", "text_a", "text_b").mapInArrow(_confirm_texts, "a long, b long"), "near_copies")

    def confirm_blocks(rows: DataFrame) -> DataFrame:
        full = rows.join(texts.withColumnRenamed("doc_id", "id"), "id")
        return full.groupBy("key", "block").applyInArrow(_confirm_block, "a long, b long")

    members = chosen.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"))
    found = linked_within_groups(members, confirm, confirm_blocks)
    return _members(described, classes, found)


def _members(described: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Bring the components of the classes of equal sets back to all documents."""
    class_component = stored(classes.join(found, "id", "left").select(
        "n_shingles", "sum1", "sum2", F.coalesce("component_id", "id").alias("component_id")), "set_components")
    rows = described.select("doc_id", "n_shingles", "sum1", "sum2").join(class_component, ["n_shingles", "sum1", "sum2"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of each component that has the smallest doc_id."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == F.col("dropped_id"), "left_anti")
