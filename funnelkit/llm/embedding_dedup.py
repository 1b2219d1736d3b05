"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key of random hash bits (the sides of random hyperplanes)
and sorts by it, so that similar vectors tend to stand close together. Within a sliding
window of neighbours all cosines are computed exactly; the links that connect a window are
kept, and their union over all passes gives the components. Where vectors lie close together,
more bits are needed to part them, and links are easier to miss. So a few trial sorts measure
for each vector the chance that a pass brings it together with a similar one, and it takes
part in as many passes as keep the chance of a missed link the same everywhere.

Every link lies within a component, so links are then counted there, block against
block. Equal vectors are combined before all this.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.components import connected_components
from funnelkit.llm.tables import stored

#: Least cosine of a link.
SIMILARITY = 0.9
#: Neighbours on either side that a vector is compared with in a pass.
WINDOW = 256
#: Accepted chance that no pass brings a pair at exactly SIMILARITY into one window.
MISSED = 0.001
#: Sorts that measure how densely the vectors lie.
TRIALS = 8
#: Vectors of a component that are counted against others at a time.
BLOCK = 2000


def passes_needed(chance: Column) -> Column:
    """Passes for a vector that a pass brings together with a vector at SIMILARITY with this chance."""
    missed = 1 - chance
    return F.when(missed > 0, F.greatest(F.lit(2), F.ceil(math.log(MISSED) / F.log(missed)))).otherwise(F.lit(2)).cast("int")


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.frombuffer(b"".join(v.as_py() for v in column), "<f8").reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _tree(linked: np.ndarray, labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (rows x columns) that join labels not yet joined; updates the labels."""
    for i, j in zip(*np.nonzero(linked)):
        if labels[i] != labels[j]:
            labels[labels == labels[i]] = labels[j]
            yield i, j


def _slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sorted rows of a partition within windows; rows of two passes never meet."""
    held: list[tuple] = []
    for batch in batches:
        for at in range(0, len(batch), 2 * WINDOW):
            part = batch.slice(at, 2 * WINDOW)
            held.append((part["turn"].to_numpy(), part["id"].to_numpy(), _unit(part["vector"])))
            turn, ids, x = (np.concatenate([h[k] for h in held]) for k in range(3))
            place = np.arange(len(ids))
            near = (place[:, None] > place) & (place[:, None] - place <= WINDOW) & (turn[:, None] == turn)
            links = list(_tree((x @ x.T >= SIMILARITY) & near, place.copy()))
            held = [(turn[-WINDOW:], ids[-WINDOW:], x[-WINDOW:])]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[list(a)]), pa.array(ids[list(b)])], ["a", "b"])


def _count_block(rows: pa.Table) -> pa.Table:
    """For the counted vectors of a block, how many vectors the others that they link to stand for."""
    counted = np.array(rows["counted"].to_pylist())
    x, ids, copies = _unit(rows["vector"].combine_chunks()), rows["id"].to_numpy(), rows["copies"].to_numpy()
    others = np.flatnonzero(~counted)
    mine = np.flatnonzero(counted)
    linked = (x[mine] @ x[others].T >= SIMILARITY) & (ids[mine][:, None] != ids[others])
    return pa.table({"id": pa.array(ids[mine]), "n": pa.array(linked @ copies[others])})


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, embedding), one row per input row.

    Returns vec_id, n_links (other vectors with a cosine of at least ``SIMILARITY``),
    component_id (smallest vec_id reachable by links) and kept (is it the vector itself?).
    Vectors that are null, empty or zero or hold null or non-finite components are linked
    with nothing, and so are rows without vec_id, which are kept. Vectors of different
    lengths are never linked. Ids should be unique; rows that repeat id and vector count
    as copies. Other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    good = (F.size(values) > 0) & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.when(F.coalesce(good, F.lit(False)) & F.col("vec_id").isNotNull(), values).alias("values"))
    pack = F.udf(lambda v: np.array(v, "<f8").tobytes(), "binary", useArrow=True)
    distinct = stored(rows.where("values is not null").groupBy("values")
                      .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                      .select("values", F.size("values").alias("width"), "id", "copies", pack("values").alias("vector")), "vectors")
    sizes = distinct.groupBy("width").count().collect()  # a row for each length of vector
    links = None
    for width, n in sizes:
        one = distinct.where(F.col("width") == width).select("id", "vector")
        found = _sorted_by_bits(_with_passes(one, n), 0).mapInArrow(_slide, "a long, b long")
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = connected_components(stored(links, "vector_links"))
    placed = stored(distinct.join(found, "id", "left").select("id", "copies", "vector", "values", F.coalesce("component_id", "id").alias("component_id")), "vector_components")
    counts = _link_counts(placed)
    known = stored(placed.join(counts, "id", "left").select(
        F.col("values").alias("same"), "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_classes")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, F.col("values") == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _sides(x: np.ndarray, turn: int) -> np.ndarray:
    """Signed distances of vectors from the 63 random hyperplanes of a turn."""
    planes = np.random.default_rng([x.shape[1], turn + TRIALS]).standard_normal((x.shape[1], 63))
    return x @ (planes / np.linalg.norm(planes, axis=0))


def _keys(x: np.ndarray, turn: int) -> np.ndarray:
    """On which sides of the hyperplanes each vector lies, as one number."""
    return (_sides(x, turn) > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))


def _log_chances(x: np.ndarray, turn: int) -> np.ndarray:
    """Log of the chance that a vector at SIMILARITY to x lies on the same side of the first 0 to 63 planes.

    Its distance from a plane is about normal; a logistic curve stands for the normal one.
    """
    spread = math.sqrt((1 - SIMILARITY**2) / max(1, x.shape[1] - 1))
    same = -np.log1p(np.exp(-1.702 * SIMILARITY / spread * np.abs(_sides(x, turn))))
    return np.concatenate([np.zeros((len(x), 1)), np.cumsum(same, axis=1)], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log of the chance to meet a similar vector, for each side of a row in a trial sort.

    They surely meet if they agree in the bits that part the row from the one a window away.
    Rows that are linked to that one don't count: a link to any of many such vectors joins all.
    """
    near, far = slice(None, -WINDOW), slice(WINDOW, None)
    held: list[tuple] = []
    for batch in batches:
        held.append((batch["turn"].to_numpy(), batch["key"].to_numpy(), batch["id"].to_numpy(), _unit(batch["vector"])))
        turn, key, ids, x = (np.concatenate([h[k] for h in held]) for k in range(4))
        bits = np.minimum(63, 64 - np.frexp((key[near] ^ key[far]).astype(float))[1])
        counts = (turn[near] == turn[far]) & (np.einsum("ij,ij->i", x[near], x[far]) < SIMILARITY)
        for side in (near, far):
            for one in np.unique(turn[side][counts]):
                rows = np.flatnonzero(counts & (turn[side] == one))
                chances = _log_chances(x[side][rows], int(one))[np.arange(len(rows)), bits[rows]]
                yield pa.RecordBatch.from_arrays([pa.array(ids[side][rows]), pa.array(chances)], ["id", "chance"])
        held = [(turn[-WINDOW:], key[-WINDOW:], ids[-WINDOW:], x[-WINDOW:])]


def _sorted_by_bits(vectors: DataFrame, first: int) -> DataFrame:
    """turn, key, id and vector, sorted by the bits of each turn from ``first`` in which a vector takes part."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end = batch["passes"].to_numpy() + first
            for turn in range(first, end.max(initial=first)):
                part = batch.filter(pa.array(end > turn))
                key = _keys(_unit(part["vector"]), turn)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), turn, np.int32)), pa.array(key), part["id"], part["vector"]], ["turn", "key", "id", "vector"])

    keyed = vectors.select("id", "vector", "passes").mapInArrow(keys, "turn int, key long, id long, vector binary")
    return keyed.repartitionByRange("turn", "key").sortWithinPartitions("turn", "key", "id")


def _with_passes(vectors: DataFrame, count: int) -> DataFrame:
    """Adds to each of ``count`` vectors the number of passes in which it takes part."""
    # The chance among evenly spread vectors, which half the planes part each time.
    even = (1 - math.acos(SIMILARITY) / math.pi) ** (max(0.0, math.log2(count / WINDOW)) + 1)
    error = F.coalesce(F.stddev("chance") / F.sqrt(F.count("chance")), F.lit(0.0))  # few trials: rather too low
    measured = (_sorted_by_bits(vectors.withColumn("passes", F.lit(TRIALS)), -TRIALS)
                .mapInArrow(_measure, "id long, chance double").groupBy("id").agg(F.exp(F.avg("chance") - error).alias("chance")))
    chance = F.least(F.lit(even), "chance")  # ignores null
    return stored(vectors.join(measured, "id", "left").select("id", "vector", passes_needed(chance).alias("passes")), "vector_passes")


def _link_counts(placed: DataFrame) -> DataFrame:
    """id and the number of vectors linked to it, for components of more than one."""
    sizes = placed.groupBy("component_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = placed.join(sizes, "component_id").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["component_id", "id", "copies", "vector"]
    both = (rows.select(*columns, mine.alias("x"), every.alias("y"), F.lit(True).alias("counted"))
            .union(rows.select(*columns, every.alias("x"), mine.alias("y"), F.lit(False).alias("counted"))))
    counted = both.groupBy("component_id", "x", "y").applyInArrow(_count_block, "id long, n long")
    return counted.groupBy("id").agg(F.sum("n").alias("n"))
