"""Mixing sources to target weights, spread evenly over output shards.

Each source is dealt at random into blocks. A source takes all its blocks as often as its
target allows whole passes, then a part of them in random order, the last one cut within.
These block quotas are exact; a splitting tree divides them among the output shards:
every node halves its shards and draws, from the multivariate hypergeometric
distribution, how many blocks of each source go left. So each shard gets a random but
fairly sized part of every source, and no block goes to two shards.

The plan (``MixPlan``) has one row per source and per drawn block. Their number is bounded by
``blocks`` and the number of sources, whatever the size of the corpus, so it is made on
the driver and joined to the documents by broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.tables import stored, word_count

#: No document is taken more often than this.
MAX_REPEATS = 3
#: Blocks that all sources are dealt into together, beside one at least for each.
BLOCKS = 4096


@dataclass(frozen=True)
class MixPlan:
    """What to take. ``sources``: source, source_size, target, blocks, cut_block, cut_key
    (documents of that block up to this key are taken once more). ``draws``: source,
    block, whole (is the block taken whole?), shard; a row for each time that it is taken."""

    sources: DataFrame
    draws: DataFrame


def cyclic_weights(sources: list[str | None], cycle: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights for sources in the order of their code points, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(cycle[i % len(cycle)]) for i, s in enumerate(ordered)}


def target_sizes(sizes: Mapping[str | None, int], weights: Mapping[str | None, float]) -> dict[str | None, float]:
    """Divide the total size by weight; what would exceed ``MAX_REPEATS`` times a source's
    size goes to the others by their weights, until none is above."""
    rest, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        weight = sum(weights[s] for s in sorted(open_sources, key=str))
        full = {s for s in open_sources if rest * weights[s] >= MAX_REPEATS * sizes[s] * weight}
        if not full:
            return targets | {s: rest * weights[s] / weight for s in open_sources}
        targets |= {s: float(MAX_REPEATS * sizes[s]) for s in full}
        rest -= sum(targets[s] for s in sorted(full, key=str))
        open_sources -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row), by the splitting tree."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = int(quotas.sum()) * left // shards
    drawn = rng.multivariate_hypergeometric(quotas, taken, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _key(docs: DataFrame, seed: int) -> Column:
    """A random but repeatable number for a document; equal rows share it."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def _block(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), blocks).cast("int")


def plan_mix(docs: DataFrame, shards: int, seed: int = 0, weights: Mapping[str | None, float] | None = None) -> MixPlan:
    """Decide which blocks are taken, how often, and for which shard.

    ``weights`` by source; by default ``cyclic_weights``. Sizes are words. Reads the texts once.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("source", _key(docs, seed).alias("key"), word_count(docs["text"]).alias("size")), "mix_sizes")
    totals = {r[0]: (r[1], r[2]) for r in sized.groupBy("source").agg(F.count(F.lit(1)), F.sum("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    rows = sum(n for n, _ in totals.values())
    counts = {s: max(1, totals[s][0] * BLOCKS // rows) for s in names}
    targets = target_sizes({s: totals[s][1] for s in names}, weights or cyclic_weights(names))

    by_source = spark.createDataFrame([(s, counts[s]) for s in names], "name string, blocks int")
    blocked = (sized.join(F.broadcast(by_source), sized["source"].eqNullSafe(by_source["name"])).drop("name")
               .withColumn("block", _block(F.col("key"), F.col("blocks"))))
    block_sizes: dict[str | None, np.ndarray] = {s: np.zeros(counts[s], dtype=np.int64) for s in names}
    for source, block, size in blocked.groupBy("source", "block").agg(F.sum("size")).collect():  # BLOCKS + sources at most
        block_sizes[source][block] = size

    rng = np.random.default_rng(seed)
    drawn, cuts = {}, []
    for s in names:
        drawn[s], cut, missing = _draw(block_sizes[s], targets[s], rng)
        if cut is not None:
            cuts.append((s, cut, float(missing)))
    keys = _cut_keys(blocked, cuts)
    quotas = split_quotas(np.array([len(drawn[s]) for s in names], dtype=np.int64), shards, rng) if names else []
    draws = []
    for i, s in enumerate(names):
        shard_of = np.repeat(np.arange(shards), [int(q[i]) for q in quotas])
        cut = next((c[1] for c in cuts if c[0] == s), None)
        last = len(drawn[s]) - 1
        draws += [(s, int(b), not (cut is not None and j == last), int(shard_of[k]))
                  for k, j in enumerate(rng.permutation(len(drawn[s]))) for b in [drawn[s][j]]]
    cut_of = {c[0]: c[1] for c in cuts}
    return MixPlan(
        spark.createDataFrame([(s, totals[s][1], targets[s], counts[s], cut_of.get(s), keys.get(s)) for s in names],
                              "source string, source_size long, target double, blocks int, cut_block int, cut_key long"),
        spark.createDataFrame(draws, "source string, block int, whole boolean, shard int"))


def _draw(sizes: np.ndarray, target: float, rng: np.random.Generator) -> tuple[list[int], int | None, float]:
    """Blocks taken, in order; the last is cut if a block is given, and gives so many words."""
    total = int(sizes.sum())
    if total == 0 or target <= 0:
        return [], None, 0.0
    passes = min(MAX_REPEATS, int(target // total))
    taken, missing = [b for _ in range(passes) for b in rng.permutation(len(sizes))], target - passes * total
    if passes == MAX_REPEATS or missing <= 0:
        return taken, None, 0.0
    for b in rng.permutation(len(sizes)):
        taken.append(b)
        if sizes[b] >= missing:
            return taken, int(b), missing
        missing -= sizes[b]
    return taken, None, 0.0


def _cut_keys(blocked: DataFrame, cuts: list[tuple[str | None, int, float]]) -> dict[str | None, int]:
    """The largest key taken of each cut block: one block a source is read in order of key."""
    if not cuts:
        return {}
    cut = blocked.sparkSession.createDataFrame(cuts, "name string, cut int, missing double")
    in_cut = blocked.join(F.broadcast(cut), blocked["source"].eqNullSafe(cut["name"]) & (blocked["block"] == cut["cut"]))
    same_key = in_cut.groupBy("source", "missing", "key").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    near = same_key.withColumn("middle", upto - F.col("size") / 2).where("middle <= missing")
    return {r[0]: r[1] for r in near.groupBy("source").agg(F.max("key")).collect()}


def _with_draws(docs: DataFrame, plan: MixPlan, seed: int) -> DataFrame:
    """Columns row (of ``docs``), key, source_size, target and shards: one entry for each time taken."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       docs["source"].alias("doc_source"), _key(docs, seed).alias("key"))
    sources = F.broadcast(plan.sources)
    blocks = F.broadcast(plan.draws.groupBy("source", "block").agg(F.collect_list(F.struct("whole", "shard")).alias("taken"))
                         .select(F.col("source").alias("block_source"), F.col("block").alias("drawn_block"), "taken"))
    placed = (rows.join(sources, F.col("doc_source").eqNullSafe(F.col("source")))
              .withColumn("block", _block(F.col("key"), F.col("blocks"))))
    return (placed.join(blocks, F.col("doc_source").eqNullSafe(F.col("block_source")) & (F.col("block") == F.col("drawn_block")), "left")
            .select("row", "key", "source_size", "target",
                    F.coalesce(F.filter("taken", lambda t: t["whole"] | F.coalesce(F.col("key") <= F.col("cut_key"), F.lit(False))),
                               F.array().cast("array<struct<whole:boolean,shard:int>>"))["shard"].alias("shards")))


def mixed_sizes(docs: DataFrame, shards: int, seed: int = 0, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """What the mix takes of each document, one row per input row.

    Returns doc_id, size (words), source_size, target (words of its source), taken (words
    with repeats) and shards (the output shard of each time it is taken). Null texts and
    texts without words have size 0. A null source is a source of its own. Rows that
    repeat doc_id and text are taken together.
    """
    found = _with_draws(docs.select("doc_id", "text", "source"), plan_mix(docs, shards, seed, weights), seed)
    size = word_count(F.col("row.text"))
    return found.select(F.col("row.doc_id").alias("doc_id"), size.alias("size"), "source_size", "target",
                        (size * F.size("shards")).alias("taken"), "shards")


def mix(docs: DataFrame, shards: int, seed: int = 0, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as it is taken.

    The rows are in order of output shard and random within it. A shard spreads over as many
    partitions as its size needs, so ``shards`` does not limit the number of tasks.
    """
    taken = (_with_draws(docs, plan_mix(docs, shards, seed, weights), seed)
             .select("row", F.posexplode("shards").alias("copy", "shard"), "key")
             .select("row", "shard", F.xxhash64("key", "copy").alias("place")))
    return taken.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select("row.*")
