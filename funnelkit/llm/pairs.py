"""Candidate pairs of rows that share a key, without all pairs of a large group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.components import connected_components
from funnelkit.llm.tables import stored

#: Groups up to this size are compared pair by pair; larger ones first with their smallest id.
SMALL_GROUP = 8
#: Rows of either kind that are compared in one task.
BLOCK = 500


def linked_within_groups(members: DataFrame, confirm: Callable[[DataFrame], DataFrame],
                         confirm_blocks: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the links between rows with a common key.

    ``members`` has the columns key and id. ``confirm`` takes distinct pairs a < b and
    returns those that are linked. In a large group each id is first tried with the
    smallest one only, so that a group of near copies costs one pair for each member.
    What this leaves apart from the smallest id's component is then tried with the whole
    group, block by block: ``confirm_blocks`` takes rows of key, block, searched (is the
    row tried with the others of its block?), id and component_id, and returns links a, b
    between components. So no link between components is lost, and pairs that aren't
    linked are never written. Returns id and component_id as ``connected_components`` does.
    """
    groups = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
              .where("n > 1"))
    shared = stored(members.join(stored(groups, "groups"), "key"), "group_members")
    few = shared.where(F.col("n") <= SMALL_GROUP)
    pairs = (few.select("key", F.col("id").alias("a"))
             .join(few.select("key", F.col("id").alias("b")), "key").where("a < b").select("a", "b")
             .union(shared.where((F.col("n") > SMALL_GROUP) & (F.col("id") > F.col("first")))
                    .select(F.col("first").alias("a"), F.col("id").alias("b"))).distinct())
    found = connected_components(confirm(pairs))

    placed = stored(_with_component(shared.where(F.col("n") > SMALL_GROUP), found), "placed_members")
    main = placed.where(F.col("id") == F.col("first")).select("key", F.col("component_id").alias("main")).distinct()
    apart = stored(placed.join(main, "key").where(F.col("component_id") != F.col("main")), "members_apart")
    if apart.isEmpty():
        return found
    left = stored(apart.groupBy("key").agg(F.count(F.lit(1)).alias("n_apart")), "groups_apart")
    blocks = (_dealt(apart.join(left, "key"), "n_apart", "n", True)
              .union(_dealt(placed.join(left, "key"), "n", "n_apart", False)))
    return connected_components(confirm_blocks(blocks).union(found))


def _dealt(rows: DataFrame, own: str, other: str, searched: bool) -> DataFrame:
    """Deal rows into blocks of their own kind, each of which meets every block of the other kind."""
    mine = F.pmod(F.xxhash64("id"), F.ceil(F.col(own) / BLOCK)).cast("int")
    theirs = F.explode(F.sequence(F.lit(0), F.ceil(F.col(other) / BLOCK).cast("int") - 1))
    dealt = rows.select("key", mine.alias("mine"), theirs.alias("theirs"), "id", "component_id")
    first, second = ("mine", "theirs") if searched else ("theirs", "mine")
    return dealt.select("key", F.struct(F.col(first).alias("x"), F.col(second).alias("y")).alias("block"),
                        F.lit(searched).alias("searched"), "id", "component_id")


def _with_component(rows: DataFrame, found: DataFrame) -> DataFrame:
    return (rows.join(found, "id", "left")
            .withColumn("component_id", F.coalesce("component_id", "id")))
