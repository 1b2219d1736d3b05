"""A hash tree over a corpus, and proofs that each document belongs to it.

Documents are the leaves. Each language has a tree of its own, whose top is its subroot,
and the subroots are the leaves of one last tree with the root. Every ``FANOUT`` nodes in
a row have one parent. The levels are stored as rows that name their parent, and a
recursive query climbs them from the leaves up, collecting siblings and folding the hash of
each document's present text into the root that it leads to.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.tables import stored

#: Nodes below one parent.
FANOUT = 8

# Leaves with the same parent share all siblings above it, so they climb as one row.
_CLIMB = """
WITH RECURSIVE climb(run, folded, path, parent, place) AS (
    SELECT node, folded, '', parent, place FROM {runs}
    UNION ALL
    SELECT run,
           transform(folded, h -> sha2(concat(before, h, after), 256)),
           concat(path, before, after),
           up, up_place
    FROM (
        SELECT c.run, c.folded, c.path, n.parent AS up, n.place AS up_place,
               array_join(slice(n.children, 1, c.place), '') AS before,
               array_join(slice(n.children, c.place + 2, {fanout}), '') AS after
        FROM climb c JOIN {nodes} n ON n.node = c.parent
    )
)
SELECT run, folded, path FROM (SELECT * FROM climb LIMIT ALL) WHERE parent IS NULL
"""


@dataclass(frozen=True)
class Manifest:
    """A stored tree: the lowest parents with their documents, the nodes above them, and the root."""

    runs: DataFrame
    nodes: DataFrame
    root: str | None


def leaf_hash(docs: DataFrame, text: Column) -> Column:
    """SHA-256 of a document's fields with their lengths, so that fields can't run into each other."""
    fields = [docs["doc_id"], docs["source"], docs["lang"], docs["n_chars"], text]
    parts = []
    for value in fields:
        value = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, part: str, *order: str) -> DataFrame:
    """Stored rows with ``tree`` (one number per part, in order), ``at`` (place in the part) and ``n`` (its rows).

    Rows are sorted over range partitions. A part that spans many of them is numbered from
    their row counts, so it never meets in one task.
    """
    ranged = stored(rows.repartitionByRange(part, *order).sortWithinPartitions(part, *order)
                    .withColumn("row", F.monotonically_increasing_id()), "merkle_rows")
    block = F.shiftright("row", 33).alias("block")
    counts = ranged.groupBy(F.col(part).alias("same"), block).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("same")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("same", "block", "first", before.alias("before"), F.min("first").over(whole).alias("tree"),
                            F.sum("rows").over(whole).alias("n"))
    found = (F.col(part).eqNullSafe(F.col("same"))) & (F.shiftright("row", 33) == F.col("block"))
    return (ranged.join(offsets, found).withColumn("at", F.col("row") - F.col("first") + F.col("before"))
            .drop("same", "block", "first", "before", "row"))


def _levels(lowest: DataFrame) -> list[DataFrame]:
    """The stored levels above ``lowest`` (tree, at, n, hash), up to the one where each tree has a single node."""
    level, levels = lowest, []
    widest = lowest.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        children = F.array_sort(F.collect_list(F.struct("at", "hash")))["hash"]
        level = (level.where("n > 1").groupBy("tree", "n", _above("at").alias("up")).agg(children.alias("children"))
                 .select("tree", F.col("up").alias("at"), _above("n", up=True).alias("n"),
                         F.sha2(F.array_join("children", ""), 256).alias("hash"), "children"))
        level = stored(level, "merkle_level")
        levels.append(level)
        widest = -(-widest // FANOUT)
    return levels


def _above(number: str, up: bool = False) -> Column:
    """``number`` over FANOUT, rounded down or up."""
    return F.expr(f"({number} + {FANOUT - 1 if up else 0}) div {FANOUT}")


def _name(kind: str, level: int, at: Column) -> Column:
    return F.concat_ws("/", F.lit(kind), "tree", F.lit(level), at)


def _linked(level: DataFrame, kind: str, number: int) -> DataFrame:
    """Adds each node's name, its parent's name and its place below it; no parent for a tree's top."""
    below = F.col("n") > 1
    return (level.withColumn("node", _name(kind, number, F.col("at")))
            .withColumn("parent", F.when(below, _name(kind, number + 1, _above("at"))))
            .withColumn("place", F.when(below, F.col("at") % FANOUT).cast("int")))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)


def build(docs: DataFrame, present_text: Column | None = None) -> Manifest:
    """The tree over ``docs`` (doc_id, source, lang, n_chars, text), null values included.

    Leaves are ordered by lang (null first, by UTF-8 bytes) and doc_id (null first); repeated
    rows are leaves of their own, next to each other. Without rows there is no root.
    ``present_text``, if given, is the text that ``verify`` holds against the tree, for
    instance one read from a copy. Further columns are ignored.
    """
    leaf = leaf_hash(docs, docs["text"])
    present = leaf if present_text is None else leaf_hash(docs, present_text)
    leaves = _numbered(docs.select("lang", "doc_id", leaf.alias("hash"), present.alias("present")), "lang", "doc_id", "hash", "present")

    members = F.array_sort(F.collect_list(F.struct("at", "doc_id", "hash", F.nullif("present", "hash").alias("present"))))
    runs = leaves.groupBy("tree", "n", _above("at").alias("up")).agg(members.alias("members"))
    # The only leaf of a language is its subroot as it is.
    digest = F.when(F.col("n") == 1, F.col("members")[0]["hash"]).otherwise(F.sha2(F.array_join("members.hash", ""), 256))
    runs = stored(runs.select("tree", F.col("up").alias("at"), _above("n", up=True).alias("n"), (F.col("n") == 1).alias("lone"),
                              digest.alias("hash"), "members"), "merkle_runs")

    levels = _levels(runs)
    subroots = _union([level.where("n = 1").select(F.col("tree").alias("subtree"), "hash") for level in [runs, *levels]])
    subroots = _numbered(subroots.withColumn("all", F.lit(0)), "all", "subtree", "hash")
    tops = _levels(subroots)
    root = (tops[-1] if tops else subroots).select("hash").first()

    up = _linked(subroots, "top", 0).select("subtree", F.col("hash").alias("subroot"), F.col("parent").alias("top_parent"), F.col("place").alias("top_place"))

    def joined(level: DataFrame, number: int) -> DataFrame:
        """Links the top of each language's tree to the tree of subroots."""
        return (_linked(level, "node", number).join(up, F.col("tree") == F.col("subtree"))
                .withColumn("parent", F.coalesce("parent", "top_parent")).withColumn("place", F.coalesce("place", "top_place")))

    columns = ["node", "parent", "place", "children"]
    nodes = [joined(level, i).select(*columns) for i, level in enumerate(levels, 2)]
    nodes += [_linked(level, "top", i).select(*columns) for i, level in enumerate(tops, 1)]
    if not nodes:
        nodes = [docs.sparkSession.createDataFrame([], "node string, parent string, place int, children array<string>")]
    return Manifest(joined(runs, 1).select("node", "parent", "place", "subroot", "lone", "members"),
                    stored(_union(nodes), "merkle_nodes"), root[0] if root else None)


def verify(manifest: Manifest) -> DataFrame:
    """Each document's proof, and the root that its present text leads to.

    Returns doc_id, leaf, subroot, root, proof_sha256 (of all siblings on the way up, from left
    to right on each level), folded_root and verified (whether that is the root), one row per leaf.
    """
    digests = F.col("members.hash")

    def left(i: Column) -> Column:
        return F.array_join(F.slice(digests, F.lit(1), i), "")

    def right(i: Column) -> Column:
        return F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "")

    def fold(member: Column, i: Column) -> Column:
        present = F.coalesce(member["present"], member["hash"])
        return F.when(F.col("lone"), present).otherwise(F.sha2(F.concat(left(i), present, right(i)), 256))

    start = manifest.runs.select("node", "parent", "place", F.transform("members", fold).alias("folded"))
    climbed = manifest.runs.sparkSession.sql(_CLIMB, runs=start, nodes=manifest.nodes, fanout=FANOUT)
    each = (manifest.runs.join(climbed, F.col("node") == F.col("run"))
            .select("*", F.posexplode("members").alias("i", "member")))
    return each.select(
        "member.doc_id", F.col("member.hash").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(F.concat(left(F.col("i")), right(F.col("i")), "path"), 256).alias("proof_sha256"),
        F.get("folded", "i").alias("folded_root"), (F.get("folded", "i") == manifest.root).alias("verified"))
