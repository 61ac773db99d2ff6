"""A Merkle manifest of a dataset: one digest vouches for all documents, and a
short proof ties each document to it.

Documents are the leaves of one tree for each group, say a language; the groups'
roots are the leaves of the tree above. Eight consecutive nodes make a parent.
A block of 512 nodes keeps each of its levels as one string of hex digests:
fixed-width substrings are hashed to the next level, and those beside a node are
the siblings that its proof needs. The roots of blocks are dealt into blocks
again, until one block holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.sources.intermediate import stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
RUN, DIGEST = 8, 64
LEVELS = 3
BLOCK = RUN**LEVELS


def leaf_digest(fields: list[str] = FIELDS) -> Column:
    """The hex sha256 of a row's fields, each with its length in bytes before it;
    '-' stands for null, so that no two rows share their bytes."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(level: Column) -> Column:
    """The next level of a block: the digests of each run of digests."""

    def hashed(known: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.octet_length(known) - 1) / (RUN * DIGEST)).cast("int"))
        return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(known, i * RUN * DIGEST + 1, F.lit(RUN * DIGEST)), 256)), "").cast("binary")

    # As a variable of a function the level is computed once, not once for each run.
    return F.transform(F.array(level), hashed)[0]


def _siblings(levels: Column, at: Column) -> Column:
    """What stands left and right of a node and its ancestors in their runs."""

    def beside(level: Column, height: Column) -> Column:
        own = F.call_function("shiftright", at, height * 3)
        place = own % RUN
        left = F.substring(level, (own - place) * DIGEST + 1, place * DIGEST)
        return F.struct(left.alias("left"), F.substring(level, (own + 1) * DIGEST + 1, (RUN - 1 - place) * DIGEST).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add `at`, a leaf's place in its tree from 0, and the tree's `size`. Leaves
    are sorted by ranges, so a tree may spread over all tasks."""
    keys = ["tree", *order]
    dealt = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = stored(dealt.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "leaves")
    loads = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.expr("coalesce(sum(n) over (partition by tree order by part rows between unbounded preceding and 1 preceding), 0)")
    loads = stored(loads.select("tree", "part", "first", before.alias("before"), F.expr("sum(n) over (partition by tree)").alias("size")), "loads")
    return dealt.join(loads, ["tree", "part"]).withColumn("at", F.col("row") - F.col("first") + F.col("before")).drop("part", "row", "first", "before")


def _blocks(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """Blocks of consecutive nodes of a tree with all their levels, each a string
    of digests; the last level is one digest."""
    member = F.struct("at", "digest", *carried)
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.first("size").alias("size"), F.array_sort(F.collect_list(member)).alias("members"))
    lowest = F.array_join("members.digest", "").cast("binary")
    grow = lambda known, below: F.when(F.col("size") > below, F.concat(known, F.array(_parents(F.element_at(known, -1))))).otherwise(known)
    levels = F.aggregate(F.array(*[F.lit(RUN**i) for i in range(LEVELS)]), F.array(lowest), grow)
    return stored(blocks.withColumn("levels", levels), "blocks")


def _proofs(leaves: DataFrame, order: list[str], carried: list[str], above: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(tree, digest, carried columns, subroot, root, siblings) of each leaf.
    `above` turns (tree, digest) of the trees' roots into (tree, digest, root,
    siblings) in the tree above; without it each tree stands alone."""
    nodes, tiers, roots = _ranked(leaves, order), [], []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tiers.append(_blocks(nodes, [] if tiers else carried))
        tops = tiers[-1].select("tree", F.col("block").alias("at"), F.col("size"), F.element_at("levels", -1).cast("string").alias("digest"))
        roots.append(tops.where(F.col("size") <= BLOCK).select("tree", "digest"))
        if largest <= BLOCK:
            break
        nodes = tops.where(F.col("size") > BLOCK).withColumn("size", F.ceil(F.col("size") / BLOCK))
        largest = -(-largest // BLOCK)
    subroots = stored(reduce(DataFrame.unionAll, roots), "subroots")
    none = F.array().cast("array<struct<left: binary, right: binary>>")
    ends = above(subroots) if above else subroots.select("*", F.col("digest").alias("root"), none.alias("siblings"))
    ends = ends.select("tree", F.col("digest").alias("subroot"), "root", F.col("siblings").alias("last"))
    upper = None
    for blocks in reversed(tiers):
        held = blocks.join(ends, "tree")
        if upper is None:
            held = held.withColumn("further", F.col("last"))
        else:
            held = held.join(upper, ["tree", "block"], "left").withColumn("further", F.coalesce("further", "last"))
        members = held.select("tree", "subroot", "root", "levels", "further", F.posexplode("members").alias("place", "member"))
        found = members.select("tree", "subroot", "root", "member.*", F.concat(_siblings(F.col("levels"), F.col("place")), "further").alias("siblings"))
        upper = found.select("tree", F.col("at").alias("block"), F.col("siblings").alias("further"))
    return found.drop("at")


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s.left, node.cast("binary"), s.right), 256))


def _trees(documents: DataFrame, group: str) -> Column:
    """The group as text that is never null and keeps its order, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def _above(subroots: DataFrame) -> DataFrame:
    groups = subroots.select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("group"))
    found = _proofs(groups, ["group"], ["group"])
    return stored(found.select(F.col("group").alias("tree"), "digest", "root", "siblings"), "groups")


def manifest(documents: DataFrame, copies: DataFrame | None = None, fields: list[str] = FIELDS, group: str = "lang") -> DataFrame:
    """(doc_id, leaf, subroot, root, siblings, copy) of each document.

    `leaf` is the digest of the document's fields, `subroot` that of its group,
    `root` that of the dataset, and `siblings` lists what stands left and right of
    the path between them, from the leaf on. `copy` is the digest of the row of
    `copies` with the same doc_id: null without one, the smallest if there are
    several. Leaves ascend by doc_id, null first; rows that repeat are leaves of
    their own, next to each other. An empty table has no rows and no root.
    """
    leaves = documents.select(_trees(documents, group).alias("tree"), "doc_id", leaf_digest(fields).alias("digest"))
    if copies is None:
        leaves = leaves.withColumn("copy", F.lit(None).cast("string"))
    else:
        others = copies.select(F.col("doc_id").alias("id"), leaf_digest(fields).alias("other")).groupBy("id").agg(F.min("other").alias("copy"))
        leaves = leaves.join(others, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
    # Stored first, since finding the ranges reads the leaves once more.
    found = _proofs(stored(leaves, "digests"), ["doc_id", "digest"], ["doc_id", "copy"], _above)
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "copy")


def verify_copies(documents: DataFrame, copies: DataFrame, fields: list[str] = FIELDS, group: str = "lang") -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): whether
    each document's row in `copies` still proves itself against the manifest of
    `documents`.

    `proof_sha256` is the digest of all siblings in order, `folded_root` the root
    that the copy leads to. A document without a copy isn't verified. See
    `manifest` for nulls and repeated rows.
    """
    found = manifest(documents, copies, fields, group)
    proof = F.sha2(F.array_join(F.transform("siblings", lambda s: F.concat(s.left, s.right).cast("string")), ""), 256)
    return found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded(F.col("copy"), F.col("siblings")).alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )
