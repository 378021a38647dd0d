"""Prefix trie of conversations: which of them begin with the same turns.

A node stands for the conversations that share their first turns.  Paths can be
long, so the trie isn't built turn by turn but by halves: all parts of one height
are cut at half their depth in the same pass.

* Going down, every cut prefix gets a name, made of the name at the top of its
  part and the content of the part's upper half.  Once the cuts are named, the
  upper tries and the forests below them are independent and are cut in turn,
  down to single turns.
* Going up, parts are joined in pairs: the totals of a lower forest are grafted
  onto the node that it hangs on and onto that node's ancestors in the upper trie.

Passes grow with the logarithm of the longest conversation.  Turns are rows all
the way, so neither a long conversation nor a common beginning is held by one task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from franchise.llm.ordering import joined_sha256, numbered
from franchise.llm.storage import stored

NO_TEXT_SHA256 = hashlib.sha256(b"").hexdigest()


def _hashed(*parts: Column) -> Column:
    """32 bytes for parts of which all but the last have a fixed length."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _named_prefixes(steps: DataFrame, levels: int) -> DataFrame:
    """``conv, depth, name``: equal names for equal beginnings of that many turns."""
    runs = [steps.select("conv", (F.col("depth") - 1).alias("run"), F.col("turn").alias("content"))]
    for _ in range(levels - 1):
        side = lambda odd: F.max(F.when(F.col("run") % 2 == odd, F.col("content")))
        pairs = runs[-1].groupBy("conv", F.shiftright("run", 1).alias("pair")).agg(side(0).alias("a"), side(1).alias("b"))
        runs.append(stored(pairs.where("a is not null and b is not null").select(
            "conv", F.col("pair").alias("run"), _hashed(F.col("a"), F.col("b")).alias("content"))))
    names = steps.where("depth = 1").select("conv", F.lit(0).cast("long").alias("depth"), F.unhex(F.lit("00" * 32)).alias("name"))
    for level in reversed(range(levels)):
        half = 1 << level
        upper = runs[level].where("run % 2 = 0").select("conv", (F.col("run") * half).alias("depth"), "content")
        cut = names.join(upper, ["conv", "depth"]).select(
            "conv", (F.col("depth") + half).alias("depth"), _hashed(F.col("name"), F.col("content")).alias("name"))
        names = names.union(stored(cut))
    return names.where("depth > 0")


def _grafted(nodes: DataFrame, paths: DataFrame, half: int) -> DataFrame:
    """Join parts of ``half`` turns in pairs: add the totals of each lower forest
    to the nodes above it in the upper part."""
    part = F.shiftright(F.col("depth") - 1, half.bit_length()).alias("part")
    in_lower = (F.col("depth") - 1) % (2 * half) >= half
    forests = stored(nodes.where((F.col("depth") - 1) % (2 * half) == half).groupBy(F.col("parent").alias("conv"), part).agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    above = (paths.where(~in_lower).withColumn("part", part).join(forests, ["conv", "part"])
             .groupBy(F.col("node").alias("conv"), "depth").agg(*(F.sum(c).alias(c) for c in ("more_leaves", "more_saved"))))
    return stored(nodes.join(above, ["conv", "depth"], "left").withColumns({
        c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "saved")}).drop("more_leaves", "more_saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``,
    nulls first, then by role and text, and repeated rows are turns of their own.
    A null role or text is empty; rows without ``conv_id`` are ignored.
    ``conversations`` (``conv_id``) may name further ones, without any turn.

    A node is known by its ``depth`` and the smallest ``conv_id`` of its members:

    * nodes: ``conv_id, depth, parent_conv_id`` (null for the root), ``n_convs,
      n_children``; over the subtree of the node, itself included, ``n_leaves``
      and ``saved_bytes``, the bytes of last texts that members after the first
      repeat.  No conversation, no node.
    * ends: ``member`` with the ``conv_id, depth`` of its last node.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").alias("conv"), "turn", role.alias("role"), text.alias("text"))
    steps = stored(numbered(rows, "conv", ["turn", "role", "text"], [
        _hashed(F.sha2("role", 256), F.col("text")).alias("turn"), F.octet_length("text").cast("long").alias("size")], "depth"))
    ids = steps.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id"))
    ids = stored(ids.distinct())
    levels = (steps.agg(F.max("depth")).first()[0] or 0).bit_length()

    named = stored(_named_prefixes(steps, levels).join(steps.select("conv", "depth", "size"), ["conv", "depth"]))
    found = stored(named.groupBy("name", "depth").agg(F.min("conv").alias("node"), F.count("*").alias("n_convs"),
                                                      F.max("size").alias("size")))
    paths = stored(named.select("conv", "name", "depth").join(found.select("name", "depth", "node"), ["name", "depth"]).drop("name"))
    above = paths.select(F.col("conv").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    linked = stored(found.drop("name").join(above, ["node", "depth"], "left"))
    children = linked.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(linked.join(children, ["node", "depth"], "left").na.fill(0, ["n_children"]).select(
        F.col("node").alias("conv"), "depth", "parent", "n_convs", "n_children", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))
    for level in range(levels):
        nodes = _grafted(nodes, paths, 1 << level)

    smallest = ids.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"))
    top = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.greatest(F.sum("leaves"), F.lit(1)).alias("leaves"),
                                       F.coalesce(F.sum("saved"), F.lit(0)).alias("saved"))
    # One row each.
    root = smallest.where("n_convs > 0").join(F.broadcast(top)).select(
        "conv", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"), "n_convs", "n_children", "leaves", "saved")
    whole = nodes.withColumn("parent", F.coalesce("parent", smallest.select("conv").scalar())).unionByName(root)
    last = paths.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = ids.join(last, "conv", "left").select(
        F.col("conv").alias("member"), F.coalesce("last.node", smallest.select("conv").scalar()).alias("conv_id"),
        F.coalesce("last.depth", F.lit(0)).alias("depth"))
    return whole.select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
                        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes")), ends


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with ``ends_sha256``, the digest of the
    ids, in ascending order, of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    digests = joined_sha256(ends.withColumn("id", F.col("member").cast("string")), ["conv_id", "depth"], ["member"], "id", ",")
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("sha256", F.lit(NO_TEXT_SHA256))).drop("sha256")
