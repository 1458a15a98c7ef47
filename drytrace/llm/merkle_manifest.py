"""A hash tree over all documents, with a proof for each of them.

Documents of one language form a tree, ordered by id; the roots of all languages form the tree above.  A node is the
SHA-256 of its children's digests (hexadecimal text, joined).  The proof of a document holds the digests beside its way to
the root, so anyone can check one document without the others.

Leaves are dealt out in aligned blocks.  A task hashes its block to one node; the levels above are reached by butterfly
exchange: in each round the members of an aligned group of ``FANOUT`` blocks swap the nodes that they have reached, and
every member hashes them itself.  After the last round each block has the root and the upper part of its proofs, and no
pass back down is needed.  A block whose partner doesn't exist, at the end of the table, asks the last block instead, which
holds the same node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drytrace.llm.stored import stored

FANOUT = 2
BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before:string,after:string>>"
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.reduce(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _levels(digests: list[str], height: int | None) -> list[list[str]]:
    """The nodes of a subtree from the leaves up: ``height`` levels, or until one node remains."""
    levels = [digests]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_levels(block: pa.Table, height: int) -> list[list[str]]:
    """The levels of a block, whose rows are in order; a tree of one block ends where one node remains."""
    return _levels(block["digest"].to_pylist(), height if block["blocks"][0].as_py() > 1 else None)


def _numbered(nodes: DataFrame, order: Sequence[str], height: int) -> DataFrame:
    """Deal the nodes of each ``tree`` out in order: adds ``place``, ``block`` and the tree's number of ``blocks``."""
    keyed = stored(nodes.withColumn("row", F.monotonically_increasing_id()))
    keys = ["tree", *order, "digest", "row"]
    dealt = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = stored(dealt.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()).drop("row"))
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.ceil(F.sum("n").over(tree) / FANOUT**height).alias("blocks"))
    placed = dealt.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")
    return placed.withColumn("block", F.expr(f"place div {FANOUT**height}"))


def _exchange(blocks: DataFrame, span: int) -> DataFrame:
    """One round: every block learns the nodes of its group, each ``span`` blocks wide, and hashes them."""
    own = F.expr(f"block div {span}")
    first = F.expr(f"block div {span * FANOUT} * {FANOUT}")
    members = F.sequence(first, F.least(first + FANOUT - 1, F.expr(f"(blocks - 1) div {span}")))
    asked = blocks.where(F.col("blocks") > span).select("tree", "block", "blocks", F.explode(members).alias("member"))
    asked = asked.select("tree", "block", "member", F.least(F.expr(f"member * {span} + block % {span}"), F.col("blocks") - 1).alias("partner"))
    held = blocks.select("tree", F.col("block").alias("partner"), F.col("node").alias("held"))
    groups = asked.join(held, ["tree", "partner"]).groupBy("tree", "block").agg(F.array_sort(F.collect_list(F.struct("member", "held"))).alias("swapped"))
    joined = blocks.join(groups, ["tree", "block"], "left").withColumn("own", own)
    beside = lambda keep: F.array_join(F.filter("swapped", keep)["held"], "")
    step = F.struct(beside(lambda x: x["member"] < F.col("own")).alias("before"), beside(lambda x: x["member"] > F.col("own")).alias("after"))
    return stored(joined.select(
        "tree", "block", "blocks", F.when(F.col("swapped").isNull(), F.col("node")).otherwise(F.sha2(F.array_join("swapped.held", ""), 256)).alias("node"),
        F.when(F.col("swapped").isNull(), F.col("proof")).otherwise(F.concat("proof", F.array(step))).alias("proof")))


def _roots(nodes: DataFrame, height: int) -> DataFrame:
    """``tree, block, blocks``, the tree's root as ``node`` and the part of the proof above each block."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        return pa.table({**{c: block[c][:1] for c in ("tree", "block", "blocks")}, "node": _block_levels(block, height)[-1]})

    tops = nodes.select("tree", "block", "blocks", "place", "digest").groupBy("tree", "block").applyInArrow(
        top, "tree string, block long, blocks long, node string")
    blocks, span = stored(tops.withColumn("proof", F.array().cast(PROOF))), 1
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    while span < most:
        blocks, span = _exchange(blocks, span), span * FANOUT
    return blocks


def _with_proofs(nodes: DataFrame, upper: DataFrame, keep: Sequence[str], height: int) -> DataFrame:
    """``keep`` of each node with its whole ``proof`` and the columns of ``upper`` (per block: proof and others)."""
    others = [c for c in upper.columns if c not in ("tree", "block", "proof")]
    kinds = dict(nodes.dtypes) | dict(upper.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in (*keep, *others, "proof"))

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels, steps = _block_levels(block, height)[:-1], above["proof"][0].as_py()
        before, after = [], []
        for i in range(len(block)):
            for level in levels:
                first = i - i % FANOUT
                before.append("".join(level[first:i]))
                after.append("".join(level[i + 1:first + FANOUT]))
                i //= FANOUT
            before += [s["before"] for s in steps]
            after += [s["after"] for s in steps]
        each = len(levels) + len(steps)
        values = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(STEP))
        proofs = pa.ListArray.from_arrays(pa.array([i * each for i in range(len(block) + 1)], pa.int32()), values)
        repeated = {c: pa.repeat(above[c][0], len(block)) for c in others}
        return pa.table({**{c: block[c] for c in keep}, **repeated, "proof": proofs})

    left = nodes.select("tree", "block", "blocks", "place", "digest", *[c for c in keep if c != "digest"])
    return left.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(prove, schema)


def manifest(documents: DataFrame, id_column: str = "doc_id", group_column: str = "lang", fields: Sequence[str] = FIELDS,
             received: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The hash tree of all rows: ``id_column, leaf, subroot, root, proof`` and, if asked for, ``received``.

    Trees are ordered by the group's name, null first.  Rows with equal ids are ordered by their digest; equal rows are
    leaves of their own.  Null values count as such.  ``received`` is a digest of each row as someone else has it (see
    ``row_digest``), to be checked with ``fold_proof``.  Other columns are ignored; an
    empty table gives an empty manifest.  Tasks hash blocks of ``FANOUT ** block_levels`` rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = documents.select(tree.alias("tree"), F.col(id_column).alias("id"), row_digest(fields).alias("digest"),
                              *([received.alias("received")] if received is not None else []))
    leaves = _numbered(leaves, ["id"], block_levels)
    blocks = _roots(leaves, block_levels)
    trees = _numbered(blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node").alias("digest")), ["name"], block_levels)
    above = _with_proofs(trees, _roots(trees, block_levels).select("tree", "block", "proof", F.col("node").alias("root")), ["name"], block_levels)
    above = above.select(F.col("name").alias("tree"), "root", F.col("proof").alias("last_steps"))
    upper = blocks.join(above, "tree").select("tree", "block", F.col("node").alias("subroot"), "root", F.concat("proof", "last_steps").alias("proof"))
    extra = ["received"] if received is not None else []
    proved = _with_proofs(leaves, upper, ["id", "digest", *extra], block_levels)
    return proved.select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "proof", *extra)


def check_received(documents: DataFrame, received: Column, id_column: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Whether each received row belongs to the tree of all documents, with a digest of its proof."""
    proved = manifest(documents, id_column, received=received, block_levels=block_levels)
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return proved.select(id_column, "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                         fold_proof(F.col("received"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
