"""What conversations have in common: the tree of their shared beginnings, with totals for every subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.numbering import numbered
from scoreline.llm.shared import map_blocks, written

#: Turns of one conversation summed at once, and nodes of one path contracted at once in the first round.
BLOCK = 64


def placed_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, from 1: conv_id, place, role and text.

    A null turn comes first, and turns of equal number are in order of role
    and text.  Null roles and texts are empty.  Rows without a conv_id belong
    to no conversation and are left out.
    """
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    return numbered(said, "conv_id", F.asc_nulls_first("turn"), "role", "text").select(
        "conv_id", F.col("number").alias("place"), "role", "text"
    )


def beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included.

    Returns conv_id, depth (turns), k0 and k1 (equal where conversations
    begin alike), b0 and b1 (the same without the last turn) and n_bytes of
    the last text.  The keys combine a digest of every turn at its place, so a
    long conversation is worked on in blocks.
    """
    said = F.concat_ws(":", F.length("role"), "role", "text", "place")
    halves = {f"d{k}": F.conv(F.substring(F.sha2(said, 256), 1 + 15 * k, 15), 16, 10).cast("long") for k in (0, 1)}
    rows = written(
        turns.where("place > 0").withColumns(halves)
        .select("conv_id", "place", F.floor(F.col("place") / BLOCK).alias("block"), "d0", "d1", F.octet_length("text").alias("n_bytes")),
        "turn-digests",
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("d0").alias("d0"), F.bit_xor("d1").alias("d1"))
    start = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(f"d{k}").over(earlier), F.lit(0)).alias(f"s{k}") for k in (0, 1)])
    inside = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    keys = {f"k{k}": F.bit_xor(f"d{k}").over(inside).bitwiseXOR(F.col(f"s{k}")) for k in (0, 1)}
    filled = rows.join(start, ["conv_id", "block"]).withColumns(keys).select(
        "conv_id", F.col("place").alias("depth"), "k0", "k1",
        F.col("k0").bitwiseXOR(F.col("d0")).alias("b0"), F.col("k1").bitwiseXOR(F.col("d1")).alias("b1"), F.col("n_bytes").cast("long"),
    )
    zero = F.lit(0).cast("long")
    return turns.select("conv_id").distinct().select("conv_id", *[zero.alias(c) for c in filled.columns[1:]]).unionByName(filled)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids that end at each node: depth, k0, k1 and ends_sha256.

    A digest reads its ids one after the other, so those of one node pass
    through one task, a batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *at, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at == node:
                    state.update(b",%d" % conv_id)
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = at, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=_DIGESTS)
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], names=_DIGESTS)

    ordered = ends.select("depth", "k0", "k1", "conv_id").repartition("depth", "k0", "k1").sortWithinPartitions("depth", "k0", "k1", "conv_id")
    return map_blocks(ordered, digest, "depth long, k0 long, k1 long, ends_sha256 string")


_DIGESTS = ["depth", "k0", "k1", "ends_sha256"]


def contracted(active: DataFrame, values: list[str], block: int) -> DataFrame:
    """One round: rake all leaves into their parents, then compress chains of nodes with one child.

    A chain follows one conversation, whose nodes are taken in blocks of
    `block` depths.  Each node that goes is folded into the next one below it
    that stays (`into`), and `add` says by how much its totals exceed those.
    What a node that stays owes to its new parent for the folded ones in
    between is carried in `over`.
    """
    raked = active.where("kids = 0").groupBy(F.col("parent_id").alias("to_id"), F.col("parent_depth").alias("to_depth")).agg(
        F.count("*").alias("gone"), *[F.sum(F.col(v) + F.col(f"over_{v}")).alias(f"got_{v}") for v in values]
    )
    rest = active.where("kids > 0").join(
        raked, (F.col("conv_id") == F.col("to_id")) & (F.col("depth") == F.col("to_depth")), "left"
    ).withColumns({
        "kids": F.col("kids") - F.coalesce("gone", F.lit(0)), "block": F.floor(F.col("depth") / block),
        **{v: F.col(v) + F.coalesce(f"got_{v}", F.lit(0)) for v in values},
    })
    upwards = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    so_far = upwards.rowsBetween(Window.unboundedPreceding, 0)
    folds = (F.col("kids") == 1) & (F.col("depth") > 0) & F.lag("depth").over(upwards).isNotNull()
    sums = [F.sum(F.col(v) + F.col(f"over_{v}")).over(so_far).alias(f"sum_{v}") for v in values]
    rest = rest.select("*", folds.alias("folded"), *sums)
    stays = F.when(~F.col("folded"), F.struct("depth", *[(F.col(f"sum_{v}") - F.col(f"over_{v}")).alias(v) for v in values]))
    rest = rest.withColumn("into", F.last(stays, ignorenulls=True).over(so_far))
    add = {f"add_{v}": F.col(f"sum_{v}") - F.col(f"over_{v}") - F.col(f"into.{v}") for v in values}
    top = F.struct("parent_id", "parent_depth", *[(F.col(f"add_{v}") + F.col(f"over_{v}")).alias(v) for v in values])
    chain = Window.partitionBy("conv_id", "block", "into.depth").orderBy("depth")
    return rest.withColumns(add).withColumn("top", F.first(top).over(chain)).select(
        "conv_id", "depth", "kids", "folded", F.col("into.depth").alias("into"), *add, *values,
        "top.parent_id", "top.parent_depth", *[F.col(f"top.{v}").alias(f"over_{v}") for v in values],
    )


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum of each of the `values` over the subtree of every node: conv_id, depth and the sums.

    `nodes` are conv_id and depth (their key), parent_id and parent_depth
    (null for the root), kids (number of children) and the values.  Rounds of
    `contracted` shrink the tree to nothing, however deep it is; then the
    folded nodes are put back, the last round first.
    """
    active = written(nodes.select("*", *[F.lit(0).cast("long").alias(f"over_{v}") for v in values]), "trie")
    rounds, block = [], BLOCK
    while not active.isEmpty():
        left = written(contracted(active, values, block), "contracted")
        rounds.append((active.where("kids = 0"), left.where("folded")))
        active, block = left.where("not folded").select(active.columns), block * BLOCK
    key = ["conv_id", "depth"]
    totals = nodes.select(*key, *values).limit(0)
    for leaves, folded in reversed(rounds):
        below = totals.select(F.col("conv_id").alias("of"), F.col("depth").alias("at"), *[F.col(v).alias(f"below_{v}") for v in values])
        again = folded.join(below, (F.col("conv_id") == F.col("of")) & (F.col("into") == F.col("at"))).select(
            *key, *[(F.col(f"add_{v}") + F.col(f"below_{v}")).alias(v) for v in values]
        )
        totals = written(totals.unionByName(leaves.select(*key, *values)).unionByName(again), "subtree-totals")
    return totals


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The tree of the beginnings that conversations share, one row for each node.

    `turns` are conv_id, place (from 1, without gaps), role and text, as
    `placed_turns` gives them; a conversation without turns has one row with a
    null place.  A node is a sequence of turns with which a conversation
    begins, the empty one (the root) included.  Returns conv_id (smallest
    member), depth, parent_conv_id, n_convs (members: conversations that
    begin so), n_children, n_leaves, saved_tokens (bytes of texts that are
    stored once instead of once for each member, over the subtree) and
    ends_sha256 (digest of the members that end here).
    """
    found = written(beginnings(turns), "beginnings")
    nodes = written(found.groupBy("depth", "k0", "k1").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("b0", "b1", "n_bytes")],
    ), "trie-nodes")
    parents = nodes.select(F.col("conv_id").alias("parent_id"), F.col("depth").alias("parent_depth"), F.col("k0").alias("p0"), F.col("k1").alias("p1"))
    placed = written(nodes.join(
        parents, (F.col("depth") == F.col("parent_depth") + 1) & (F.col("b0") == F.col("p0")) & (F.col("b1") == F.col("p1")), "left"
    ).drop("p0", "p1", "b0", "b1"), "trie-parents")
    kids = placed.groupBy(F.col("parent_id").alias("conv_id"), F.col("parent_depth").alias("depth")).agg(F.count("*").alias("kids"))
    tree = written(placed.join(kids, ["conv_id", "depth"], "left").withColumns({
        "kids": F.coalesce("kids", F.lit(0)), "leaves": F.when(F.col("kids").isNull(), 1).otherwise(0).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("n_bytes"),
    }), "trie-tree")
    totals = subtree_totals(tree.select("conv_id", "depth", "parent_id", "parent_depth", "kids", "leaves", "saved"), ["leaves", "saved"])
    last = found.groupBy("conv_id").agg(F.max(F.struct("depth", "k0", "k1")).alias("end")).select("conv_id", "end.*")
    return tree.drop("leaves", "saved").join(totals, ["conv_id", "depth"]).join(end_digests(last), ["depth", "k0", "k1"], "left").select(
        "conv_id", "depth", F.col("parent_id").alias("parent_conv_id"), "n_convs", F.col("kids").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
