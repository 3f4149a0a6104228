"""A manifest of a dataset that proves every row: a hash tree with a version for each row that was changed."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm.numbering import numbered
from scoreline.llm.shared import map_blocks, written

#: Children of a node, and levels of the tree that one task builds at once.
FAN_OUT, LEVELS = 8, 3
BLOCK = FAN_OUT**LEVELS
_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64
_STEPS = "array<struct<before: string, after: string>>"


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it, so that no two rows read alike."""
    written_out = [F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")) for f in fields]
    return F.sha2(F.concat(*[F.coalesce(w, F.lit("-")) for w in written_out]), 256)


def _hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(block: int, nodes: list[str]) -> Iterator[list[str]]:
    """The levels of an aligned block of nodes, its top left out, as the joined digests of every run of FAN_OUT.

    A block that is a whole tree ends where one node is left; the others have all LEVELS.
    """
    whole = block == 0 and len(nodes) < BLOCK
    for _ in range(LEVELS):
        if whole and len(nodes) == 1:
            break
        runs = ["".join(nodes[at : at + FAN_OUT]) for at in range(0, len(nodes), FAN_OUT)]
        yield runs
        nodes = [_hashed(run) for run in runs]


def _top(block: int, nodes: list[str]) -> str:
    for runs in levels_of(block, nodes):
        nodes = [_hashed(run) for run in runs]
    return nodes[0]


def _steps(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """What stands before and after a node, and after it each of its ancestors in the block, in their runs."""
    for runs in levels:
        place, at = divmod(place, FAN_OUT)
        yield runs[place][: at * _HEX], runs[place][(at + 1) * _HEX :]


def in_blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """Nodes (tree, number from 1, digest and more columns) as one row for each aligned block of their tree."""
    node = F.struct("number", "digest", *columns)
    blocks = nodes.groupBy("tree", F.floor((F.col("number") - 1) / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    return written(blocks, "manifest-blocks")


def block_tops(blocks: DataFrame) -> DataFrame:
    """The top node of every block, as a node of the next blocks up."""

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_top(b, n) for b, n in zip(batch.column("block").to_pylist(), batch.column("digests").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), pa.array([b + 1 for b in batch.column("block").to_pylist()], pa.int64()), pa.array(found, pa.string())],
                names=["tree", "number", "digest"],
            )

    return map_blocks(blocks.select("tree", "block", F.col("nodes.digest").alias("digests")), tops, "tree string, number long, digest string")


def built(blocks: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all levels of every tree, from the leaves up, and the top node of each tree."""
    levels = [blocks]
    while True:
        tops = written(block_tops(levels[-1]), "manifest-tops")
        if tops.where("number > 1").isEmpty():
            return levels, tops.select("tree", "digest")
        levels.append(in_blocks(tops))


def _with_way(blocks: DataFrame, ways: DataFrame) -> DataFrame:
    """Blocks with the way (steps) from their top to the root; `ways` are tree, number and steps."""
    above = ways.select(F.col("tree").alias("of"), (F.col("number") - 1).alias("nth"), "steps")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("nth"))).drop("of", "nth")


def ways_up(levels: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The way to the root from every node of the given levels' lowest blocks, given that from the top of each tree."""

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                inside = list(levels_of(row["block"], row["digests"]))
                steps = [[{"before": a, "after": b} for a, b in _steps(inside, i)] + row["steps"] for i in range(len(row["digests"]))]
                first = row["block"] * BLOCK + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(steps), pa.string()), pa.array(range(first, first + len(steps)), pa.int64()), pa.array(steps, _WAY)],
                    names=["tree", "number", "steps"],
                )

    for blocks in reversed(levels):
        rows = _with_way(blocks, ways).select("tree", "block", F.col("nodes.digest").alias("digests"), "steps")
        ways = written(map_blocks(rows, down, f"tree string, number long, steps {_STEPS}"), "manifest-ways")
    return ways


_WAY = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def versions(blocks: DataFrame) -> DataFrame:
    """Proof of every leaf, and the nodes that a changed leaf copies.

    The version of a changed leaf has a new node for each of its ancestors and
    shares all others with the tree: those of its block are copied from the
    block's levels, those above along the way that the block was given.
    """

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                inside = list(levels_of(row["block"], [n["digest"] for n in row["nodes"]]))
                above = [(s["before"], s["after"]) for s in row["steps"]]
                siblings_above = "".join(a + b for a, b in above)
                found = []
                for place, node in enumerate(row["nodes"]):
                    steps = list(_steps(inside, place))
                    copied = None
                    if node["changed"] is not None:
                        copied = [node["changed"]]
                        for before, after in steps + above:
                            copied.append(_hashed(before + copied[-1] + after))
                    found.append((row["tree"], node["doc_id"], node["digest"], _hashed("".join(a + b for a, b in steps) + siblings_above), copied))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True), _VERSION.types, strict=True)], schema=_VERSION
                )

    return map_blocks(
        blocks.select("tree", "block", "nodes", "steps"), copy,
        "tree string, doc_id long, leaf string, proof_sha256 string, copied array<string>",
    )


_VERSION = pa.schema([
    ("tree", pa.string()), ("doc_id", pa.int64()), ("leaf", pa.string()), ("proof_sha256", pa.string()), ("copied", pa.list_(pa.string())),
])


def verified_documents(docs: DataFrame, text_now: str) -> DataFrame:
    """Check every document against the manifest of the dataset, with column `text_now` as the text found now.

    The leaves of a language are its documents in order of doc_id; runs of
    FAN_OUT nodes are hashed level by level to the language's subroot, and the
    subroots, in order of language, to the root.  Nulls come first and hash
    unlike any value; rows that repeat a doc_id are leaves of their own, in
    order of their digests.  Returns doc_id, leaf, subroot, root, proof_sha256
    (digest of all siblings on the way up), folded_root (from the text found
    now and the siblings), verified (it equals the root) and copied: the nodes
    of the changed document's version, from its leaf to its root, or null.
    """
    leaf = row_digest([F.col(c) for c in _FIELDS])
    now = row_digest([F.col(text_now if c == "text" else c) for c in _FIELDS])
    leaves = written(docs.select(
        F.col("lang").cast("string").alias("tree"), F.col("doc_id").cast("long"), leaf.alias("digest"),
        F.when(~F.equal_null("text", text_now), now).alias("changed"),
    ), "manifest-leaves")
    levels, subroots = built(in_blocks(numbered(leaves, "tree", F.asc_nulls_first("doc_id"), "digest"), "doc_id", "changed"))
    ordered = numbered(subroots.select(F.lit("").alias("all"), F.col("tree").alias("lang"), "digest"), "all", F.asc_nulls_first("lang"))
    top_levels, tops = built(in_blocks(ordered.select(F.col("all").alias("tree"), "number", "digest")))
    no_steps = F.array().cast(_STEPS).alias("steps")
    above = ways_up(top_levels, tops.select("tree", F.lit(1).cast("long").alias("number"), no_steps))
    languages = written(ordered.join(above.select("number", "steps"), "number").select(
        F.col("lang").alias("tree"), F.lit(1).cast("long").alias("number"), "steps", F.col("digest").alias("subroot")
    ), "manifest-languages")
    checked = versions(_with_way(levels[0], ways_up(levels[1:], languages.drop("subroot"))))
    root = F.lit(next((r["digest"] for r in tops.take(1)), None)).cast("string")
    folded = F.coalesce(F.element_at("copied", -1), root)
    return checked.join(languages.select(F.col("tree").alias("of"), "subroot"), F.col("tree").eqNullSafe(F.col("of"))).select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256",
        folded.alias("folded_root"), (folded == root).alias("verified"), "copied",
    )
