"""Near-duplicate documents by a chosen-path similarity join on word shingles."""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.shared import SMALL_BLOCK_BYTES, map_blocks, small_or_shuffled, text_blocks, written
from scoreline.operators.components import connected_components
from scoreline.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly SIMILARITY that the first buckets must find together.
RECALL = 0.9999
#: Buckets with more documents are split on a further token, unless their documents are alike.
SPLIT_ABOVE = 500
#: Documents of such a bucket that are asked whether its documents are alike.
PROBED = 64
#: Shared tokens that a pair at SIMILARITY is expected to sample when a bucket is split.
LATER_SAMPLE = 4.0
#: Documents compared at once; larger buckets are dealt into blocks of about half as many.
COMPARED_AT_ONCE = 20_000
#: Pairs whose common tokens are counted at once.
_PAIRS_AT_ONCE = 1 << 22
_BASE = 0x2545F4914F6CDD1D
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[1]
    x = (x ^ (x >> np.uint64(29))) * _MIX[2]
    return x ^ (x >> np.uint64(32))


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every character, whether it is a letter or digit, and a random number."""
    known = np.zeros(sys.maxunicode + 1, dtype=bool)
    for at in range(0, len(known), 2048):
        if not 0xD800 <= at < 0xE000:  # surrogates are no characters of their own
            part = pa.array(list(map(chr, range(at, at + 2048))))
            known[at : at + 2048] = pc.match_substring_regex(part, r"[\pL\pN]").to_numpy(zero_copy_only=False)
    return known, np.random.default_rng(7).integers(0, 2**64, len(known), dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a number, modulo 2**64."""
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in order, and the text it is in.

    A word's hash is that of a polynomial in its characters.  It is the
    difference of two running sums, brought to the same power wherever the word stands.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    ends = np.cumsum(pc.utf8_length(lower).to_numpy().astype(np.int64) + 1)
    characters = np.frombuffer(" ".join([*lower.to_pylist(), ""]).encode("utf-32-le"), dtype=np.uint32)
    known, numbers = _letters()
    inside = known[characters]
    border = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    first, after = border[::2], border[1::2]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(numbers[characters] * _powers(_BASE, len(characters)), dtype=np.uint64)])
    hashes = (sums[after] - sums[first]) * _powers(pow(_BASE, -1, 2**64), len(characters))[first]
    return _mixed(hashes), np.searchsorted(ends, first, side="right")


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in a row, and how many each has.

    Words are runs of letters and digits in lower case.  A text of one to four
    words is one shingle; one without words, or null, has none.
    """
    hashes, text = _word_hashes(texts)
    n = np.bincount(text, minlength=len(texts))
    sums = np.zeros(len(hashes), dtype=np.uint64)
    factor = np.ones(1, dtype=np.uint64)
    ends = np.cumsum(n)[text]
    for k in range(min(SHINGLE_WORDS, len(hashes))):
        factor = factor * _MIX[0]
        inside = np.arange(len(hashes) - k) + k < ends[: len(hashes) - k]
        sums[: len(hashes) - k] += np.where(inside, hashes[k:] * factor, np.uint64(0))
    place = np.arange(len(hashes)) - (ends - n[text])
    whole = place < np.maximum(1, n[text] - SHINGLE_WORDS + 1)
    sums, text = _mixed(sums[whole]), text[whole]
    # one number for text and hash sorts far faster than two; equal hashes of a text still meet
    bits = np.uint64(len(texts).bit_length())
    order = np.argsort((text.astype(np.uint64) << (np.uint64(64) - bits)) | (sums >> bits))
    sums, text = sums[order], text[order]
    first = np.ones(len(sums), dtype=bool)
    first[1:] = (sums[1:] != sums[:-1]) | (text[1:] != text[:-1])
    return sums[first], np.bincount(text[first], minlength=len(texts))


def _steps(sets: np.ndarray, n: np.ndarray, paths: pa.ListArray, expected: float) -> pa.Array:
    """The paths of each set (n hashes each, in a row) with the longer ones that its sampled hashes make of them.

    A hash is sampled on a path when its value under that path is small
    enough, so that sets on one path which share hashes sample the same of them.
    """
    text = np.repeat(np.arange(len(n)), n)
    limit = (np.minimum(expected / SIMILARITY / np.maximum(n, 1), 1.0) * float(2**64 - 2048)).astype(np.uint64)[text]
    per_text = pc.list_value_length(paths).to_numpy()
    flat, first = paths.flatten().to_numpy().view(np.uint64), np.cumsum(per_text) - per_text
    found = []
    for k in range(per_text.max(initial=0)):
        on = per_text > k
        path = np.where(on, flat[np.minimum(first + k, len(flat) - 1)], np.uint64(0))[text]
        value = _mixed(sets ^ path)
        chosen = np.flatnonzero((value <= limit) & on[text])
        found.append((text[chosen], path[chosen], _mixed(value[chosen] + path[chosen])))
    of, path, longer = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, int)] * 3
    order = np.argsort(of, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(n)))]).astype(np.int32)
    pairs = pa.StructArray.from_arrays(
        [pa.array(x[order].astype(np.uint64).view(np.int64)) for x in (path, longer)], names=["path", "next"]
    )
    return pa.ListArray.from_arrays(offsets, pairs).cast(pa.list_(pa.struct([("path", pa.int64()), ("next", pa.int64())])))


def first_paths(docs: DataFrame) -> DataFrame:
    """The shingle set of each text, and the first buckets that it is in.

    Returns doc_id, same (equal for equal sets), steps (structs of a path and
    the longer one) and shingles (32-bit hashes, as bytes).
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, most=SMALL_BLOCK_BYTES):
                sets, n = shingle_sets(block.column("text"))
                same = np.zeros(len(n), dtype=np.uint64)
                np.add.at(same, np.repeat(np.arange(len(n)), n), _mixed(sets + np.uint64(1)))
                data = pa.py_buffer((sets >> np.uint64(32)).astype(np.uint32).tobytes())
                offsets = pa.py_buffer((np.concatenate([[0], np.cumsum(n)]) * 4).astype(np.int32).tobytes())
                root = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32), np.ones(len(n), dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(same.view(np.int64)), _steps(sets, n, root, -math.log(1 - RECALL)),
                     pa.Array.from_buffers(pa.binary(), len(n), [None, offsets, data])],
                    names=["doc_id", "same", "steps", "shingles"],
                )

    return map_blocks(
        docs.select("doc_id", "text"), sample,
        "doc_id long, same long, steps array<struct<path: long, next: long>>, shingles binary",
    )


def sample_paths(sets: DataFrame) -> DataFrame:
    """doc_id and steps: each of the paths of each set, extended by its sampled shingles.

    `sets` has doc_id, shingles and paths (longs).
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "shingles", SMALL_BLOCK_BYTES):
                shingles = block.column("shingles")
                n = pc.binary_length(shingles).to_numpy() // 4
                hashes = np.frombuffer(b"".join(shingles.to_pylist()), dtype=np.uint32).astype(np.uint64)
                steps = _steps(_mixed(hashes), n, block.column("paths"), LATER_SAMPLE)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), steps], names=["doc_id", "steps"])

    return map_blocks(
        sets.select("doc_id", "shingles", "paths"), sample, "doc_id long, steps array<struct<path: long, next: long>>"
    )


def longer_paths(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Where the members of buckets go when each bucket is split on a further token: doc_id, path and next."""
    lists = written(members.groupBy("doc_id").agg(F.collect_list("bucket").alias("paths")), "paths-so-far")
    steps = sample_paths(sets.select("doc_id", "shingles").join(small_or_shuffled(lists), "doc_id"))
    return written(steps.select("doc_id", F.inline("steps")).distinct(), "longer-paths")


def alike_buckets(sets: DataFrame, members: DataFrame) -> DataFrame:
    """The buckets that splitting would not take apart: most of PROBED members would stay together.

    The probe only decides how a bucket is worked on; all of its members are
    compared either way.
    """
    by_hash = Window.partitionBy("bucket").orderBy(F.xxhash64("doc_id"), "doc_id")
    probe = written(members.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= PROBED).drop("nth"), "probe")
    together = longer_paths(sets, probe).groupBy("path", "next").agg(F.count("*").alias("n")).groupBy("path").agg(F.max("n").alias("most"))
    asked = probe.groupBy("bucket").agg(F.count("*").alias("n"))
    return written(asked.join(together, F.col("bucket") == F.col("path")).where(F.col("most") * 2 > F.col("n")).select("bucket"), "alike")


def buckets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Small buckets that hold, with probability RECALL, any two texts of SIMILARITY or more.

    Returns `same` and the shingles of all documents, and rows of bucket and
    doc_id (of the smallest with its set).  So many shingles are sampled that
    a pair at SIMILARITY shares one with probability RECALL.  A bucket over
    SPLIT_ABOVE is split on further tokens for as long as that tells its texts
    apart; when most of them stay together they are alike, and are left to be
    compared.
    """
    chosen = written(first_paths(docs), "paths")
    smallest = chosen.groupBy("same").agg(F.min("doc_id").alias("doc_id"))
    on_path = chosen.select("same", F.explode("steps.next").alias("bucket")).distinct()
    on_path = written(on_path.join(smallest, "same").select("bucket", "doc_id"), "buckets")
    leaves = []
    while True:
        sizes = on_path.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        leaves.append(on_path.join(sizes.where(F.col("n") <= SPLIT_ABOVE), "bucket").select("bucket", "doc_id"))
        large = written(sizes.where(F.col("n") > SPLIT_ABOVE), "large-buckets")
        if large.isEmpty():
            break
        inside = written(on_path.join(large, "bucket").select("bucket", "doc_id"), "in-large-buckets")
        alike = alike_buckets(chosen, inside)
        leaves.append(inside.join(alike, "bucket").select("bucket", "doc_id"))
        apart = longer_paths(chosen, inside.join(alike, "bucket", "left_anti"))
        on_path = apart.select(F.col("next").alias("bucket"), "doc_id").distinct()
    found = leaves[0]
    for more in leaves[1:]:
        found = found.unionByName(more)
    return chosen, written(one_of_equal(written(found, "found-members")), "bucket-members")


def one_of_equal(members: DataFrame) -> DataFrame:
    """Of buckets that hold the same documents, the members of one: a pair needs comparing only once.

    Close copies share most of their shingles, and so most of their buckets.
    """
    contents = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("b"), "doc_id")).alias("b"),
    )
    return members.join(contents.groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket")


def similar(sets: list[np.ndarray], rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of `rows`: the rows, and which sets are at least SIMILARITY like each of them.

    Counts common tokens exactly, as products of 0/1 matrices over a few
    thousand tokens at a time; tokens of a single set are left out.
    """
    n = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), n)
    tokens, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[code] > 1
    rank = np.cumsum(uses > 1) - 1
    of, code = of[common], rank[code[common]]
    order = np.argsort(code, kind="stable")
    of, code = of[order], code[order]
    width = int(np.clip(2**23 // max(len(sets), 1), 64, 4096))
    cuts = np.searchsorted(code, np.arange(0, (code[-1] + 1 if len(code) else 0) + width, width))
    height = int(np.clip(_PAIRS_AT_ONCE // max(len(sets), 1), 64, 1024))
    for at in range(0, len(rows), height):
        block = rows[at : at + height]
        place = np.full(len(sets), -1)
        place[block] = np.arange(len(block))
        shared = np.zeros((len(block), len(sets)), dtype=np.float32)
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            mine = place[of[a:b]]
            if not (mine >= 0).any():
                continue
            right = np.zeros((len(sets), width), dtype=np.float32)
            right[of[a:b], code[a:b] - k * width] = 1
            shared += right[block] @ right.T
        yield block, shared >= SIMILARITY * (n[block][:, None] + n[None, :] - shared) - 1e-3


def link(bucket: int, rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the documents of a bucket that they share no earlier bucket for.

    Returns for each linked document the number of documents it is linked to,
    and the first of those that the bucket connects it with.
    """
    sets = [np.frombuffer(s, dtype=np.uint32) for s in rows["shingles"]]
    dealt = rows["block"].to_numpy()
    across = dealt.min() != dealt.max()
    earlier = [set(b[b < bucket].tolist()) for b in rows["buckets"]]
    counts: dict[int, int] = {}
    for e in earlier:
        for b in e:
            counts[b] = counts.get(b, 0) + 1
    # most pairs of a dense bucket met in an earlier one; only documents outside of it need comparing with all
    seen_in = max(counts, key=counts.get, default=None)
    outside = np.array([seen_in not in e for e in earlier]) if seen_in is not None else np.ones(len(sets), dtype=bool)
    links, root = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    copies = rows["copies"].to_numpy()

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for block, alike in similar(sets, np.flatnonzero(outside)):
        for i, row in zip(block.tolist(), alike, strict=True):
            row[i] = False
            if across:
                row[dealt == dealt[i]] = False
            others = np.flatnonzero(row)
            if earlier[i]:
                others = others[[earlier[i].isdisjoint(earlier[j]) for j in others.tolist()]]
            links[i] += copies[others].sum()
            links[others[~outside[others]]] += copies[i]
            for j in {top(j) for j in others.tolist()} if len(others) < 50 else {top(int(j)) for j in np.unique(root[others])}:
                a, b = sorted((top(i), j))
                root[b] = a
    linked = np.flatnonzero(links)
    ids = rows["doc_id"].to_numpy()
    return pd.DataFrame({"doc_id": ids[linked], "other": ids[[top(i) for i in linked.tolist()]], "links": links[linked]})


def links_in_buckets(members: DataFrame) -> DataFrame:
    """Compare the documents of each part of a bucket; rows must arrive sorted by bucket and part.

    Documents of two blocks are only compared across them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
            own = rows[["bucket", "part"]]
            starts = np.flatnonzero((own != own.shift()).any(axis=1)).tolist()
            found = [link(int(rows["bucket"].iloc[a]), rows.iloc[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
            kept = rows.iloc[starts[-1] :] if starts else None
            if found:
                yield pa.RecordBatch.from_pandas(pd.concat(found), preserve_index=False, schema=_LINKS)
        if kept is not None and len(kept):
            yield pa.RecordBatch.from_pandas(link(int(kept["bucket"].iloc[0]), kept), preserve_index=False, schema=_LINKS)

    return map_blocks(members, compare, "doc_id long, other long, links long")


_LINKS = pa.schema([("doc_id", pa.int64()), ("other", pa.int64()), ("links", pa.int64())])


def dealt(rows: DataFrame, in_buckets: DataFrame) -> DataFrame:
    """Members of buckets with the block and the part (pair of blocks) they are compared in.

    A bucket of at most COMPARED_AT_ONCE documents is one part.
    """
    sizes = in_buckets.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > COMPARED_AT_ONCE)
    crowded = written(sizes.select("bucket", F.ceil(F.col("n") * 2 / COMPARED_AT_ONCE).alias("blocks")), "crowded-buckets")
    if crowded.isEmpty():
        return rows.withColumns({"block": F.lit(0).cast("long"), "part": F.lit(0).cast("long")})
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.least("block", other) * F.col("blocks") + F.greatest("block", other),
    )
    return (
        rows.join(small_or_shuffled(crowded), "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("block", block).withColumn("part", F.explode(pairs)).drop("blocks")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class and number of near-duplicates of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles is at least SIMILARITY; chains of links make a class.
    Returns doc_id, class_id (smallest doc_id of the class) and n_links (other
    documents linked to it, copies included).  Texts without words, and null
    ones, have no links and a class of their own.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    all_sets, in_buckets = buckets(docs.where(F.col("text").rlike(r"[\p{L}\p{N}]")))
    groups = written(all_sets.groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "sets")
    lists = in_buckets.groupBy("doc_id").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
    lists = lists.join(groups.select(F.col("first").alias("doc_id"), "copies"), "doc_id")
    sets = all_sets.select("doc_id", "shingles").join(lists.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    rows = sets.select(F.explode("buckets").alias("bucket"), "doc_id", "copies", "buckets", "shingles")
    parts = dealt(rows, in_buckets).repartition("bucket", "part").sortWithinPartitions("bucket", "part", "doc_id")
    links = written(links_in_buckets(parts), "links")
    classes = connected_components(links.select("doc_id", "other"))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    linked = groups.join(counts, F.col("first") == F.col("doc_id"), "left").drop("doc_id").join(
        classes, F.col("first") == F.col("node"), "left"
    ).select(
        "same", F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    of = all_sets.join(linked, "same").select(F.col("doc_id").alias("linked_id"), "class_id", "n_links").dropDuplicates(["linked_id"])
    return docs.select("doc_id").join(of, F.col("doc_id") == F.col("linked_id"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
