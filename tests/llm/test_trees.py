"""Numbering, the tree of shared beginnings and the manifest against versions that hold everything in memory."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scoreline.llm import conversation_trie
from scoreline.llm.conversation_trie import placed_turns, prefix_trie
from scoreline.llm.manifest import verified_documents
from scoreline.llm.numbering import numbered
from scoreline.session import shared_dir


@pytest.fixture(scope="module", autouse=True)
def shared(spark):
    shared_dir(spark)


def test_numbers_go_on_over_all_tasks(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", None, "b", "b", "b", "b", "b", "b", "c"]), k) for k in range(3000)]
    found = numbered(spark.createDataFrame(rows, "kind string, value long").repartition(7), "kind", "value").collect()
    expected, n = set(), Counter()
    for kind, value in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        n[kind] += 1
        expected.add((kind, value, n[kind]))
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    kids = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += kids[k] == 0
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].encode()) if k else 0
    return {
        (min(m), len(k), min(members[k[:-1]]) if k else None, len(m), kids[k], leaves[k], saved[k],
         sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(k)))).encode()).hexdigest())
        for k, m in members.items()
    }


@pytest.mark.parametrize("block", [2, 64])
def test_tree_of_shared_beginnings(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    # made-up turns of few kinds, so that conversations begin alike; one is long, some are equal
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["é", "no"])) for c in range(40) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", str(t // 3)) for c, n in ((50, 150), (51, 150), (52, 90)) for t in range(n)]
    rows += [(60, None, "user", "first"), (60, 1, "user", None), (60, 1, "user", "tie"), (None, 1, "user", "of no conversation")]
    turns = placed_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("block", F.lit(0)))
    conversations = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            conversations[c].append((role or "", text or ""))
    conversations[70] = []
    empty = spark.createDataFrame([(70, None, None, None)], turns.schema)
    found = prefix_trie(turns.unionByName(empty)).collect()
    assert {tuple(r) for r in found} == _trie(conversations) and len(found) == len(_trie(conversations))
    assert prefix_trie(turns.limit(0)).count() == 0


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _folded(nodes: list[str]) -> tuple[str, list[list]]:
    ways, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[a : a + 8] for a in range(0, len(nodes), 8)]
        for r, run in enumerate(runs):
            for k in range(len(run)):
                for i in under[8 * r + k]:
                    ways[i].append((run[:k], run[k + 1 :]))
        nodes, under = [_hash(*run) for run in runs], [sum(under[a : a + 8], []) for a in range(0, len(under), 8)]
    return nodes[0], ways


def _manifest(rows: list[tuple]) -> set[tuple]:
    def leaf(row, text):
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])

    languages = defaultdict(list)
    for row in rows:
        languages[row[2]].append(row)
    ordered = sorted(languages, key=lambda k: (k is not None, (k or "").encode()))
    trees = {}
    for k in ordered:
        languages[k].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees[k] = _folded([leaf(r, r[4]) for r in languages[k]])
    root, above = _folded([trees[k][0] for k in ordered])
    found = set()
    for k, top in zip(ordered, above, strict=True):
        for row, way in zip(languages[k], trees[k][1], strict=True):
            now = leaf(row, row[5])
            for before, after in way + top:
                now = _hash(*before, now, *after)
            proof = _hash(*[x for before, after in way + top for x in before + after])
            found.add((row[0], leaf(row, row[4]), trees[k][0], root, proof, now, now == root))
    return found


def test_changed_documents_fail_against_the_manifest(spark):
    rng = random.Random(4)
    # made-up documents: one language with more than a block, one with a single row, ids that repeat or are missing
    kinds = ["en"] * 60 + ["é", None, "zz"]
    rows = []
    for i in range(900):
        text = rng.choice(["Some Text", "", None, "x" * 40]) and f"{rng.random()} É"
        rows.append((i, "made up", rng.choice(kinds), rng.choice([None, 5]), text, text if zlib.crc32(b"%d" % i) % 3 else "changed"))
    rows += [(5, None, "en", 1, "again", None), (None, "made up", "en", 1, "no id", "no id"), (1000, "made up", "alone", 1, "a", "b")]
    schema = "doc_id long, source string, lang string, n_chars long, text string, now string"
    docs = spark.createDataFrame(rows, schema).withColumn("tree", F.lit("clash")).repartition(5)
    found = verified_documents(docs, "now").collect()
    assert {tuple(r)[:-1] for r in found} == _manifest(rows) and len(found) == len(rows)
    # a version copies its leaf and one node for each level, and nothing else
    assert all((r["copied"] is None) == r["verified"] and (r["verified"] or r["copied"][-1] == r["folded_root"]) for r in found)
    assert verified_documents(docs.limit(0), "now").count() == 0
