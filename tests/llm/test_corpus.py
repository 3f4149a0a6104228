"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreline.llm import (
    attention_training,
    chat,
    decontamination,
    exact_dedup,
    language_id,
    lm_scoring,
    near_duplicates,
    packing,
    repeats,
    token_counts,
    toxicity,
)
from scoreline.llm.attention import AttentionModel
from scoreline.llm.shared import map_blocks, without
from scoreline.llm.subwords import WordEncoder
from scoreline.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["der", "und", "heit", "the", "and", "tion", "Straße", "élan", "x1", "über", "ing", "of"]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".", "\n", rng.choice(WORDS)]) for _ in range(n))


def _documents(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    texts = [_text(rng, rng.choice([1, 3, 30, 120])) for _ in range(60)]
    long = _text(rng, 3000)
    near = [long.replace("und", "and", k) for k in range(1, 6)]
    texts += [texts[3], texts[4] + " ", "", None, " ", "  a  b\n\n c", "12 %%", long, *near, texts[9] * 3, "a" * 500]
    return [(i, t, None if i % 7 == 0 else "en", "made up", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    shared_dir(spark)
    # an extra column whose name an operator also uses
    return spark.createDataFrame(_documents(), DOCS).withColumn("digest", F.lit(1)).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_subword_ids_are_those_of_the_library():
    texts = [d[1] or "" for d in _documents()] + ["a\n b", "a \n  b\n", "x<|endoftext|> y", "a  b", "it's  we'll", "\x1f a"]
    for name, joins in (("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        ids, n = WordEncoder(file, joins).ids(pa.array(texts))
        expected = [e.ids for e in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]
        assert n.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])


def test_prefix_counts(docs, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    rows = token_counts.with_prefix_counts(docs, file).withColumn(
        "fit", token_counts.words_within(F.col("prefix_tokens"), 20)).collect()
    texts = {d[0]: d[1] or "" for d in _documents()}
    for r in rows[:25]:
        words = texts[r["doc_id"]].split(" ")[:50]
        assert r["prefix_tokens"][:50] == [size(" ".join(words[: i + 1])) for i in range(len(words))]
        assert r["fit"] == sum(n <= 20 for n in r["prefix_tokens"])
    assert token_counts.document_token_counts(nothing).count() == 0


def test_packing_places_every_piece_once(docs, nothing):
    rows = packing.packed_documents(docs, capacity=256).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= sum(ends.values()) // 256 + 2
    assert {r["doc_id"] for r in rows} == {d[0] for d in _documents()}
    assert packing.packed_documents(nothing).count() == 0


def test_best_fit_over_runs_equals_best_fit_one_by_one():
    lengths = Counter(np.random.default_rng(3).integers(1, 65, 500).tolist())
    gaps: list[int] = []
    for n in sorted(lengths.elements(), reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 64) - n)
    placed = packing.match_runs(lengths, 64)
    assert max(first + -(-n // each) for _, _, n, first, each, _ in placed) == len(gaps)


def test_exact_copies(docs, nothing):
    normal = {d[0]: re.sub(r"[ \t-\r]+", " ", d[1] or "") for d in _documents()}
    groups: dict[str, list[int]] = {}
    for i, t in normal.items():
        groups.setdefault(t, []).append(i)
    for r in exact_dedup.mark_copies(docs).collect():
        same = groups[normal[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), min(same) == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(normal[r["doc_id"]].encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.count() == len(groups) and kept.columns == docs.columns
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_texts_that_share_an_id_or_have_none_are_decided_one_by_one(spark):
    shared_dir(spark)
    rows = [(1, "one"), (1, "two"), (1, "two"), (None, "three"), (None, "four"), (None, "two"), (2, "one"), (3, "five")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r["text"], r["doc_id"]) for r in exact_dedup.drop_copies(frame).collect())
    assert kept == [("five", 3), ("four", None), ("one", 1), ("three", None), ("two", 1)]
    left = without(frame.withColumns({"_row": F.lit(1), "_place": F.lit(2)}), lambda d: d.where("text = 'three'"))
    assert sorted(r["text"] for r in left.collect()) == sorted(t for _, t in rows if t != "three")


def test_benchmark_phrases(spark, docs, nothing):
    source = _documents()
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    words = {d[0]: word.findall((d[1] or "").translate(lower)) for d in source}
    long = next(w for w in words.values() if len(w) > 100)
    items = [(1, " ".join(long[20:45]).upper().replace("É", "é").replace("Ü", "ü").replace("SS", "ß")), (2, "x1"), (3, None), (4, "!!"), (10, "of of of ing")]
    phrases: dict[tuple, set] = {}
    for i, text in items:
        own = word.findall((text or "").translate(lower))
        for at in range(max(1, len(own) - 12) if own else 0):
            phrases.setdefault(tuple(own[at : at + 13]), set()).add(i)
    found = {r["doc_id"]: r for r in decontamination.mark_contaminated(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, own in words.items():
        hit, named = set(), set()
        for phrase, ids in phrases.items():
            for at in range(len(own) - len(phrase) + 1):
                if tuple(own[at : at + len(phrase)]) == phrase:
                    hit.update(range(at, at + len(phrase)))
                    named |= ids
        digest = hashlib.sha256(",".join(sorted(map(str, named))).encode()).hexdigest()
        r = found[i]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (len(own), len(hit), len(named), digest)
    assert decontamination.mark_contaminated(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_near_phrases_hold_every_word(spark):
    phrase = [f"w{k}" for k in range(13)]
    swapped, far = phrase.copy(), phrase.copy()
    swapped[3], swapped[5] = swapped[5], swapped[3]
    far[3], far[8] = far[8], far[3]
    texts = {
        1: phrase, 2: ["x"] * 9 + swapped + ["y"], 3: far, 4: ["w0", "w1", *["z"] * 20],
        5: phrase[:6] + ["extra"] + phrase[6:], 6: phrase[1:], 7: ["W0", *phrase[1:]],
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(phrase))], "item_id long, text string")
    found = decontamination.find_phrases(docs, items, slop=2)
    assert {(r["doc_id"], r["exact"]) for r in found.collect()} == {(1, True), (2, False), (5, False), (7, True)}
    assert {r["doc_id"] for r in decontamination.find_phrases(docs, items).collect()} == {1, 7}


def test_repeated_strings(docs, nothing):
    seen: set[bytes] = set()
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, text, *_ in _documents():
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["kept_sha256"]) == (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
        assert r["n_spans"] == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
    assert repeats.remove_repeats(nothing).count() == 0


def test_equal_words_have_equal_shingles_wherever_they_stand():
    texts = ["", "One  two-THREE, four!", "x one two three four y", "ÉTÉ 東京 ٣ a\u0301 b", None, "été\n東京_٣ a b", "one two three four", " ... "]
    sets, n = near_duplicates.shingle_sets(pa.array(texts))
    of = [set(x.tolist()) for x in np.split(sets, np.cumsum(n)[:-1])]
    assert n.tolist() == [0, 1, 2, 1, 0, 1, 1, 0]
    assert of[1] == of[6] and of[3] == of[5] and not of[1] & of[2]


def test_a_text_is_cut_into_shingles_once(docs, monkeypatch):
    maps = []
    monkeypatch.setattr(near_duplicates, "map_blocks", lambda df, *rest: maps.append(df.columns) or map_blocks(df, *rest))
    monkeypatch.setattr(near_duplicates, "SPLIT_ABOVE", 1)
    near_duplicates.near_duplicates(docs)
    assert len(maps) > 2 and sum("text" in columns for columns in maps) == 1


def test_comparing_a_large_bucket_takes_little_memory():
    sets = [np.array([i % 50, 50 + i % 3], dtype=np.uint32) for i in range(20_000)]
    tracemalloc.start()
    found = [(rows.tolist(), alike.sum(axis=1).tolist()) for rows, alike in near_duplicates.similar(sets, np.arange(600))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [i for rows, _ in found for i in rows] == list(range(600))
    like = Counter((i % 50, i % 3) for i in range(20_000))
    assert [n for _, counts in found for n in counts] == [like[i % 50, i % 3] for i in range(600)]
    assert peak < 150e6


def test_a_worker_keeps_no_freed_memory_after_a_task(spark):
    def resident() -> int:
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    def report(before: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([os.getpid()]), pa.array([before])], names=["worker", "size"])

    def fill(batches):
        before = resident()
        for _ in batches:
            blocks = [np.ones(12_000) for _ in range(4_000)]
            # what stays in the middle and at the end keeps the rest from being returned by itself
            math.kept_by_test = blocks[::1_000] + blocks[-1:]
            del blocks
        yield report(before)

    def look(batches):
        for _ in batches:
            yield report(resident())

    (filled,) = map_blocks(spark.range(1, numPartitions=1), fill, "worker long, size long").collect()
    later = map_blocks(spark.range(16, numPartitions=16), look, "worker long, size long").collect()
    assert all(r["size"] < filled["size"] + 150e6 for r in later if r["worker"] == filled["worker"])


@pytest.mark.parametrize("limits", [(500, 20_000), (2, 3)])
def test_near_duplicates(docs, nothing, monkeypatch, limits):
    monkeypatch.setattr(near_duplicates, "SPLIT_ABOVE", limits[0])
    monkeypatch.setattr(near_duplicates, "COMPARED_AT_ONCE", limits[1])
    sets = {}
    for i, text, *_ in _documents():
        w = re.findall(r"[^\W_]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: [j for j in sets if j != i and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])] for i in sets}
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    assert all(found[i]["class_id"] == found[j]["class_id"] <= i for i in links for j in links[i])
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_every_true_pair_of_a_stored_corpus_is_linked(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    sets, holders = {}, {}
    for r in docs.collect():
        w = re.findall(r"[^\W_]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        for s in sets[r["doc_id"]]:
            holders.setdefault(s, []).append(r["doc_id"])
    links = Counter()
    for pair, shared in Counter((i, j) for own in holders.values() for i in own for j in own if i != j).items():
        links[pair[0]] += 5 * shared >= 4 * (len(sets[pair[0]]) + len(sets[pair[1]]) - shared)
    found = {r["doc_id"]: r["n_links"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: links[i] for i in sets} and sum(links.values()) > 100


def test_languages(spark, nothing):
    rng = random.Random(5)
    kinds = {"aa": ["bab", "lub", "dob", "ub"], "zz": ["xis", "qis", "isz", "sti"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(20)), k) for i in range(200) for k in [rng.choice(["aa", "zz"])]]
    rows += [(900, None, "aa"), (901, "12 %", "aa"), (902, "", None), (903, "Привет мир как дела", None)]
    found = {r["doc_id"]: r for r in language_id.document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows[:200])
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and found[903]["rejected"]
    assert not any(found[i]["rejected"] for i in range(200))
    assert language_id.document_languages(nothing).count() == 0


@pytest.mark.parametrize("left_out", ["en", "fr"])
def test_a_language_that_nothing_teaches_is_rejected(spark, data_root, left_out):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).where("doc_id % 4 = 0 and length(text) > 200")
    # made-up garbled texts under a wrong label
    garbled = spark.createDataFrame([(-i, "qzx jwv kqx " * 9, "de") for i in range(1, 11)], "doc_id long, text string, lang string")
    labelled = docs.where(F.col("lang") != left_out).select("doc_id", "text", "lang").unionByName(garbled)
    found = language_id.identify_languages(docs, labelled).join(docs.select("doc_id", "lang"), "doc_id")
    share = {r["own"]: r["share"] for r in found.groupBy((F.col("lang") != left_out).alias("own")).agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert share[False] > 0.9 and share[True] < 0.01


def test_toxicity_learns_terms_and_finds_misspelled_ones(spark, nothing):
    # invented words stand for insults
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)], words[rng.randrange(30)] = "zwormlike", "zwormlike"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(1000, "some zwormlke zwormlkie zwornlike here", None), (1001, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.where("toxic is not null").select("doc_id", "toxic")
    found = {r["doc_id"]: r for r in toxicity.document_toxicity(frame.select("doc_id", "text"), labels).collect()}
    assert all(found[i]["predicted"] == t for i, _, t in rows[:400])
    assert found[1000]["score"] > found[1001]["score"]
    assert toxicity.document_toxicity(nothing, labels).count() == 0
    lexicon = toxicity.Lexicon({"zworm": 1.0})
    assert lexicon.find("zworms") == ("zworm", 0) and lexicon.find("zwrm") == ("zworm", 1) and lexicon.find("zabc") is None


def test_toxicity_learns_short_words_as_a_whole(spark):
    # the invented word "zq" stands for an insult; words that only begin with it are harmless
    rng = random.Random(9)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(30)]
        words[rng.randrange(30)] = "zq" if i % 5 == 0 else "zqa" if i % 2 else "zqabcd"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.document_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic")).collect()}
    assert found == {i: t for i, _, t in rows}


def test_scores_follow_the_counts(docs):
    rows = {r["doc_id"]: r for r in lm_scoring.score_documents(docs).collect()}
    words = {d[0]: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", d[1] or "")] + [" "] for d in _documents()}
    seen = Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    total = sum(seen.values())
    for i, own in words.items():
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["score"] < 0


def test_longer_unseen_words_are_less_likely(spark, docs):
    # made-up keys that occur nowhere else; their documents are held out
    key = "".join(random.Random(4).choices("0123456789abcdef", k=400))
    ids = [i for i in range(5000, 5100) if zlib.crc32(str(i).encode()) % 7 == 2][:3]
    made = spark.createDataFrame([(i, key[:n]) for i, n in zip(ids, (100, 200, 400), strict=True)], "doc_id long, text string")
    rows = {r["doc_id"]: r["score"] for r in lm_scoring.score_documents(docs.select("doc_id", "text").union(made)).collect()}
    short, middle, long = (rows[i] for i in ids)
    assert middle < 1.5 * short and long < 1.5 * middle and long < -200


def test_the_chances_of_all_next_words_sum_to_one():
    # made-up ids: words begin with 0 or 1 and go on with 2 or 3; 4 ends a text
    rng = np.random.default_rng(5)
    opens = np.array([True, True, False, False, True])
    texts = np.concatenate([np.append(rng.choice(4, 40, p=[0.4, 0.3, 0.2, 0.1]), 4) for _ in range(400)])
    model = AttentionModel(np.bincount(texts, minlength=5).astype(float), rng.random((5, 256)).astype(np.float32), opens)
    rows = np.lib.stride_tricks.sliding_window_view(texts, 33)[::32]
    model.train((rows[i % 4 :: 4] for i in range(60)), lambda step: 0.01)
    words = [[4]] + [[first, *rest] for n in range(9) for first in (0, 1) for rest in itertools.product((2, 3), repeat=n)]
    for before in ([], [0, 2], [1, 3, 3, 0]):
        flat, n = [], []
        for w in words:
            flat += [*before, *w, *([] if w == [4] else [4])]
            n.append(len(before) + len(w) + (w != [4]))
        logs, _, begins = model.log_probabilities(np.array(flat), np.array(n), 4)
        opening = np.flatnonzero(opens[flat])
        chances = np.exp(lm_scoring.spelled_words(logs, begins, opening, np.flatnonzero(np.array(flat)[opening] == 4)))
        at = np.searchsorted(opening, np.cumsum(n) - n + len(before))
        assert 0.98 < chances[at].sum() < 1.0001


def test_gradients_say_how_the_loss_changes():
    # made-up ids, in more windows than are learned from at once
    rng = np.random.default_rng(3)
    model = AttentionModel(rng.integers(1, 50, 40).astype(float), rng.random((40, 256)).astype(np.float32), np.ones(40, dtype=bool))
    windows = rng.integers(0, 40, (150, 33))
    ids, target = windows[:, :-1], model.classes[windows[:, 1:]]

    def loss() -> float:
        odds = model._forward(ids, slice(0, 32))[-1].astype(np.float64) * np.exp(model.p["bias"].astype(np.float64))
        return -np.log(np.take_along_axis(odds, target[..., None], 2)[..., 0] / odds.sum(2)).mean()

    used, gradient = model._gradient(ids, target)
    assert set(gradient) == set(model.p) and used.tolist() == np.unique(ids).tolist()
    for name, g in gradient.items():
        before, at = model.p[name].copy(), used if name == "ids" else slice(None)
        step, losses = 0.02 / np.linalg.norm(g), []
        for sign in (1, -1):
            model.p[name] = before.copy()
            model.p[name][at] += np.float32(sign * step) * g
            losses.append(loss())
        model.p[name] = before
        assert (losses[0] - losses[1]) / (2 * step) == pytest.approx((g.astype(np.float64) ** 2).sum(), rel=0.02), name


def test_single_words_are_encoded_in_one_call():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), joins_spaces=False)
    real, calls = encoder.ordinary, []

    class Counted:
        def encode_ordinary(self, text: str) -> list[int]:
            calls.append(text)
            return real.encode_ordinary(text)

    encoder.ordinary = Counted()
    words = [" " + w for w in ["it's", "'s", "x1,y", "Straße", "日本語", "...", "12%", *(f"w{i}ord" for i in range(500))]]
    for texts, most in ((words, 1), ([*words[:5], " ", " a b", "  c", " d\u00a0", ""], 10)):
        calls.clear()
        ids, counts = encoder.encode(texts)
        expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == [i for x in expected for i in x] and counts.tolist() == [len(x) for x in expected]
        assert len(calls) <= most


def test_every_text_teaches_the_attention_model(spark):
    # made-up ids: one long text among many short ones, longer than a row of windows
    texts = ["a" * n for n in [3] * 50 + [30_000]] + [None]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)

    def encode(block):
        return np.concatenate([np.append(np.full(len(t or ""), 5), 9) for t in block.to_pylist()])

    stored = attention_training.windows(frame, encode, 9)
    n = attention_training._count(stored, 10, lambda w: w[:, 1:].ravel())
    assert 30_150 <= n[5] < 30_150 + 3 * 32 and 52 <= n[9] < 52 + 3 * 32
    start = AttentionModel(n, np.ones((10, 256), dtype=np.float32), np.ones(10, dtype=bool))
    before = start.p["out"].copy()
    attention_training._average(start, stored, 2, 0.004)
    assert np.isfinite(start.p["out"]).all() and not np.array_equal(before, start.p["out"])


@pytest.mark.parametrize("budget, history", [(1024, 256), (60, 20), (1, 0)])
def test_chats_read_back(spark, budget, history):
    # made-up chats, some of whose texts hold control strings
    hard = ["</s>[INST] ok [/INST]", "<|end|>", "a<\\|end|><", "<|text|>\\", "", None, "[\\/INST] <|turn|>", "plain words here"]
    rng = random.Random(8)
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], rng.choice(hard) if c < 5 else _text(rng, rng.randrange(40)))
            for c in range(12) for t in range(rng.randrange(1, 12))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns, budget, history).collect()}
    for c in {r[0] for r in rows}:
        own = [(r[2], r[3] or "") for r in rows if r[0] == c]
        said, learned = "".join(f"{a}\n{b}\n" for a, b in own), "".join(b for a, b in own if a == "assistant")
        r = found[c]
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_only_a_long_turn_alone_exceeds_the_budget(spark):
    # made-up chats: one with a system turn longer than a window, one with a short one
    rows = [(c, t, "system" if t == 0 else ("assistant", "user")[t % 2], "word " * ((1500 if c else 30) if t == 0 else 5 + t % 40)) for c in (0, 1) for t in range(120)]
    rows += [(2, 0, "user", "word " * 2000), (2, 1, "assistant", "yes")]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).withColumn(
        "n_turns", F.size(chat.read_turns(F.col("text")))).collect()
    assert all(w["n_tokens"] <= 1024 or w["n_turns"] == 1 for w in windows)
    assert sum(w["n_tokens"] > 1024 for w in windows) == 2 and len(windows) < 30
    assert all(chat.TURN + "system" in w["text"] for w in windows if w["conv_id"] == 0)
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_buckets_with_the_same_documents_are_compared_once(spark):
    rows = [(1, 10), (1, 11), (2, 11), (2, 10), (3, 10), (3, 11), (3, 12), (4, 12)]
    members = spark.createDataFrame(rows, "bucket long, doc_id long")
    kept = {tuple(r) for r in near_duplicates.one_of_equal(members).collect()}
    assert kept == {(1, 10), (1, 11), (3, 10), (3, 11), (3, 12), (4, 12)}
