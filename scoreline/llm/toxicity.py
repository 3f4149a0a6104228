"""Toxicity scores from a learned lexicon that also catches misspelled terms."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.language_id import held_out
from scoreline.llm.shared import map_blocks, sample_of_each, text_blocks, written

#: Terms of fewer letters than the first are whole words, all others the beginnings of words.
SHORTEST_TERM, LONGEST_TERM = 4, 12
#: Terms of fewer letters must be spelled right; longer ones may hold one error.
SHORTEST_MISSPELLED = 5
WINDOW = 6
_WORD = r"[\s.,;:!?()\[\]|]+"
_QUOTE = re.compile("[\"“”„«»‹›]")
#: Words that announce somebody else's words.
REPORTING = frozenset("said says quote quoted called wrote writes reported sagte schrieb dit écrit dijo escribió".split())


@dataclass
class Lexicon:
    """Terms in a trie, each standing for all words that begin with it; those under SHORTEST_TERM letters only for themselves."""

    terms: dict[str, float]
    trie: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        beginnings = sorted(t for t in self.terms if len(t) >= SHORTEST_TERM)
        for term in beginnings:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        # a word with at most one error has one half of the term unharmed, in place or one letter off
        halves = [re.escape(t) + "$" for t in sorted(self.terms) if len(t) < SHORTEST_TERM]
        for term in beginnings:
            cut = len(term) // 2
            halves += [re.escape(term[:cut]), f".{{{cut - 1},{cut + 1}}}{re.escape(term[cut:])}"]
        self.prefilter = "^(?:" + "|".join(halves) + ")" if halves else None

    def weight(self, term: str, errors: int) -> float:
        """What a find says: less when misspelled, and least when that may be another short word."""
        return self.terms[term] / (1 if not errors else 2 if len(term) > 6 else 4)

    def find(self, word: str) -> tuple[str, int] | None:
        """The term nearest to how a word begins, and its distance (0 or 1).

        Walks the trie with the states of the word's Levenshtein automaton: a
        row of distances between the path so far and each beginning of the word.
        """
        if len(word) < SHORTEST_TERM and word in self.terms:
            return word, 0
        best: tuple[str, int] | None = None
        stack = [(self.trie, [min(i, 2) for i in range(len(word) + 1)])]
        while stack:
            node, row = stack.pop()
            for letter, child in node.items():
                if letter == "":
                    errors = min(row)
                    if errors <= (len(child) >= SHORTEST_MISSPELLED) and (best is None or errors < best[1]):
                        best = child, errors
                    continue
                new = [row[0] + 1]
                for i, other in enumerate(word):
                    new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (letter != other)))
                if min(new) <= 1:
                    stack.append((child, new))
        return best


def in_quotation(words: list[str], at: int) -> bool:
    """Whether the words around a term mark it as quoted: quotation marks on both sides, or a reporting word before."""
    before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
    own = len(_QUOTE.findall(words[at]))
    opened, closed = any(map(_QUOTE.search, before)), any(map(_QUOTE.search, after))
    return own > 1 or (own and (opened or closed)) or (opened and closed) or not REPORTING.isdisjoint(before)


def evidence(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """What each text says in terms of the lexicon: doc_id, abuse and quoted.

    Each sums the weights of the terms found, less for misspelled ones; terms
    inside a quotation count towards `quoted`.  Whole texts are read; a null
    text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, known = shared.value, {}
        for batch in batches:
            for block in text_blocks(batch):
                split = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(block.column("text"), "")), _WORD)
                coded = split.flatten().dictionary_encode()
                distinct = coded.dictionary
                bare = pc.utf8_trim(distinct, "\"'“”„«»‹›*-_")
                weights = np.zeros(len(distinct))
                if lexicon.prefilter:
                    for i in np.flatnonzero(pc.match_substring_regex(bare, lexicon.prefilter)):
                        word = bare[int(i)].as_py()
                        if word not in known:
                            hit = lexicon.find(word)
                            known[word] = lexicon.weight(*hit) if hit else 0.0
                        weights[i] = known[word]
                codes = coded.indices.to_numpy()
                n = pc.list_value_length(split).to_numpy()
                ends = np.cumsum(n)
                hits = np.flatnonzero(weights[codes])
                of = np.searchsorted(ends, hits, side="right")
                abuse, quoted = np.zeros(len(n)), np.zeros(len(n))
                for at, doc in zip(hits.tolist(), of.tolist(), strict=True):
                    low, high = max(at - WINDOW, int(ends[doc] - n[doc])), min(at + WINDOW + 1, int(ends[doc]))
                    around = [distinct[int(c)].as_py() for c in codes[low:high]]
                    (quoted if in_quotation(around, at - low) else abuse)[doc] += weights[codes[at]]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(abuse), pa.array(quoted)], names=["doc_id", "abuse", "quoted"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_blocks(docs.select("doc_id", "text"), weigh, f"doc_id {kind}, abuse double, quoted double")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """At most `per_label` labelled texts of either label, chosen by a hash of their id.

    An id that has both labels teaches nothing; of several texts with one id, the first in order does.
    """
    clear = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where(F.col("toxic") == F.col("most")).drop("most")
    )
    ids = sample_of_each(clear, "toxic", per_label, "doc_id")
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(ids), "doc_id")
    return texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def learn_terms(sample: DataFrame, clean_weight: float) -> dict[str, float]:
    """Short words and beginnings of words that mark toxic texts, with the log odds of each.

    Counts in how many texts each beginning of SHORTEST_TERM to LONGEST_TERM
    letters, and each shorter word as a whole, occurs; texts with the same smallest word hash, as copies have,
    count once.  A term must be so frequent in toxic texts that chance does
    not explain it among all candidates, and of nested terms the longest that
    keeps nearly all occurrences stays.
    """
    words = F.array_distinct(F.split(F.lower("text"), _WORD))
    texts = sample.select("toxic", words.alias("words")).withColumn(
        "like", F.array_min(F.transform("words", lambda w: F.xxhash64(w)))
    )
    starts = F.transform(F.sequence(F.lit(SHORTEST_TERM), F.lit(LONGEST_TERM)), lambda n: F.substring("word", F.lit(1), n))
    found = (
        texts.select("toxic", "like", F.explode("words").alias("word"))
        .where((F.length("word") >= SHORTEST_TERM) | F.col("word").rlike(r"\p{L}"))
        .select("toxic", "like", F.explode(F.array_distinct(starts)).alias("term"))
        .groupBy("term", "toxic", "like").agg(F.lit(1).alias("one"))
        .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where((F.col("bad") >= 4) & (F.col("bad") > 4 * clean_weight * F.col("good")))
    )
    toxic, clean = (texts.where(F.col("toxic") == x).select("like").distinct().count() for x in (1, 0))
    share = max(toxic, 1) / (max(toxic, 1) + max(clean, 1))
    needed = (math.log(1e6)) / -math.log(share)
    rows = {r["term"]: (r["bad"], r["good"]) for r in found.where(F.col("bad") >= needed).collect()}
    terms: dict[str, float] = {}
    for term in sorted(rows, key=len):
        if any(term[:n] in rows for n in range(SHORTEST_TERM, len(term))):
            continue
        while len(term) >= SHORTEST_TERM and (longer := [t for t in rows if len(t) == len(term) + 1 and t.startswith(term) and rows[t][0] >= 0.95 * rows[term][0]]):
            term = longer[0]
        bad, good = rows[term]
        terms[term] = math.log((bad + 0.5) / (clean_weight * good + 0.5))
    return terms


def fit_weights(rows: list[tuple[float, float, int]], clean_weight: float) -> np.ndarray:
    """Logistic regression on (abuse, quoted), by Newton's method with a small penalty."""
    x = np.array([[1.0, math.log1p(a), math.log1p(q)] for a, q, _ in rows]).reshape(-1, 3)
    y = np.array([t for *_, t in rows], dtype=float)
    # until quotations are seen in the labels, one speaks for a fifth of an outright use
    prior, penalty = np.array([-2.0, 2.0, 0.4]), np.diag([0.01, 0.1, 1.0])
    weight, b = np.where(y == 1, 1.0, clean_weight), prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - penalty @ (b - prior)
        step = np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + penalty, gradient)
        b = b + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return b


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> DataFrame:
    """Probability that each text is toxic, learned from the `toxic` labels (0 or 1) of some.

    Lexicon and weights come from at most `per_label` labelled texts of either
    label.  Returns doc_id and score for every row of `docs`; without labels
    nothing marks a text and all get the same low score.
    """
    sample = written(labelled_sample(docs, labels, per_label), "toxicity-sample")
    taken = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    there = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean_weight = (there.get(0, 1) / taken.get(0, 1)) / (there.get(1, 1) / taken.get(1, 1))
    lexicon = Lexicon(learn_terms(sample, clean_weight))
    seen = evidence(sample, lexicon).join(sample.select("doc_id", "toxic"), "doc_id")
    b = fit_weights([(r["abuse"], r["quoted"], r["toxic"]) for r in seen.collect()], clean_weight)
    logit = F.lit(float(b[0])) + F.lit(float(b[1])) * F.log1p("abuse") + F.lit(float(b[2])) * F.log1p("quoted")
    return evidence(docs, lexicon).select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document; labels of one in four teach nothing, to measure accuracy on."""
    scored = score_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
