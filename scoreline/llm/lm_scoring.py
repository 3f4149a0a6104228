"""Language-model scores of documents."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.attention import AttentionModel
from scoreline.llm.attention_training import train
from scoreline.llm.language_id import held_out
from scoreline.llm.shared import SMALL_BLOCK_BYTES, map_blocks, text_blocks, written
from scoreline.llm.subwords import WordEncoder, gather, word_encoder

#: The end of a text, as a word: no text holds a space inside a word.
END_WORD = " "
#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT_WORDS = 262_144
_VOCABULARY, _END_ID = 50_257, 50_256
#: How the vocabulary writes the space before a word.
_SPACE_SIGN = "Ġ"
#: Least share of words spelled by the attention model in the probability of a word; the word counts have the rest.
LEAST_SPELLED = 0.05
#: Share of the counted part which heeds the counts alone, whatever the words before.
_UNMOVED = 0.1


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text of each word in order, its code, the distinct words and their hashes."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    coded = split.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    hashes = pd.util.hash_array(distinct, categorize=False).view(np.int64)
    return text[real], codes[real], distinct, hashes


END_HASH = int(pd.util.hash_array(np.array([END_WORD], dtype=object)).view(np.int64)[0])


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word, and the end, occurs in the texts: word (a 64-bit hash) and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                _, codes, _, hashes = _words(block.column("text"))
                n = np.bincount(codes, minlength=len(hashes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(hashes[n > 0], END_HASH)), pa.array(np.append(n[n > 0], len(block)))],
                    names=["word", "n"],
                )

    return map_blocks(docs.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Scorer:
    """The trained model and the counts of the most frequent words, sorted by hash."""

    model: AttentionModel
    words: np.ndarray
    counts: np.ndarray
    total: int
    #: Chance that the next word is a new one: the share of words that occurred once.
    new: float


def _subwords(
    encoder: WordEncoder, text: np.ndarray, codes: np.ndarray, distinct: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text with its end as a last word, the code of each, how many ids it has, and all ids in a row."""
    known, ids, lengths = encoder.encode_distinct([" " + w for w in distinct.tolist()] + ["<|endoftext|>"])
    n = np.bincount(text, minlength=texts) + 1
    word = np.full(n.sum(), len(distinct))
    inner = np.ones(len(word), dtype=bool)
    inner[np.cumsum(n) - 1] = False
    word[inner] = codes
    size = lengths[known[word]]
    return n, word, size, ids[gather((np.cumsum(lengths) - lengths)[known[word]], size)].astype(np.int64)


def learn(docs: DataFrame, tokenizer_file: str, counts: DataFrame) -> Scorer:
    """Train on the subword ids of all texts; `counts` are those of their words."""

    def encode(texts: pa.Array) -> np.ndarray:
        text, codes, distinct, _ = _words(texts)
        return _subwords(word_encoder(tokenizer_file, joins_spaces=False), text, codes, distinct, len(texts))[-1]

    kinds, least = 0, 1
    for row in counts.groupBy("n").agg(F.count("*").alias("kinds")).orderBy(F.desc("n")).toLocalIterator():
        kinds, least = kinds + row["kinds"], row["n"] + 1
        if kinds > FREQUENT_WORDS:
            break
    else:
        least = 1
    frequent = counts.where(F.col("n") >= least).toArrow().sort_by("word")
    if not frequent.num_rows:
        frequent = pa.table({"word": [END_HASH], "n": [0]})
    total, once = counts.agg(F.sum("n"), F.count_if(F.col("n") == 1)).first()
    total = total or 1
    tokenizer = word_encoder(tokenizer_file, joins_spaces=False).tokenizer
    opens = np.array([i == _END_ID or tokenizer.id_to_token(i).startswith(_SPACE_SIGN) for i in range(_VOCABULARY)])
    return Scorer(train(docs, encode, opens, _END_ID), frequent["word"].to_numpy(), frequent["n"].to_numpy(), total,
                  min(max(once / total, LEAST_SPELLED), 1 - LEAST_SPELLED))


def spelled_words(logs: np.ndarray, begins: np.ndarray, opening: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Log chance that a next word is spelled like each of the words, over all words that there could be.

    `logs` are those of all subword ids in a row, and `begins` of a word
    beginning at each; words open at `opening`, and those in `last` end a text.
    A word begins where one must, and ends where the next begins.
    """
    ended = np.append(begins[opening[1:]], 0)
    ended[last] = 0
    return np.add.reduceat(logs.astype(np.float64), opening) - begins[opening] + ended


def score_words(docs: DataFrame, scorer: Scorer, tokenizer_file: str) -> DataFrame:
    """Log10 probability of every text, and what the base score needs.

    The attention model says how likely the subword ids of a word are, and how
    much likelier than usual the words before make one of its kind; the latter
    is applied to its share of all counted words, and both are mixed.  Returns
    doc_id, n_tokens, score, n_known and base (sum of log10(count + 1)) over
    frequent words, and rare: for all other words the hash, what the counts
    are to be multiplied by, and the natural log of the part that needs no counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, encoder = shared.value, word_encoder(tokenizer_file, joins_spaces=False)
        for batch in batches:
            for block in text_blocks(batch, most=SMALL_BLOCK_BYTES):
                text, codes, distinct, hashes = _words(block.column("text"))
                n, word, size, flat = _subwords(encoder, text, codes, distinct, len(block))
                last = np.cumsum(n) - 1
                per_text = np.add.reduceat(size, last - n + 1)
                logs, lift, begins = scorer.model.log_probabilities(flat, per_text, _END_ID)
                opening = np.cumsum(size) - size
                # as a logarithm: long words are less likely than the smallest number above 0
                spelled = np.log(scorer.new) + spelled_words(logs, begins, opening, last)
                factor = (1 - scorer.new) * (_UNMOVED + (1 - _UNMOVED) * np.exp(lift[opening].astype(np.float64)))
                hashes = np.append(hashes, END_HASH)
                at = np.minimum(np.searchsorted(scorer.words, hashes), len(scorer.words) - 1)
                count = np.where(scorer.words[at] == hashes, scorer.counts[at], 0)
                starts = last - n + 1
                frequent = (count > 0)[word]
                counted = np.log(factor * np.maximum(count, 1)[word] / scorer.total)
                total = np.where(frequent, np.logaddexp(counted, spelled) / np.log(10), 0.0)
                rare = pa.StructArray.from_arrays(
                    [pa.array(hashes[word[~frequent]])] + [pa.array(x[~frequent]) for x in (factor.astype(np.float32), spelled)],
                    names=["word", "factor", "spelled"],
                )
                offsets = np.concatenate([[0], np.cumsum(np.add.reduceat((~frequent).astype(np.int64), starts))])
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"), pa.array(n), pa.array(np.add.reduceat(total, starts)),
                        pa.array(np.add.reduceat(frequent.astype(np.int64), starts)),
                        pa.array(np.add.reduceat(np.log10(count + 1.0)[word], starts)),
                        pa.ListArray.from_arrays(offsets.astype(np.int32), rare),
                    ],
                    names=["doc_id", "n_tokens", "score", "n_known", "base", "rare"],
                )

    return map_blocks(
        docs.select("doc_id", "text"), score,
        "doc_id long, n_tokens long, score double, n_known long, base double, "
        "rare array<struct<word: long, factor: float, spelled: double>>",
    )


def score_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every document, beside that of smoothed word counts.

    Documents whose id has a CRC-32 of 2 modulo 7 teach nothing.  Returns
    doc_id, held_out, n_tokens (words and the end), n_known (of them seen in
    training), train_tokens, base_score and score.  A null text is empty: only
    its end is scored.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    held = held_out(F.col("doc_id"), 7, 2)
    taught = docs.where(~held)
    counts = written(count_words(taught), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scored = written(score_words(docs, learn(taught, file, counts), file), "scored-words")
    n = F.coalesce("n", F.lit(0))
    counted, spelled = F.log(F.col("n") / F.lit(float(max(size[0], 1))) * F.col("factor")), F.col("spelled")
    both = F.greatest(counted, spelled) + F.log1p(F.exp(-F.abs(counted - spelled)))
    mixed = F.coalesce(both, spelled) / math.log(10)
    rare = (
        scored.select("doc_id", F.inline("rare")).join(counts, "word", "left").groupBy("doc_id")
        .agg(F.count("n").alias("more"), F.sum(F.log10(n + 1)).alias("more_base"), F.sum(mixed).alias("more_score"))
        .withColumnRenamed("doc_id", "rare_id")
    )
    return scored.drop("rare").join(rare, F.col("doc_id") == F.col("rare_id"), "left").select(
        "doc_id", held.alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(size[0]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(size[0] + size[1] + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
