"""Token counts of every prefix of a text, kept so that no later question re-encodes it."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm.shared import map_blocks, text_blocks
from scoreline.llm.subwords import word_encoder


def with_prefix_counts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of every prefix of each text that ends at a space or at its end.

    The tokenizer must not join words across spaces (word-level BPE does not),
    so the count of a prefix is the count of the prefix one word shorter plus
    that of the word: one pass over the words fills the whole table, and each
    distinct word of a block is encoded once.

    Returns `key`, `n_bytes` (UTF-8) and `prefix_tokens`: entry i counts the
    tokens of the first i + 1 space-separated words.  A null text is an empty
    one: one empty word, no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, joins_spaces=False)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                texts = pc.fill_null(block.column("text"), "")
                per_text, codes, _, counts = encoder.words(texts)
                ends = np.cumsum(per_text)
                running = np.concatenate([[0], np.cumsum(counts[codes])])
                prefix = running[1:] - np.repeat(running[ends - per_text], per_text)
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("key"),
                        pc.cast(pc.binary_length(texts), pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(prefix.astype(np.int32))),
                    ],
                    names=[key, "n_bytes", "prefix_tokens"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return map_blocks(rows, count, f"`{key}` {kind}, n_bytes long, prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def words_within(prefix_tokens: Column, budget: int) -> Column:
    """Most leading words whose tokens fit the budget: where to truncate the text."""
    return F.size(F.filter(prefix_tokens, lambda n: n <= F.lit(budget))).cast("long")


def tokens_between(prefix_tokens: Column, first_word: int, last_word: int) -> Column:
    """Tokens of the words first_word to last_word, counted from 0, both included."""
    before = F.lit(0) if first_word == 0 else F.get(prefix_tokens, F.lit(first_word - 1))
    return (F.get(prefix_tokens, F.lit(last_word)) - before).cast("long")


def document_token_counts(docs: DataFrame, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds `limit` tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n = total_tokens(F.col("prefix_tokens"))
    return with_prefix_counts(docs, file).select(
        "doc_id", "n_bytes", n.alias("n_tokens"), (n > limit).alias("over_limit")
    )
