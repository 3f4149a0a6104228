"""Exact subword encoding of Arrow text columns, one library call per distinct word.

Texts repeat their words, so a block of texts is split at spaces, its distinct
words are encoded once by the tokenizer library, and the ids of the texts are
gathered from them.  Texts in which a space follows other white space, where
some tokenizers join the two, are encoded whole.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

_SPACE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
#: How byte-level vocabularies with ranks split texts.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODE_AT_ONCE = 5_000
#: Words whose ids a worker keeps for later blocks; the rest are encoded again in each block.
KEPT_WORDS = 400_000


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges [start, start + length)."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, dtype=np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


@functools.cache
def word_encoder(tokenizer_file: str, joins_spaces: bool) -> WordEncoder:
    """The encoder of this worker, with the words that it has kept from earlier tasks."""
    return WordEncoder(tokenizer_file, joins_spaces)


def _same_ranks(tokenizer_file: str) -> tiktoken.Encoding | None:
    """A faster encoder of ordinary words, where the file's ranks lie beside it under the same name."""
    ranks = os.path.splitext(tokenizer_file)[0] + ".tiktoken"
    if not os.path.exists(ranks):
        return None
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=table, special_tokens={})


class WordEncoder:
    """Encodes whole texts to the ids that the tokenizer library gives them.

    `joins_spaces` says that the tokenizer attaches spaces to words, so that a
    word is encoded with the space before it.
    """

    def __init__(self, tokenizer_file: str, joins_spaces: bool):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.joins_spaces = joins_spaces
        self.ordinary = _same_ranks(tokenizer_file)
        if self.ordinary:
            #: Whether the text of each id begins with a space.
            self.spaced = np.zeros(self.ordinary.n_vocab, dtype=bool)
            self.spaced[[self.ordinary.encode_single_token(t) for t in self.ordinary.token_byte_values() if t.startswith(b" ")]] = True
        self.kept: dict[str, int] = {}
        self.kept_ids, self.kept_counts = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        ids, counts = [np.zeros(0, dtype=np.uint32)], []
        for at in range(0, len(texts), _ENCODE_AT_ONCE):
            part = texts[at : at + _ENCODE_AT_ONCE]
            if self.ordinary and not any("<|" in t for t in part):
                joined = "".join(part)
                if joined.split() == [t[1:] for t in part]:
                    # single words, each after a space: encoded in one call, a word begins where an id holds a space
                    flat = np.array(self.ordinary.encode_ordinary(joined), dtype=np.uint32)
                    counts += np.diff(np.append(np.flatnonzero(self.spaced[flat]), len(flat))).tolist()
                    ids.append(flat)
                    continue
                found = [self.ordinary.encode_ordinary(t) for t in part]
            else:
                found = [x.ids for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            counts += map(len, found)
            ids.append(np.fromiter((i for x in found for i in x), dtype=np.uint32))
        return np.concatenate(ids), np.array(counts, dtype=np.int64)

    def encode_distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A code for each word, and the ids of all codes in a row with their counts."""
        codes = np.array([self.kept.get(w, -1) for w in words], dtype=np.int64)
        new = np.flatnonzero(codes < 0)
        codes[new] = len(self.kept) + np.arange(len(new))
        ids, counts = self.encode([words[i] for i in new])
        room = max(0, KEPT_WORDS - len(self.kept))
        all_ids, all_counts = np.concatenate([self.kept_ids, ids]), np.concatenate([self.kept_counts, counts])
        if room:
            for i in new[:room].tolist():
                self.kept.setdefault(words[i], int(codes[i]))
            self.kept_counts = all_counts[: len(self.kept)]
            self.kept_ids = all_ids[: self.kept_counts.sum()]
        return codes, all_ids, all_counts

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of texts without nulls.

        Returns the word count of each text, the code of each word in order,
        and the ids of all codes in a row with their counts.
        """
        if self.joins_spaces:
            whole = pc.match_substring_regex(texts, _SPACE_RUN).to_numpy(zero_copy_only=False)
        else:
            whole = np.zeros(len(texts), dtype=bool)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        if self.joins_spaces:
            # the first word of a text has no space before it; a text encoded whole is its own first word
            first = np.cumsum(per_text) - per_text
            own = [t if w else t.partition(" ")[0] for t, w in zip(texts.to_pylist(), whole, strict=True)]
            own_codes = {w: len(distinct) + i for i, w in enumerate(dict.fromkeys(own))}
            codes = codes.copy()
            codes[first] = [own_codes[w] for w in own]
            distinct = [" " + w for w in distinct] + list(own_codes)
        known, ids, counts = self.encode_distinct(distinct)
        return per_text, known[codes], ids, counts

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        per_text, codes, ids, counts = self.words(texts)
        lengths = counts[codes]
        flat = ids[gather((np.cumsum(counts) - counts)[codes], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(per_text)]
        return flat, np.diff(ends, prepend=0)
