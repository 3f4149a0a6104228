"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

Of all tokens that end a prefix of a word, exactly one is the last token of its
encoding: the one that stays apart from the last token of what precedes it.
Storing that token for every prefix takes one pass over the word, however long
it is, and following the tokens back from the end gives the ids.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.shared import SMALL_BLOCK_BYTES, blocks_of, map_blocks, text_blocks
from scoreline.llm.subwords import WordEncoder

#: Pairs of tokens whose test a worker remembers before it starts anew.
KEPT_PAIRS = 1_000_000
_PAIR = 1 << 32
#: Stands between texts that are normalised together.
_BETWEEN = "\0"


class SuffixAutomaton:
    """The smallest automaton that reads every substring of the given words.

    After reading a text, it names every given word that ends there, the
    longest first.  Words are sequences of symbols below `symbols`.
    """

    def __init__(self, words: dict[tuple[int, ...], int], symbols: int):
        self.symbols = symbols
        self.next: dict[int, int] = {}
        self.link, self.length = [-1], [0]
        self.symbols_of: list[list[int]] = [[]]
        ends = {}
        for word, name in words.items():
            state = 0
            for symbol in word:
                state = self._extended(state, symbol)
            ends[state] = name
        del self.symbols_of
        # a word that ends in several places is the longest string of its state, so no state has two
        word = [ends.get(s, -1) for s in range(len(self.link))]
        #: Per state, name and length of the shorter words that end its strings, the longest first ...
        self.shorter: list[tuple[tuple[int, int], ...]] = [()] * len(self.link)
        #: ... and the same with the word that the state's longest string is, if any.
        self.ending = list(self.shorter)
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.shorter[s] = self.ending[self.link[s]]
            self.ending[s] = ((word[s], self.length[s]), *self.shorter[s]) if word[s] >= 0 else self.shorter[s]

    def _state(self, length: int, link: int, like: int | None = None) -> int:
        new = len(self.link)
        self.length.append(length)
        self.link.append(link)
        self.symbols_of.append([] if like is None else list(self.symbols_of[like]))
        for symbol in self.symbols_of[new]:
            self.next[new * self.symbols + symbol] = self.next[like * self.symbols + symbol]
        return new

    def _split(self, before: int, symbol: int) -> int:
        """The state of the longest string of `before` and the symbol, split off from longer ones if need be."""
        at = self.next[before * self.symbols + symbol]
        if self.length[at] == self.length[before] + 1:
            return at
        own = self._state(self.length[before] + 1, self.link[at], like=at)
        self.link[at] = own
        while before >= 0 and self.next.get(before * self.symbols + symbol) == at:
            self.next[before * self.symbols + symbol] = own
            before = self.link[before]
        return own

    def _extended(self, state: int, symbol: int) -> int:
        if state * self.symbols + symbol in self.next:
            return self._split(state, symbol)
        new = self._state(self.length[state] + 1, 0)
        while state >= 0 and state * self.symbols + symbol not in self.next:
            self.next[state * self.symbols + symbol] = new
            self.symbols_of[state].append(symbol)
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, symbol)
        return new


class PrefixEncoder(WordEncoder):
    """Encodes words by the last token of each of their prefixes.

    Takes vocabularies with a mark for the end of a word, whose merges are
    numbered in the order in which they apply, after the single symbols.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file, joins_spaces=False)
        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.ids_of, self.end = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.single = len(self.ids_of) - len(merges)
        self.parts = {self.ids_of[a + b]: (self.ids_of[a], self.ids_of[b]) for a, b in merges}
        if list(self.parts) != list(range(self.single, len(self.ids_of))):
            raise ValueError(f"{tokenizer_file} does not number its tokens in the order of its merges")
        self.joined = {pair: token for token, pair in self.parts.items()}
        spelled = {i: (i,) for i in range(self.single)}
        for token, (a, b) in self.parts.items():
            spelled[token] = spelled[a] + spelled[b]
        self.length = [len(spelled[i]) for i in range(len(spelled))]
        self.automaton = SuffixAutomaton({s: i for i, s in spelled.items()}, self.single)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.around_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tested: dict[int, bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding the text of both tokens together gives just these two.

        Undoes their merges, the last one first.  A merge across the border
        that applies before the one just undone would have come first.
        """
        earliest = len(self.ids_of)
        while self.joined.get((left, right), earliest) >= earliest:
            if left < self.single and right < self.single:
                return True
            if left > right:
                earliest, left = left, self.parts[left][1]
            else:
                # equal merges apply from left to right, so one across the border precedes this one
                earliest, right = right + 1, self.parts[right][0]
        return False

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, written in the vocabulary's symbols."""
        whole = self.ids_of.get(word + self.end)
        if whole is not None:
            return [whole]
        symbols = [self.ids_of[c] for c in word[:-1]]
        symbols.append(self.ids_of[word[-1] + self.end])
        automaton, size, tested = self.automaton, self.single, self.tested
        after, length = automaton.next, automaton.length
        state = read = 0
        last = [0]
        for n, symbol in enumerate(symbols, start=1):
            # every symbol is a token, so reading one never fails at the start
            while (to := after.get(state * size + symbol)) is None:
                state = automaton.link[state]
                read = length[state]
            state, read = to, read + 1
            for token, covered in (automaton.ending if read == length[state] else automaton.shorter)[state]:
                if covered == n:
                    break
                pair = last[n - covered] * _PAIR + token
                apart = tested.get(pair)
                if apart is None:
                    apart = tested[pair] = self.stay_apart(last[n - covered], token)
                if apart:
                    break
            last.append(token)
        if len(tested) > KEPT_PAIRS:
            tested.clear()
        ids, n = [], len(symbols)
        while n:
            ids.append(last[n])
            n -= self.length[last[n]]
        return ids[::-1]

    def split(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of texts without special tokens, in the vocabulary's symbols, and the text of each."""
        normalize = self.tokenizer.normalizer.normalize_str
        if any(_BETWEEN in t for t in texts):
            normal = [normalize(t) for t in texts]
        else:
            normal = normalize(_BETWEEN.join(texts)).split(_BETWEEN)
        ends = np.cumsum([len(t) + 1 for t in normal])
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(normal))
        return [w for w, _ in found], np.searchsorted(ends, [at for _, (at, _) in found], side="right")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # texts with special tokens are cut there; parts are encoded like texts of their own
        parts, of, special = [], [], []
        for i, text in enumerate(texts):
            for piece in self.around_special.split(text):
                special.append(self.special.get(piece, -1))
                parts.append(piece if special[-1] < 0 else "")
                of.append(i)
        words, part = self.split(parts)
        known = {w: self.encode_word(w) for w in set(words)}
        found: list[list[int]] = [[] if s < 0 else [s] for s in special]
        for w, i in zip(words, part.tolist(), strict=True):
            found[i] += known[w]
        counts = np.bincount(np.array(of, dtype=np.int64), [len(x) for x in found], len(texts)).astype(np.int64)
        return np.fromiter((i for x in found for i in x), dtype=np.uint32), counts


@functools.cache
def _encoder(tokenizer_file: str) -> PrefixEncoder:
    return PrefixEncoder(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: `key` and ids, one row for each row of `docs`.

    The ids are those of the tokenizer library without added special tokens;
    special strings inside a text are special tokens.  A null text is empty
    and has no ids.  Null and repeated keys are kept as they are.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for block in text_blocks(batch, most=SMALL_BLOCK_BYTES):
                ids, counts = encoder.ids(pc.fill_null(block.column("text"), ""))
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))], names=[key, "ids"]
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return map_blocks(rows, encode, f"`{key}` {kind}, ids array<int>")


@functools.cache
def _tokens(tokenizer_file: str) -> pa.Array:
    """The text of every id.  The library puts a space between tokens where a file names no decoder."""
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = json.load(file)
    if stored["decoder"] is not None:
        raise ValueError(f"{tokenizer_file} has a decoder of its own")
    of = {i: t for t, i in stored["model"]["vocab"].items()} | {t["id"]: t["content"] for t in stored["added_tokens"]}
    return pa.array([of.get(i, "") for i in range(max(of) + 1)])


def decode_ids(encoded: DataFrame, tokenizer_file: str, key: str = "doc_id") -> DataFrame:
    """`encoded` (`key` and ids) with the text that the tokenizer library makes of the ids, as `decoded`.

    Special tokens are kept.  No ids, or null, give an empty text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer_file)
        for batch in batches:
            for block in blocks_of(batch, pc.list_value_length(batch.column("ids")), SMALL_BLOCK_BYTES // 4):
                ids = block.column("ids")
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([block.column(key), ids, texts], names=[key, "ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return map_blocks(encoded.select(key, "ids"), decode, f"`{key}` {kind}, ids array<int>, decoded string")


def document_encodings(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of the ids of every document, and digest of the text decoded from them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode_ids(encode_texts(docs, file), file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
