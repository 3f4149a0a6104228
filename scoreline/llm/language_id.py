"""Language identification by character models with Kneser-Ney smoothing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm.shared import map_blocks, sample_of_each, text_blocks, written

UNDETERMINED = "und"
ORDER = 4
_DISCOUNT = 0.75
#: Characters that no text has shown yet share this much of the alphabet.
_UNSEEN = 1000
#: Texts are as long as the first of these that exceeds their characters; short texts vary more.
_LENGTHS = np.array([16, 32, 64, 128, 512])
#: Beginnings of calibration texts, in characters, that show how texts of each length vary.
_BEGINNINGS = (12, 24, 48, 100, 300, 100_000)
#: Fewer calibration texts than this say nothing about a language of their own.
_ENOUGH = 20
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)

#: Distinct words scored at once: a character of theirs takes some hundred bytes meanwhile.
_WORDS_AT_ONCE = 10_000


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the 1- to ORDER-grams that end at each character of the words.

    Also returns how many characters of the same word, with the mark before
    it, precede each one, and the word's number.  The closing mark of a word
    is predicted like its characters.
    """
    chars = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    marks = np.flatnonzero(chars == 0)
    word = np.repeat(np.arange(len(marks) - 1), np.diff(marks))
    before = np.arange(1, len(chars)) - marks[:-1][word]
    hashes, total = [], np.zeros(len(chars), dtype=np.uint64)
    for k in range(ORDER):
        total = total.copy()
        total[k:] += (chars[: len(chars) - k].astype(np.uint64) + 1) * _MULTIPLIERS[k]
        hashes.append(total)
    return hashes, before, word


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in a sorted array, and which of them are there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class CharacterModels:
    """One interpolated Kneser-Ney model per language over shared, sorted hash arrays.

    grams[k] holds the hashes of the (k+1)-grams seen in any language and
    chance[k] their interpolated probability in each language; contexts[k] and
    backoff[k] hold what a language leaves to shorter contexts.  limits has the
    entropy beyond which a text of each length is foreign to each language.
    """

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    chance: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    floor: float = 1.0
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: dict[str, tuple[list[str], np.ndarray]]) -> CharacterModels:
        """Learn from the words of each language and how often each occurs."""
        model = cls(sorted(counts))
        data = {}
        alphabet = set()
        for language in model.languages:
            words, n = counts[language]
            alphabet.update(*words)
            hashes, before, word = _grams(words)
            data[language] = hashes, before, n[word].astype(np.float64)
        model.floor = 1.0 / (len(alphabet) + _UNSEEN)
        for k in range(ORDER):
            seen = []
            for hashes, before, n in data.values():
                at = np.flatnonzero(before >= k) + 1
                gram, weight = hashes[k][at], n[at - 1]
                if k < ORDER - 1:
                    # shorter grams count the different characters before them, but for those that open a word
                    inside = before[at - 1] > k
                    longer = np.unique(hashes[k + 1][at[inside]], return_index=True)[1]
                    keep = np.concatenate([np.flatnonzero(inside)[longer], np.flatnonzero(~inside)])
                    at, gram = at[keep], gram[keep]
                    weight = np.concatenate([np.ones(len(longer)), weight[~inside]])
                gram, first, of = np.unique(gram, return_index=True, return_inverse=True)
                context = hashes[k - 1][at[first] - 1] if k else np.zeros(len(gram), dtype=np.uint64)
                suffix = hashes[k - 1][at[first]] if k else context
                seen.append((gram, context, suffix, np.bincount(of, weight)))
            grams, first = np.unique(np.concatenate([s[0] for s in seen]), return_index=True)
            context, suffix = (np.concatenate([s[i] for s in seen])[first] for i in (1, 2))
            contexts = np.unique(context)
            backoff = np.ones((len(contexts), len(seen)))
            own = np.zeros((len(grams), len(seen)))
            for j, (gram, its_context, _, count) in enumerate(seen):
                of = np.searchsorted(contexts, its_context)
                total = np.bincount(of, count, minlength=len(contexts))
                kinds = np.bincount(of, minlength=len(contexts))
                discount = np.minimum(_DISCOUNT, count)
                own[np.searchsorted(grams, gram), j] = (count - discount) / total[of]
                there = total > 0
                backoff[there, j] = _DISCOUNT * kinds[there] / total[there]
            lower = model.chance[-1][np.searchsorted(model.grams[-1], suffix)] if k else model.floor
            model.grams.append(grams)
            model.chance.append(own + backoff[np.searchsorted(contexts, context)] * lower)
            model.contexts.append(contexts)
            model.backoff.append(backoff)
        return model

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word in each language, and its characters.

        Words with digits (numbers, keys, addresses) speak no language: they
        count only in a text that has no others.
        """
        hashes, before, word = _grams(words)
        logs = np.zeros((len(before), len(self.languages)))
        left = np.arange(len(before))
        for k in reversed(range(ORDER)):
            deep = before[left] >= k
            now, later = left[deep], left[~deep]
            at, known = _find(self.grams[k], hashes[k][now + 1])
            logs[now[known]] += np.log(self.chance[k][at[known]])
            now = now[~known]
            if k:
                at, known = _find(self.contexts[k], hashes[k - 1][now])
            else:
                at, known = np.zeros(len(now), dtype=np.int64), np.ones(len(now), dtype=bool)
            logs[now[known]] += np.log(self.backoff[k][at[known]])
            left = np.concatenate([now, later])
        logs[left] += np.log(self.floor)
        starts = np.searchsorted(word, np.arange(len(words)))
        chars = np.bincount(word, minlength=len(words)).astype(np.float64)
        coded = pc.match_substring_regex(pa.array(words), r"\d").to_numpy(zero_copy_only=False)
        weight = np.where(coded, 1e-6, 1.0)
        return np.add.reduceat(logs, starts, axis=0) * weight[:, None], chars * weight


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; null has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learning_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """At most `per_language` labelled texts of each language, chosen by a hash; repeated rows count once."""
    usable = docs.where(has_letter(F.col("text"))).select("doc_id", "lang", "text")
    return sample_of_each(usable, "lang", per_language, "doc_id", "text")


def predict(docs: DataFrame, model: CharacterModels) -> DataFrame:
    """Most likely language of every text with at least one letter.

    Returns doc_id, lang_pred, entropy (nats a character under that language),
    length (its place in _LENGTHS), rejected and score, the share of that
    language when all are weighed by their length-normalised probability of a
    text of 20 characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for block in text_blocks(batch):
                split = pc.split_pattern(pc.utf8_lower(block.column("text")), " ")
                coded = split.flatten().dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                scored = [models.score(distinct[at : at + _WORDS_AT_ONCE]) for at in range(0, len(distinct), _WORDS_AT_ONCE)]
                logs, chars = (np.concatenate(x) for x in zip(*scored, strict=True))
                codes = coded.indices.to_numpy()
                n = pc.list_value_length(split).to_numpy().astype(np.int64)
                starts = np.cumsum(n) - n
                total = np.stack([np.add.reduceat(column[codes], starts) for column in logs.T], axis=1)
                size = np.add.reduceat(chars[codes], starts)
                entropy = -total / size[:, None]
                best = entropy.argmin(axis=1)
                lowest = entropy.min(axis=1)
                length = np.searchsorted(_LENGTHS, size, side="right")
                foreign = np.zeros(len(best), dtype=bool) if models.limits is None else lowest > models.limits[best, length]
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        pa.array(np.array(models.languages, dtype=object)[best], pa.string()),
                        pa.array(lowest),
                        pa.array(length.astype(np.int32)),
                        pa.array(foreign),
                        pa.array(1 / np.exp(20 * (lowest[:, None] - entropy)).sum(axis=1)),
                    ],
                    names=["doc_id", "lang_pred", "entropy", "length", "rejected", "score"],
                )

    rows = docs.where(has_letter(F.col("text"))).select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_blocks(
        rows, identify,
        f"doc_id {kind}, lang_pred string, entropy double, length int, rejected boolean, score double",
    )


def entropy_limits(calibration: DataFrame, model: CharacterModels) -> np.ndarray:
    """The entropy beyond which a text is foreign, for each language and length.

    It is half as high again as that of nine tenths of the calibration texts
    of that language and length, so a few mislabelled or garbled ones do not
    move it.  Where they are too few, those of all languages count, and where
    these are, the limit of shorter texts.
    """
    texts = calibration.select("doc_id", F.explode(F.array(*(F.substring("text", 1, n) for n in _BEGINNINGS))).alias("text"))
    found = predict(texts, model).select("lang_pred", "length", "entropy").toArrow()
    language, length, entropy = (found[c].to_numpy() for c in ("lang_pred", "length", "entropy"))
    limits = np.full((len(model.languages), len(_LENGTHS) + 1), np.inf)
    for n in range(limits.shape[1]):
        fitting = length == n
        if n:
            limits[:, n] = limits[:, n - 1]
        if fitting.any():
            limits[:, n] = 1.5 * np.quantile(entropy[fitting], 0.9)
        for i, name in enumerate(model.languages):
            own = entropy[fitting & (language == name)]
            if len(own) >= _ENOUGH:
                limits[i, n] = 1.5 * np.quantile(own, 0.9)
    return limits


def learn(labelled: DataFrame, per_language: int = 1000) -> CharacterModels | None:
    """Models from a bounded sample of labelled texts, with the entropy beyond which none of them fits.

    Four fifths of the sample teach the models, the rest calibrates the
    rejection.  Returns no model when no text is labelled.
    """
    sample = written(learning_sample(labelled, per_language), "language-sample")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4
    words = (
        sample.where(~held).select("lang", F.explode(F.split(F.lower("text"), " ")).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n")).toArrow()
    )
    if not words.num_rows:
        return None
    counts = {}
    for language in pc.unique(words["lang"]).to_pylist():
        own = words.filter(pc.equal(words["lang"], language)).sort_by("word")
        counts[language] = own["word"].to_pylist(), own["n"].to_numpy()
    model = CharacterModels.fit(counts)
    model.limits = entropy_limits(sample.where(held), model)
    return model


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Language of every document, learned from the `lang` of `labelled`.

    Returns doc_id, lang_pred, score (0 to 1) and rejected.  A null text, or
    one without any letter, is UNDETERMINED with score 0 and rejected; so is
    every text when nothing is labelled.  Any other text gets the nearest
    language, and is rejected when none fits.  Rows that repeat a doc_id are
    judged one by one.
    """
    model = learn(labelled)
    unknown = F.lit(True) if model is None else ~has_letter(F.col("text"))
    silent = docs.where(unknown).select(
        "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")
    )
    if model is None:
        return silent
    return predict(docs, model).select("doc_id", "lang_pred", "score", "rejected").unionByName(silent)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id as text falls on `fold`."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of every document; one in four teaches nothing, to measure accuracy on."""
    held = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, docs.where(~held))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")
