"""Benchmark passages in training documents, found through a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.shared import small_or_shuffled, written

PHRASE_WORDS = 13
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text as written: runs of ASCII letters, digits and non-ASCII characters; null has none."""
    parts = F.split(text.cast("string"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def phrase_windows(items: DataFrame) -> DataFrame:
    """Every run of PHRASE_WORDS words of each item, or all words of a shorter one.

    Returns item_id, phrase (words joined by spaces, A-Z in lower case) and n.
    """
    own = items.select("item_id", words(F.translate("text", _UPPER, _LOWER)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (PHRASE_WORDS - 1)))
    return own.select("item_id", "w", F.explode(starts).alias("start")).select(
        "item_id", F.slice("w", F.col("start"), F.lit(PHRASE_WORDS)).alias("p")
    ).select("item_id", F.array_join("p", " ").alias("phrase"), F.size("p").alias("n")).distinct()


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The two words of each phrase that the documents use least, with their places.

    Returns phrase, n, and first and second: structs of the number of uses,
    the place in the phrase and the term.  A phrase of one word has it twice.
    """
    placed = phrases.select("phrase", "n", F.posexplode(F.split("phrase", " ")).alias("at", "word")).withColumn(
        "term", F.lower("word")
    )
    terms = written(placed.select("term").distinct(), "terms")
    used = docs.select(F.explode(words(F.col("text"))).alias("word")).select(F.lower("word").alias("term"))
    uses = used.join(small_or_shuffled(terms), "term").groupBy("term").agg(F.count("*").alias("uses"))
    ranked = placed.join(uses, "term", "left").groupBy("phrase", "n").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "at", "term"))).alias("r")
    )
    return ranked.select("phrase", "n", F.col("r")[0].alias("first"), F.coalesce(F.get("r", F.lit(1)), F.col("r")[0]).alias("second"))


def build_index(docs: DataFrame, terms: DataFrame, slop: int = 0) -> DataFrame:
    """Postings of the given terms in whole documents, stored in the shared folder.

    Returns term, doc_id, at (place of the word, from 0), and the words
    around it, `before` of them ahead of it, so that a phrase whose words are
    up to `slop` places off can be compared without its document.
    """
    reach = PHRASE_WORDS - 1 + slop
    text_words = words(F.col("text"))
    found = (
        docs.select("doc_id", text_words.alias("w"))
        .select("doc_id", "w", F.posexplode("w").alias("at", "word"))
        .withColumn("term", F.lower("word"))
        .join(small_or_shuffled(terms), "term")
    )
    before = F.least(F.col("at"), F.lit(reach))
    return written(
        found.select(
            "term", "doc_id", "at", before.alias("before"),
            F.slice("w", F.col("at") - before + 1, before + 1 + reach).alias("around"),
        ),
        "postings",
    )


def _all_near(slop: int) -> Column:
    """Whether each word of the phrase is among the words up to `slop` places around its own place."""
    around = F.split(F.translate(F.array_join("around", " "), _UPPER, _LOWER), " ")
    own = F.transform(F.split("phrase", " "), lambda word, k: F.struct(
        word.alias("word"), (F.col("before") - F.col("first.at") + k - slop + 1).alias("since")))

    def near(w: Column) -> Column:
        since = F.greatest(F.lit(1), w["since"])
        return F.array_contains(F.slice(around, since, F.greatest(F.lit(0), w["since"] + 2 * slop + 1 - since)), w["word"])

    return F.forall(own, near)


def find_phrases(docs: DataFrame, items: DataFrame, slop: int = 0) -> DataFrame:
    """Occurrences of the items' phrases in the documents.

    The postings of the two rarest words of a phrase, moved back by their
    places in it, must name the same start, or starts at most `slop` words
    apart; then every word of the phrase must stand at most `slop` places from
    its own, counted from the rarest word.  Returns doc_id, item_id, start, n
    (words) and exact: whether all words of the phrase stand there in order.
    Only exact ones are returned when `slop` is 0.
    """
    phrases = written(phrase_windows(items), "phrases")
    rare = written(rarest_terms(docs, phrases.select("phrase", "n").distinct()), "rare-terms")
    terms = written(
        rare.select(F.explode(F.array("first.term", "second.term")).alias("term")).distinct(), "index-terms"
    )
    index = build_index(docs, terms, slop)
    rare = small_or_shuffled(rare)
    candidates = index.join(rare, F.col("term") == F.col("first.term"))
    candidates = candidates.where(F.col("at") >= F.col("first.at")) if not slop else candidates.where(_all_near(slop))
    first = candidates.select(
        "phrase", "n", "doc_id", (F.col("at") - F.col("first.at")).alias("start"),
        (
            F.translate(
                F.array_join(F.slice("around", F.greatest(F.lit(1), F.col("before") - F.col("first.at") + 1), F.col("n")), " "), _UPPER, _LOWER
            ) == F.col("phrase")
        ).alias("exact"),
    )
    if not slop:
        first = first.where("exact")
    second = index.select("term", "doc_id", "at").join(rare, F.col("term") == F.col("second.term")).select(
        "phrase", "doc_id",
        F.explode(F.sequence(F.col("at") - F.col("second.at") - slop, F.col("at") - F.col("second.at") + slop)).alias("start"),
    )
    both = first.join(second, ["phrase", "doc_id", "start"], "left_semi")
    return both.join(small_or_shuffled(phrases.select("phrase", "item_id")), "phrase").select(
        "doc_id", "item_id", "start", "n", "exact"
    )


def mark_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document is benchmark text.

    Returns doc_id, n_words, n_hit (words inside any phrase of an item),
    n_items, items_sha256 (digest of the sorted, comma-joined item ids) and
    contaminated: at least one word in twenty is hit.  A null text has no
    words, a null item id is not listed.  Rows that repeat a doc_id must
    repeat its text.
    """
    found = written(find_phrases(docs, items), "phrases-found")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        found.select("doc_id", "start", (F.col("start") + F.col("n")).alias("end")).distinct()
        .withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))).alias("n_hit"))
    )
    named = (
        found.select("doc_id", F.col("item_id").cast("string").alias("item_id")).distinct()
        .groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    )
    hits = covered.join(named, "doc_id").withColumnRenamed("doc_id", "hit_id")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(hits, F.col("doc_id") == F.col("hit_id"), "left")
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"),
        )
    )
