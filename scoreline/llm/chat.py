"""Conversations as training windows of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the opening bracket of a control string: of this template and of common chat templates.
_CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|<?/?SYS>>"


def escaped(text: Column) -> Column:
    """The text with a backslash inside every control string, so that none is left; `unescaped` takes it out."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Cut conversations at turn boundaries into windows of at most `budget` tokens.

    Prefix sums of the turns' tokens (words and signs, with four for the marks)
    choose the spans.  Every window opens with the system turn, if the
    conversation begins with one, then repeats the last turns of the span
    before it, up to `history` tokens, and goes on with its own turns.  Only
    assistant texts of its own turns are under the loss mask, so each is
    learned once.  A turn too long to share a window has one of its own, the
    only kind that can exceed the budget; a system turn over half of what
    `history` leaves of the budget is such a turn, and is not repeated.

    Returns conv_id, window (from 1), text, loss (start and length, in
    characters, of each masked text), repeated (leading turns repeated from
    earlier windows) and n_tokens.  Null texts and roles are empty.  Rows of
    equal turn are ordered by role and text.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("said")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    to_here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    small = ~F.col("system") & ~F.col("long")
    own = (
        rows.withColumn("tokens", F.regexp_count("said", F.lit(r"\w+|[^\w\s]")) + 4)
        .withColumn("place", F.row_number().over(order))
        .withColumn("system", (F.col("role") == "system") & (F.col("place") == 1) & (F.col("tokens") * 2 <= budget - history))
        .withColumn("kept", F.sum(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole))
        # a span of short turns may overshoot its half by one turn, and still fits
        .withColumn("half", F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("kept")) / 2)))
        .withColumn("long", ~F.col("system") & (F.col("tokens") > F.col("half")))
        .withColumn("sum", F.sum(F.when(small, F.col("tokens")).otherwise(0)).over(to_here))
        .withColumn("longs", F.sum(F.col("long").cast("int")).over(to_here))
        .withColumn("span", F.when(~F.col("system"), F.struct(
            "longs", "long", F.when(~F.col("long"), F.floor((F.col("sum") - 1) / F.col("half"))).alias("part"))))
        .withColumn("opens", (~F.col("system") & ~F.lag("span").over(order).eqNullSafe(F.col("span"))).cast("int"))
        .withColumn("own", F.greatest(F.lit(1), F.sum("opens").over(to_here)))
        .withColumn("last", F.max("own").over(whole))
        .withColumn("to_end", F.sum("tokens").over(
            Window.partitionBy("conv_id", "own").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)))
    )
    again = (F.col("to_end") <= history) & (F.col("own") < F.col("last"))
    windows = F.when(F.col("system"), F.sequence(F.lit(1).cast("long"), F.col("last").cast("long"))).when(
        again, F.array(F.col("own"), F.col("own") + 1)).otherwise(F.array(F.col("own")))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    parts = (
        own.withColumn("window", F.explode(windows))
        .withColumn("is_repeated", F.col("window") != F.col("own"))
        .withColumn("head", head).withColumn("body", escaped(F.col("said")))
        .withColumn("part", F.concat("head", "body", F.lit(END)))
        .withColumn("at", F.coalesce(F.sum(F.length("part")).over(
            Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    target = (F.col("role") == "assistant") & ~F.col("is_repeated")
    masked = F.when(target, F.struct((F.col("at") + F.length("head")).alias("start"), F.length("body").alias("length")))
    return parts.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "part"))).alias("parts"),
        F.sort_array(F.collect_list(masked)).alias("loss"),
        F.sum(F.col("is_repeated").cast("int")).alias("repeated"),
        F.sum("tokens").alias("n_tokens"),
    ).select("conv_id", "window", F.array_join("parts.part", "").alias("text"), "loss", "repeated", "n_tokens")


def read_turns(text: Column) -> Column:
    """The turns of a formatted window: an array of role and text, as they were."""
    parts = F.split(text, r"<\|end\|>")
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, len(TURN) + 1, 2**30), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(p, TEXT, -1)).alias("text"),
    ))


def conversation_digests(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Format all conversations and describe each by what its windows say when read back.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    every turn), loss_chars and loss_sha256 (all masked text, in order) and
    formatted_chars (of all windows).
    """
    windows = format_conversations(turns, budget, history)
    turn = F.slice("turns", F.col("repeated") + 1, F.greatest(F.lit(0), F.size("turns") - F.col("repeated")))
    masked = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"].cast("int") + 1, s["length"])))
    read = windows.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id",
        F.struct(
            "window",
            F.array_join(F.transform(turn, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
            F.array_join(masked, "").alias("learned"),
        ).alias("w"),
        F.size(turn).alias("n"), F.length("text").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars")
    )
    learned = F.array_join("w.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
