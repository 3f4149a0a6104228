"""Ordered scans within a key that stay parallel when one key holds most rows.

A window ``PARTITION BY key ORDER BY ...`` puts all rows of a key in one
task.  Here the rows of a key are cut into pieces by a fixed function of the
row that never decreases along the order (a month, say).  Each (key, piece) is
scanned on its own, and the few values that cross from piece to piece (the
last row, or a running total) are carried over one summary row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"


def in_pieces(frame: DataFrame, piece: Column) -> DataFrame:
    """Tag each row with its piece: a value of the row that never decreases along the order within a key."""
    return frame.withColumn(PART, piece)


def _piece(key: str, order: list[str]) -> Window:
    return Window.partitionBy(key, PART).orderBy(*order)


def with_running(rows: DataFrame, key: str, order: list[str], value: Column, name: str,
                 how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add ``name``: the running sum or max of ``value`` within the key, in order.

    ``inclusive=False`` covers only earlier rows.  ``rows`` must come from
    ``in_pieces``.
    """
    agg = F.sum if how == "sum" else F.max
    upto = Window.currentRow if inclusive else -1
    w = _piece(key, order).rowsBetween(Window.unboundedPreceding, upto)
    local = rows.withColumn("_value", value).withColumn("_local", agg("_value").over(w))
    totals = local.groupBy(key, PART).agg(agg("_value").alias("_piece_total"))
    before = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, PART, agg("_piece_total").over(before).alias("_carry"))
    joined = local.join(carried, [key, PART])
    if how == "sum":
        total = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        total = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(name, total).drop("_value", "_local", "_carry")


def _differs(columns: list[str], left: str, right: str) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return out


def with_changes(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Mark rows whose ``columns`` differ from the key's previous row, and number the changes.

    Adds ``prev_<c>``, ``first_in_key``, ``changed`` (first row of the key, or
    a value differs from the previous row; nulls compare equal) and
    ``changes`` (running count of changed rows, this one included).  One pass
    over each piece, one summary row per piece, one join back.  ``rows`` must
    come from ``in_pieces``.
    """
    w = _piece(key, order)
    local = rows.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in columns],
                        (F.row_number().over(w) == 1).alias("_piece_first"))
    local = local.withColumn(
        "_lc", F.when(F.col("_piece_first"), F.lit(0)).otherwise(_differs(columns, "", "_lag_").cast("int")))
    local = local.withColumn("_lrun", F.sum("_lc").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ordering = F.struct(*order)
    summary = local.groupBy(key, PART).agg(
        *[F.max_by(c, ordering).alias(f"_last_{c}") for c in columns],
        *[F.min_by(c, ordering).alias(f"_head_{c}") for c in columns],
        F.sum("_lc").alias("_n"))
    pieces = Window.partitionBy(key).orderBy(PART)
    carried = summary.select(
        key, PART, "_n", *[F.col(f"_head_{c}") for c in columns],
        *[F.lag(f"_last_{c}").over(pieces).alias(f"_carry_{c}") for c in columns],
        (F.row_number().over(pieces) == 1).alias("_first_piece"))
    carried = carried.withColumn(
        "_head_changed", F.col("_first_piece") | _differs(columns, "_head_", "_carry_"))
    carried = carried.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_n") + F.col("_head_changed").cast("int")).over(
            pieces.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = local.join(carried.select(key, PART, "_first_piece", "_head_changed", "_offset",
                                       *[f"_carry_{c}" for c in columns]), [key, PART])
    head = F.col("_piece_first")
    return joined.select(
        *rows.columns,
        *[F.when(head, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in columns],
        (head & F.col("_first_piece")).alias("first_in_key"),
        F.when(head, F.col("_head_changed")).otherwise(F.col("_lc") == 1).alias("changed"),
        (F.col("_offset") + F.col("_head_changed").cast("int") + F.col("_lrun")).alias("changes"),
    )


def with_trailing(rows: DataFrame, key: str, order: list[str], fields: list[str], size: int,
                  name: str = "trail") -> DataFrame:
    """Add ``name``: the key's last ``size`` rows up to and including this one, oldest first.

    Each entry is a struct of ``order`` and ``fields``.  Within a piece the
    trailing rows come from a bounded window; the first rows of a piece take
    the missing ones from the tails (at most ``size - 1`` rows each) of the
    key's previous pieces, so no list ever grows beyond ``size``.  ``rows``
    must come from ``in_pieces``.
    """
    entry = F.struct(*[F.col(c) for c in order + fields])
    w = _piece(key, order)
    local = rows.withColumn("_entry", entry).withColumn(
        "_local", F.collect_list("_entry").over(w.rowsBetween(-(size - 1), Window.currentRow)))
    tail_w = Window.partitionBy(key, PART).orderBy(*[F.col(c).desc() for c in order])
    tails = local.withColumn("_back", F.row_number().over(tail_w)).where(F.col("_back") < size) \
        .groupBy(key, PART).agg(F.collect_list("_entry").alias("_tail"))
    pieces = Window.partitionBy(key).orderBy(PART).rowsBetween(-(size - 1), -1)
    carried = tails.select(key, PART, F.flatten(F.collect_list("_tail").over(pieces)).alias("_carry"))
    def sort_key(e: Column) -> Column:
        return F.struct(*[e[c] for c in order])

    carried = carried.withColumn("_carry", F.array_sort(F.col("_carry"), lambda a, b: F.when(
        sort_key(a) < sort_key(b), -1).when(sort_key(a) > sort_key(b), 1).otherwise(0)))
    joined = local.join(carried, [key, PART], "left")
    missing = F.lit(size) - F.size("_local")
    carry = F.coalesce(F.col("_carry"), F.array())
    earlier = F.when(missing > 0, F.slice(carry, F.greatest(F.size(carry) - missing + 1, F.lit(1)),
                                          F.least(missing, F.size(carry)))).otherwise(F.array())
    earlier = F.when(F.size(carry) > 0, earlier).otherwise(F.array())
    return joined.withColumn(name, F.concat(earlier, F.col("_local"))).drop("_entry", "_local", "_carry")
