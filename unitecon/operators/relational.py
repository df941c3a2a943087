"""Set-membership joins with SQL semantics, and dealing rows to tasks.

Spark's own ``NOT IN`` plan is a null-aware anti join that broadcasts the
whole subquery, which does not scale once the excluded set grows with the
data. ``not_in`` keeps the exact SQL meaning with a shuffled ``left_anti``
join plus a one-row existence test for a NULL in the excluded set.

A fixed number of shuffle partitions gives every task more keys to hold as a
table grows. ``tasks_for`` lets their number grow with the table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000
"""Rows whose keys one task can hold in about a hundred megabytes."""

MOST_BITS = 1 << 25
"""Bits of ``probably_in``: half a million rows of 64."""


def tasks_for(*tables: DataFrame, copies: int = 1) -> int:
    """Tasks to deal the largest of ``tables`` to, with ``copies`` rows for each of its own.

    At least one for each core. Counting a Parquet table only reads its footers.
    """
    rows = copies * max(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def probably_in(left: DataFrame, key: str, members: DataFrame, member_key: str) -> DataFrame:
    """Rows of ``left`` whose whole-number ``key`` is among ``members``, and few others.

    Before a join that shuffles wide rows, this drops most of those that it would
    drop. Every member sets one bit, and the bits go to all tasks: about sixteen
    for each member, ``MOST_BITS`` at most, from where on more other rows stay.
    """
    size = min(max(16 * members.count(), 64), MOST_BITS)

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("bigint")), F.lit(size))

    def word(name: str) -> Column:
        return F.floor(place(name) / 64)

    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place(member_key) % 64).cast("int"))
    words = members.groupBy(word(member_key).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = left.join(F.broadcast(words), word(key) == F.col("_word"))
    return found.where(F.getbit("_bits", (place(key) % 64).cast("int")) == 1).select(*left.columns)


def not_in(left: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is non-NULL and not among ``excluded.key``.

    SQL ``key NOT IN (subquery)``: a NULL anywhere in ``excluded`` empties the
    result; an empty ``excluded`` keeps every row with a non-NULL key.
    """
    keys = excluded.select(key)
    has_null = keys.where(F.col(key).isNull())
    kept = left.where(F.col(key).isNotNull()).join(
        keys.where(F.col(key).isNotNull()), on=key, how="left_anti"
    )
    return kept.where(~has_null.exists()).select(*left.columns)


def with_membership(left: DataFrame, members: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``left.key`` is among ``members.key``.

    ``members`` must hold each key once. One left join replaces a repeated
    ``key IN (subquery)`` test inside filters and CASE expressions.
    """
    marked = members.select(key, F.lit(True).alias(flag))
    return left.join(marked, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def running_total(value: str, order: str) -> Column:
    """Cumulative sum over all earlier and equal ``order`` values.

    Used only on daily rows, where the unpartitioned window holds one row per
    date.
    """
    return F.sum(value).over(Window.orderBy(F.asc_nulls_last(order)))
