"""Numbering each customer's events in time order, safe under a hot account.

A window ``row_number() over (partition by user_id order by time)`` puts all
events of one user into one task; one corporate account may hold a third of
the log, which would make that task the whole job. Instead:

1. Range-partition the log by (user, time, order_id NULLs last, action) and
   sort within partitions. A hot user's events are split across many
   partitions, each holding a contiguous slice of its sequence.
2. Materialise that layout with a reliable ``checkpoint()`` in the shared
   checkpoint folder, so both passes below see the same partitions even if
   executors are lost and tasks rerun.
3. Pass 1 (``mapInPandas``) reports, per partition, the leading and trailing
   run of rows of its first and last user: at most two rows per partition.
   A window over that tiny table gives, for each (partition, user) that
   continues a user from earlier partitions, the number of that user's rows
   before it.
4. Pass 2 (``mapInPandas``) numbers rows within each partition; adding the
   offset from step 3 (a broadcast of at most two rows per partition) gives
   the user's sequence number.

Users with NULL ``user_id`` form one group. Exact repeated rows get
consecutive numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitecon.functions.shipping import ship_by_value
from unitecon.sources.workspace import ensure_checkpoint_dir

ship_by_value(__name__)


def _event_order() -> list:
    """User, then time, then order_id with NULLs last, then action."""
    return [
        F.asc("_user_null"),
        F.asc("_user_key"),
        F.asc_nulls_first("time"),
        F.asc("_order_null"),
        F.asc("_order_key"),
        F.asc_nulls_first("action"),
    ]

_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("_pid", T.IntegerType()),
        T.StructField("_user_null", T.BooleanType()),
        T.StructField("_user_key", T.LongType()),
        T.StructField("_rows", T.LongType()),
    ]
)


def _runs(frame: pd.DataFrame) -> pd.Series:
    """Run number of each row: it increases whenever the user changes."""
    null = frame["_user_null"]
    key = frame["_user_key"]
    changed = (null != null.shift()) | (key != key.shift())
    return changed.cumsum()


def _user_at(frame: pd.DataFrame, i: int) -> tuple[bool, int]:
    return bool(frame["_user_null"].iat[i]), int(frame["_user_key"].iat[i])


def _partition_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per partition: row counts of its first user's and last user's runs."""
    pid = TaskContext.get().partitionId()
    first = last = None
    first_rows = last_rows = 0
    only_first = True
    for frame in batches:
        if frame.empty:
            continue
        sizes = _runs(frame).value_counts(sort=False).sort_index()
        head, tail = _user_at(frame, 0), _user_at(frame, -1)
        if first is None:
            first = head
        if only_first:
            if head == first:
                first_rows += int(sizes.iloc[0])
                only_first = len(sizes) == 1
            else:
                only_first = False
        if len(sizes) == 1 and head == last:
            last_rows += int(sizes.iloc[0])
        else:
            last_rows = int(sizes.iloc[-1])
        last = tail
    if first is None:
        return
    rows = [(pid, first[0], first[1], first_rows)]
    if not only_first:
        rows.append((pid, last[0], last[1], last_rows))
    yield pd.DataFrame(rows, columns=[f.name for f in _EDGE_SCHEMA.fields])


def _number_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number rows within each user's run in this partition, across batches."""
    pid = TaskContext.get().partitionId()
    carry_user = None
    carry_count = 0
    for frame in batches:
        if frame.empty:
            continue
        runs = _runs(frame)
        local = runs.groupby(runs).cumcount() + 1
        if carry_user == _user_at(frame, 0):
            local = local + (runs == runs.iat[0]).astype("int64") * carry_count
        carry_user, carry_count = _user_at(frame, -1), int(local.iat[-1])
        yield frame.assign(_pid=pid, _local=local.astype("int64"))


def number_user_actions(user_actions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every event once, plus ``seq``: its 1-based position within its user.

    Order: time, then ``order_id`` with NULLs last (then action, so the
    result is repeatable). ``partitions`` sets the range-partition count,
    default ``spark.sql.shuffle.partitions``. Nullable ids cross into Python
    as a NULL flag plus a non-NULL key, so they stay exact 64-bit integers.
    """
    spark = user_actions.sparkSession
    ensure_checkpoint_dir(spark)
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = user_actions.select(
        F.col("user_id").isNull().alias("_user_null"),
        F.coalesce(F.col("user_id"), F.lit(0)).cast("bigint").alias("_user_key"),
        F.col("order_id").isNull().alias("_order_null"),
        F.coalesce(F.col("order_id"), F.lit(0)).cast("bigint").alias("_order_key"),
        "action",
        "time",
    )
    ordered = keyed.repartitionByRange(count, *_event_order()).sortWithinPartitions(*_event_order())
    ordered = ordered.checkpoint(eager=True)

    edges = ordered.select("_user_null", "_user_key").mapInPandas(_partition_edges, _EDGE_SCHEMA)
    earlier = Window.partitionBy("_user_null", "_user_key").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = edges.select(
        "_pid", "_user_null", "_user_key", F.sum("_rows").over(earlier).alias("_offset")
    ).where(F.col("_offset") > 0)

    numbered_schema = T.StructType(
        ordered.schema.fields
        + [T.StructField("_pid", T.IntegerType()), T.StructField("_local", T.LongType())]
    )
    numbered = ordered.mapInPandas(_number_rows, numbered_schema)
    # At most two offset rows per partition: a proven bound for the broadcast.
    joined = numbered.join(F.broadcast(offsets), on=["_pid", "_user_null", "_user_key"], how="left")
    return joined.select(
        F.when(~F.col("_user_null"), F.col("_user_key")).alias("user_id"),
        F.when(~F.col("_order_null"), F.col("_order_key")).alias("order_id"),
        "action",
        "time",
        (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int").alias("seq"),
    )
