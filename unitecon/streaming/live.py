"""Live counters and revenue over event logs that arrive as streams.

Each stream is a Structured Streaming query over a folder of arriving
Parquet files, with its progress and state in a checkpoint folder:

* No watermark is set on purpose: a row arriving however late must still
  change its own date's result, so per-key state is kept for good (use the
  RocksDB state store provider at scale).
* The sink is an upsert log: every micro-batch writes the keys it changed,
  with their new values, into partition ``batch=<id>`` of a Parquet table
  (dynamic partition overwrite). A replayed batch after a restart rewrites
  the same partition with the same rows, so nothing is lost or counted
  twice. ``read_latest`` resolves the current value of every key.
* Streams report changes; a later row can withdraw earlier output (an
  order stops being paid when its second customer event arrives).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitecon.functions.calendar import event_date
from unitecon.sources.schemas import DELIVER_ORDER, TABLE_SCHEMAS
from unitecon.sources.tables import read_table, table_path
from unitecon.sources.workspace import job_folder, run_folder

STATE_VERSION = "v2"
"""Bumped whenever a stream's state layout changes, to start new state."""


def read_stream(
    spark: SparkSession, folder: str, table: str, file_pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder``.

    ``file_pattern`` restricts the files (for an export folder holding
    several tables); ``files_per_batch`` caps each micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_export_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream a whole table of an export, stored as one file or as a folder of parts.

    A stream source must be a folder, so a single file is picked by name from
    the folder that holds it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_stream(spark, table_path(root, table), table)
    return read_stream(spark, root, table, path.getName())


def _write_changes(changes: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(changes)
        )

    return write


def run_upserts(
    updates: DataFrame,
    folder: str,
    available_now: bool = True,
    transform: Callable[[DataFrame], DataFrame] | None = None,
):
    """Start ``updates`` (an update-mode stream) into the upsert log at ``folder``.

    With ``available_now`` the query processes everything present and stops.
    Returns the started ``StreamingQuery``.
    """
    write = _write_changes(f"{folder}/changes")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(transform(batch) if transform is not None else batch, batch_id)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(sink)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _changes(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(f"{folder}/changes")
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], full)


def read_latest(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current value of every key in the upsert log at ``folder``."""
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), "batch").alias("v")
    return _changes(spark, folder, schema).groupBy(*keys).agg(latest).select(*keys, "v.*")


# Paid orders: an order is paid while exactly one customer event names it.

ORDER_EVENTS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("events", T.LongType())])


def paid_order_updates(user_actions: DataFrame) -> DataFrame:
    """Per order, its number of customer events so far (update stream)."""
    return (
        user_actions.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def read_paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    latest = read_latest(spark, folder, ORDER_EVENTS, ["order_id"])
    return latest.where(F.col("events") == 1).select("order_id")


# Event counts per date and exact action spelling.

ACTION_COUNTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("action", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def daily_action_count_updates(user_actions: DataFrame) -> DataFrame:
    return user_actions.groupBy(event_date("time").alias("date"), "action").agg(
        F.count(F.lit(1)).alias("events")
    )


def read_daily_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_latest(spark, folder, ACTION_COUNTS, ["date", "action"])


# Deliveries per courier and day (every delivery row, paid or not).

COURIER_DAYS = T.StructType(
    [
        T.StructField("courier_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("deliveries", T.LongType()),
    ]
)


def courier_day_updates(courier_actions: DataFrame) -> DataFrame:
    return (
        courier_actions.where(F.col("action") == DELIVER_ORDER)
        .groupBy("courier_id", event_date("time").alias("date"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def read_courier_day_deliveries(spark: SparkSession, folder: str, threshold: int = 5) -> DataFrame:
    latest = read_latest(spark, folder, COURIER_DAYS, ["courier_id", "date"])
    return latest.withColumn("reached_five", F.col("deliveries") >= F.lit(threshold))


# First active day per customer.

FIRST_TIMES = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("first_time", T.TimestampNTZType())]
)


def user_first_time_updates(user_actions: DataFrame) -> DataFrame:
    return (
        user_actions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("time").alias("first_time"))
    )


def read_user_first_day(spark: SparkSession, folder: str) -> DataFrame:
    latest = read_latest(spark, folder, FIRST_TIMES, ["user_id"])
    return latest.select("user_id", event_date("first_time").alias("date"))


# Daily paid revenue from two streams.
#
# Orders and customer events are unioned into one stream and totalled by
# order_id: creation day, cents and number of matched units, customer events.
# Each change writes the order's present share of its day's revenue, which
# replaces the earlier one, so a day's total can go down as well as up.

ORDER_REVENUE = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("cents", T.LongType()),
        T.StructField("orders", T.IntegerType()),
    ]
)


def order_signals(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Union of priced-unit signals and customer-event signals, per order."""
    catalogue = products.select("product_id", (F.col("price") * 100).cast("bigint").alias("cents"))
    units = (
        shop_orders.select(
            "order_id",
            F.unix_date(event_date("creation_time")).alias("day"),
            F.explode("product_ids").alias("product_id"),
        )
        .join(catalogue, on="product_id", how="inner")
        .select(
            "order_id",
            "day",
            "cents",
            F.lit(1).cast("bigint").alias("units"),
            F.lit(0).cast("bigint").alias("events"),
        )
    )
    events = user_actions.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.lit(None).cast("int").alias("day"),
        F.lit(None).cast("bigint").alias("cents"),
        F.lit(0).cast("bigint").alias("units"),
        F.lit(1).cast("bigint").alias("events"),
    )
    return units.unionByName(events)


def order_total_updates(signals: DataFrame) -> DataFrame:
    """Per changed order, its day and its totals so far (update stream)."""
    return signals.groupBy("order_id").agg(
        F.min("day").alias("day"), *[F.sum(name).alias(name) for name in ("cents", "units", "events")]
    )


def order_shares(batch: DataFrame) -> DataFrame:
    """What each changed order now adds to its day: nothing unless it is paid.

    Orders without a matched unit so far have no day yet and are left out.
    """
    counts = (F.col("events") == 1) & (F.col("units") > 0)
    return batch.where(F.col("day").isNotNull()).select(
        "order_id",
        "day",
        F.when(counts, F.coalesce("cents", F.lit(0))).otherwise(0).cast("bigint").alias("cents"),
        counts.cast("int").alias("orders"),
    )


# Earlier names of the two steps, which callers may still use.
revenue_delta_updates = order_total_updates
_sum_day_deltas = order_shares


def read_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily revenue: the sum of the latest shares of all orders."""
    latest = read_latest(spark, folder, ORDER_REVENUE, ["order_id"]).where(F.col("orders") > 0)
    return latest.groupBy("day").agg(F.sum("cents").alias("cents")).select(
        F.date_from_unix_date("day").alias("date"),
        (F.col("cents").cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").alias("revenue"),
    )


# Jobs over an export folder: run each stream over what is there, then read.


def _folder(spark: SparkSession, job: str, root: str, output_root: str | None) -> str:
    """State of a run: new each time, so that a replaced export never brings
    back an old result, unless the caller names a root to resume from."""
    if output_root is None:
        return run_folder(spark, job)
    return job_folder(spark, f"{job}-{STATE_VERSION}", root, output_root)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_paid_orders(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    folder = _folder(spark, "stream_paid_orders", root, output_root)
    events = read_export_stream(spark, root, "user_actions")
    _run(run_upserts(paid_order_updates(events), folder))
    return read_paid_orders(spark, folder)


def run_daily_action_counts(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    folder = _folder(spark, "stream_daily_action_counts", root, output_root)
    events = read_export_stream(spark, root, "user_actions")
    _run(run_upserts(daily_action_count_updates(events), folder))
    return read_daily_action_counts(spark, folder)


def run_courier_day_deliveries(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    folder = _folder(spark, "stream_courier_day_deliveries", root, output_root)
    events = read_export_stream(spark, root, "courier_actions")
    _run(run_upserts(courier_day_updates(events), folder))
    return read_courier_day_deliveries(spark, folder)


def run_user_first_day(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    folder = _folder(spark, "stream_user_first_day", root, output_root)
    events = read_export_stream(spark, root, "user_actions")
    _run(run_upserts(user_first_time_updates(events), folder))
    return read_user_first_day(spark, folder)


def run_daily_revenue(
    spark: SparkSession,
    root: str,
    output_root: str | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    folder = _folder(spark, "stream_daily_revenue", root, output_root)
    catalogue = products if products is not None else read_table(spark, table_path(root, "products"), "products")
    orders = read_export_stream(spark, root, "shop_orders")
    events = read_export_stream(spark, root, "user_actions")
    totals = order_total_updates(order_signals(orders, events, catalogue))
    _run(run_upserts(totals, folder, transform=order_shares))
    return read_daily_revenue(spark, folder)
