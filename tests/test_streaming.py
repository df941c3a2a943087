"""Streams resume after a stop without loss or double counting, and end equal
to their batch counterparts.

Each input table of the ``odd`` export is split, in file order (its arrival
order), into several files; part of them is streamed, the query stops, the
rest arrive, and the query resumes from its checkpoint.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from unitecon.functions.calendar import event_date
from unitecon.operators import orders, users
from unitecon.plans import diagnostics
from unitecon.sources.tables import Tables
from unitecon.streaming import live

CHUNKS = 6


def split_table(table: str, folder: str) -> list[str]:
    """Write ``table`` of the odd export as CHUNKS files; return their paths."""
    data = pq.read_table(str(data_dir() / "odd" / f"{table}.parquet"))
    size = -(-data.num_rows // CHUNKS)
    staged = []
    for i in range(CHUNKS):
        path = f"{folder}/staged-{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * size, size), path)
        staged.append(path)
    return staged


def arrive(staged: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for path in staged:
        os.link(path, f"{inbox}/{os.path.basename(path).removeprefix('staged-')}")


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_paid_orders_resume(spark, scratch_dir):
    base = f"{scratch_dir}/stream-paid"
    os.makedirs(base, exist_ok=True)
    staged = split_table("user_actions", base)
    inbox, state = f"{base}/inbox", f"{base}/state"
    for part in (staged[:2], staged[2:]):
        arrive(part, inbox)
        events = live.read_stream(spark, inbox, "user_actions", files_per_batch=1)
        run(live.run_upserts(live.paid_order_updates(events), state))
    batch = orders.paid_orders(Tables.read(spark, str(data_dir() / "odd")).user_actions)
    assert same_rows(live.read_paid_orders(spark, state), batch)


def test_daily_revenue_resume_with_two_streams(spark, scratch_dir):
    base = f"{scratch_dir}/stream-revenue"
    os.makedirs(base, exist_ok=True)
    staged_orders = split_table("shop_orders", base)
    staged_events = split_table("user_actions", base)
    tables = Tables.read(spark, str(data_dir() / "odd"))
    state = f"{base}/state"
    # Events run ahead of orders in the first part and behind in the second.
    for order_part, event_part in ((staged_orders[:2], staged_events[:4]), (staged_orders[2:], staged_events[4:])):
        arrive(order_part, f"{base}/orders")
        arrive(event_part, f"{base}/events")
        shop = live.read_stream(spark, f"{base}/orders", "shop_orders", files_per_batch=1)
        events = live.read_stream(spark, f"{base}/events", "user_actions", files_per_batch=2)
        deltas = live.revenue_delta_updates(live.order_signals(shop, events, tables.products))
        run(live.run_upserts(deltas, state, transform=live._sum_day_deltas))
    assert same_rows(live.read_daily_revenue(spark, state), orders.daily_revenue(tables))


def test_counters_equal_batch(spark, scratch_dir):
    base = f"{scratch_dir}/stream-counters"
    os.makedirs(base, exist_ok=True)
    tables = Tables.read(spark, str(data_dir() / "odd"))
    arrive(split_table("user_actions", base), f"{base}/events")
    arrive(split_table("courier_actions", base), f"{base}/couriers")

    events = live.read_stream(spark, f"{base}/events", "user_actions", files_per_batch=2)
    run(live.run_upserts(live.daily_action_count_updates(events), f"{base}/actions"))
    expected = diagnostics.daily_action_counts(tables.user_actions).select("date", "action", "events")
    assert same_rows(live.read_daily_action_counts(spark, f"{base}/actions"), expected)

    events = live.read_stream(spark, f"{base}/events", "user_actions", files_per_batch=2)
    run(live.run_upserts(live.user_first_time_updates(events), f"{base}/firsts"))
    assert same_rows(live.read_user_first_day(spark, f"{base}/firsts"), users.user_first_day(tables.user_actions))

    deliveries = live.read_stream(spark, f"{base}/couriers", "courier_actions", files_per_batch=2)
    run(live.run_upserts(live.courier_day_updates(deliveries), f"{base}/couriers-state"))
    got = live.read_courier_day_deliveries(spark, f"{base}/couriers-state")
    want = (
        tables.courier_actions.where(F.col("action") == "deliver_order")
        .groupBy("courier_id", event_date("time").alias("date"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .withColumn("reached_five", F.col("deliveries") >= 5)
    )
    assert same_rows(got, want)


def test_exports_are_read_whole_and_never_from_old_state(spark, scratch_dir):
    root = f"{scratch_dir}/stream-export"
    data = pq.read_table(str(data_dir() / "odd" / "user_actions.parquet"))
    os.makedirs(root)
    pq.write_table(data.slice(0, 200), f"{root}/user_actions.parquet")
    first = live.run_paid_orders(spark, root)
    assert same_rows(first, orders.paid_orders(spark.read.parquet(f"{root}/user_actions.parquet")))
    os.rename(f"{root}/user_actions.parquet", f"{root}/replaced")
    os.makedirs(f"{root}/user_actions.parquet")
    for i in range(3):
        pq.write_table(data.slice(i * 300, 300), f"{root}/user_actions.parquet/part-{i}.parquet")
    second = live.run_paid_orders(spark, root)
    assert second.count() > 0
    assert same_rows(second, orders.paid_orders(spark.read.parquet(f"{root}/user_actions.parquet")))


def test_revenue_of_many_orders_needs_no_python_call_each(spark, scratch_dir):
    root = f"{scratch_dir}/stream-many"
    ids = spark.range(6).withColumnRenamed("id", "order_id")
    time = F.lit("2022-09-01 10:00:00").cast("timestamp_ntz")
    ids.select("order_id", time.alias("creation_time"), F.array(F.lit(1), F.lit(9)).cast("array<bigint>").alias("product_ids")).write.parquet(f"{root}/orders")
    ids.where("order_id > 0").select(F.lit(1).cast("bigint").alias("user_id"), "order_id", F.lit("create_order").alias("action"), time.alias("time")).write.parquet(f"{root}/events")
    products = spark.sql("select 1L as product_id, 'tea' as name, cast(2.5 as decimal(18, 2)) as price")
    signals = live.order_signals(
        live.read_stream(spark, f"{root}/orders", "shop_orders"), live.read_stream(spark, f"{root}/events", "user_actions"), products
    )
    query = live.run_upserts(live.revenue_delta_updates(signals), f"{root}/state", transform=live._sum_day_deltas)
    run(query)
    operators = {state["operatorName"] for progress in query.recentProgress for state in progress["stateOperators"]}
    assert operators == {"stateStoreSave"}
    assert [str(row.revenue) for row in live.read_daily_revenue(spark, f"{root}/state").collect()] == ["12.50"]
