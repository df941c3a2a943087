"""How many orders couriers have under way at once.

Every accepted order adds one at its start and takes one away at its end. The
running total is built in levels, each with a bounded window: instants within a
second (at most a million, being microseconds), seconds within an hour, then
hours. No task needs all events, however many an hour holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitecon.sources.schemas import ACCEPT_ORDER, DELIVER_ORDER

_HOUR = "cast(to_date(at) as timestamp_ntz) + make_dt_interval(0, hour(at), 0, 0)"
_SECOND = "cast(to_date(at) as timestamp_ntz) + make_dt_interval(0, hour(at), minute(at), floor(second(at)))"


def delivery_spans(courier_actions: DataFrame) -> DataFrame:
    """``order_id, start, end``: first accept and the first delivery from then on."""
    known = courier_actions.where(F.col("order_id").isNotNull() & F.col("action").isin(ACCEPT_ORDER, DELIVER_ORDER))
    accepted = F.min(F.when(F.col("action") == ACCEPT_ORDER, F.col("time"))).over(Window.partitionBy("order_id"))
    delivered = F.when((F.col("action") == DELIVER_ORDER) & (F.col("time") >= F.col("start")), F.col("time"))
    return (
        known.select("order_id", "action", "time", accepted.alias("start"))
        .groupBy("order_id")
        .agg(F.min("start").alias("start"), F.min(delivered).alias("end"))
        .dropna()
    )


def _net() -> Column:
    return F.col("accepted") - F.col("delivered")


def _before(within: Window) -> Column:
    """Orders opened less orders closed by the rows before this one."""
    return F.coalesce(F.sum(_net()).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _combined(rows: DataFrame, unit: str) -> DataFrame:
    """Joins neighbouring rows into one per ``unit``; ``peak`` counts from its start."""
    parts = rows.withColumn("unit", F.expr(unit))
    within = Window.partitionBy("unit").orderBy("at")
    return (
        parts.withColumn("peak", F.col("peak") + _before(within))
        .groupBy("unit")
        .agg(
            F.sum("accepted").alias("accepted"),
            F.sum("delivered").alias("delivered"),
            F.max("peak").alias("peak"),
            F.min("first").alias("first"),
        )
        .withColumnRenamed("unit", "at")
    )


def hourly_open_deliveries(courier_actions: DataFrame) -> DataFrame:
    """Accepted, delivered and open orders of every hour in which any starts or ends."""
    ends = F.inline(
        F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("accepted"), F.lit(0).alias("delivered")),
            F.struct(F.col("end").alias("at"), F.lit(0).alias("accepted"), F.lit(1).alias("delivered")),
        )
    )
    instants = (
        delivery_spans(courier_actions)
        .select(ends)
        .groupBy("at")
        .agg(F.sum("accepted").alias("accepted"), F.sum("delivered").alias("delivered"))
        .select("at", "accepted", "delivered", _net().alias("peak"), F.col("at").alias("first"))
    )
    hours = _combined(_combined(instants, _SECOND), _HOUR).withColumn("carried", _before(Window.orderBy("at")))
    # Orders carried into the hour are open in it unless something happens at
    # its very first instant, which then decides.
    at_start = F.when(F.col("first") > F.col("at"), F.col("carried"))
    return hours.select(
        F.col("at").alias("hour"),
        "accepted",
        "delivered",
        F.greatest(F.col("carried") + F.col("peak"), at_start).alias("peak_open"),
        (F.col("carried") + _net()).alias("open_at_end"),
    )
