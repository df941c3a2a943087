"""Per-user sequence numbers match a brute-force numbering, even when one
user holds most of the events and spans many partitions."""

from __future__ import annotations

import datetime as dt

from unitecon.operators.sequence import number_user_actions
from unitecon.sources.schemas import USER_ACTIONS
from unitecon.sources.tables import read_table, table_path
from tests.conftest import data_dir


def brute_force(rows):
    """Sort by (user with NULLs first, time, order NULLs last, action), count per user."""
    key = lambda r: (r[0] is not None, r[0] or 0, r[3], r[1] is None, r[1] or 0, r[2])
    out, last, n = [], object(), 0
    for r in sorted(rows, key=key):
        n = n + 1 if r[0] == last else 1
        last = r[0]
        out.append((*r, n))
    return sorted(out, key=repr)


def test_hot_user_spanning_partitions(spark):
    base = dt.datetime(2022, 8, 24)
    rows = []
    # Made-up log: user 999 holds 4,000 of 4,600 events, with exact repeats,
    # NULL orders and NULL users mixed in.
    for i in range(4000):
        rows.append((999, 1000 + i // 3, "create_order", base + dt.timedelta(seconds=i // 2)))
    for u in range(300):
        rows.append((u, 5000 + u, "create_order", base + dt.timedelta(minutes=u)))
        rows.append((u, None if u % 7 == 0 else 6000 + u, "cancel_order", base + dt.timedelta(minutes=u)))
    rows += [(None, 1, "create_order", base)] * 3
    df = spark.createDataFrame(rows, USER_ACTIONS)
    got = sorted((tuple(r) for r in number_user_actions(df, partitions=16).collect()), key=repr)
    assert got == brute_force(rows)


def test_odd_export_matches_brute_force(spark):
    df = read_table(spark, table_path(str(data_dir() / "odd"), "user_actions"), "user_actions")
    rows = [tuple(r) for r in df.collect()]
    got = sorted((tuple(r) for r in number_user_actions(df, partitions=7).collect()), key=repr)
    assert got == brute_force(rows)
