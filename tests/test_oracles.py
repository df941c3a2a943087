"""Every job with stated SQL returns exactly the SQL's rows (as a multiset).

Runs on ``sf0.01`` and on ``odd``, the small export with NULL keys, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows, normalise
from tests.conftest import data_dir
from unitecon import jobs
from unitecon.oracles import oracle_queries

ORACLES = oracle_queries()
EXPORTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("export", EXPORTS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, scratch_dir, name, export):
    root = str(data_dir() / export)
    job = getattr(jobs, name)
    kwargs = {}
    if "output_root" in job.__code__.co_varnames:
        kwargs["output_root"] = f"{scratch_dir}/{export}"
    df = job(spark, root, **kwargs)
    columns, expected = duckdb_rows(root, ORACLES[name])
    assert df.columns == columns
    got = normalise(df.collect())
    want = normalise(expected)
    assert len(got) == len(want), diff(got, want)
    assert sorted(map(repr, got)) == sorted(map(repr, want)), diff(got, want)
