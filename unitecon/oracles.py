"""DuckDB SQL stating what each job returns, used to test the Spark plans.

Each job's SQL lives beside the module that builds the job, as
``<job>.sql``. It reads views named ``shop_orders``, ``products``,
``user_actions`` and ``courier_actions``. Rounded ratios are computed in
exact integer hundredths, since DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``.sql`` file in the package."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(PACKAGE.rglob("*.sql"))}
