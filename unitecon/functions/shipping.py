"""Shipping the few Python functions that run inside Spark's Python workers.

Grouped-state and per-partition pandas functions are pickled by value, so
executors need pandas and pyarrow but not an installed copy of this
package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
