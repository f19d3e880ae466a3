"""Shipping executor-side Python with the tasks that run it.

Functions that run inside ``mapInPandas`` or ``foreachBatch`` are pickled
with their code rather than by module reference, so executors need only
PySpark and its Python dependencies, not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Modules are shipped whole where a task refers to them, with the functions they import.
ship_by_value(__name__)
