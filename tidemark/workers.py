"""Make the few helpers that run inside Python workers self-contained.

Functions handed to ``mapInPandas`` or pandas UDFs are pickled by reference to their module, so
every executor would need this package installed. The modules holding such helpers register here
to be pickled by value instead: their code travels with the task and executors need only the
standard library, pandas and PySpark.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
