"""Make Python code used inside tasks importable on every executor.

Functions that run in Python workers (pandas UDFs, ``mapInPandas`` and
streaming state functions) are pickled by value when their module is
registered here, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
