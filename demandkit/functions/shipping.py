"""Make the package's functions travel with the tasks that use them.

Grouped and batched Python jobs (``applyInPandas``, ``mapInPandas``) run in
Python workers on executors, which may not have this package installed.
Registering the package with cloudpickle's pickle-by-value mode serialises
the functions a task needs together with the task, so executors need only
NumPy, pandas and PyArrow.
"""

from __future__ import annotations

import importlib

_REGISTERED = False


def ship_with_tasks() -> None:
    global _REGISTERED
    if _REGISTERED:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(importlib.import_module("demandkit"))
    _REGISTERED = True
