"""Shipping Python functions to Spark's Python workers.

Functions that run inside ``applyInPandas`` or ``mapInPandas`` are pickled on
the driver and unpickled by the Python workers.  By default a function of an
importable module is pickled by reference, so every worker would need this
package installed.  Registering a module for pickling by value ships its
functions (and the module-level helpers they use) with the task instead.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[module_name])
