"""Make functions that run inside Python workers independent of how the package is installed.

Pandas UDFs are pickled on the driver and unpickled in executor Python
workers.  Functions of an installed package are pickled by reference, which
fails on executors where the package is not installed; registering a
module for pickling by value ships its code with each task instead.
"""

from __future__ import annotations

import types

from pyspark import cloudpickle


def ship_by_value(module: types.ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
