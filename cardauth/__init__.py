"""Card-transaction authorization on Spark, for tables and streams.

Functions of this package run inside Spark's Python workers (Arrow scans and
stateful stream functions). The package registers itself to be pickled by
value, so executors do not need it installed.
"""

from __future__ import annotations

import sys


def _ship_by_value() -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
