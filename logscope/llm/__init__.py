"""Operators that prepare text for language-model training.

Executors need no copy of this package: its functions travel to Python workers by value.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
