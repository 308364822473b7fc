"""Serialize the library's task code for distribution to Python workers."""

import sys

from pyspark import cloudpickle


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they do not need to be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
