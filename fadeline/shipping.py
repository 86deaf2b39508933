"""Sending task code along with the tasks, so that executors need not install this library."""

from types import ModuleType

from pyspark import cloudpickle


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialise the functions of ``module`` by value. It must import nothing from this library."""
    cloudpickle.register_pickle_by_value(module)
