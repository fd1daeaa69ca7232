"""Broadcast a value of bounded size once to each Python worker."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Serializes the wrapped value with its class definitions, which executors cannot import."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast `value`. Each worker reuses its copy, including any caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
