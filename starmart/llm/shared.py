"""What jobs share between tasks and steps: objects sent to every worker, and tables written on the way."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from starmart.session import work_path


class Shared:
    """A broadcast object whose class the executors need not have installed."""

    def __init__(self, spark: SparkSession, value: Any):
        self._sent = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get(self) -> Any:
        """The object; the same one for all tasks of a Python worker."""
        held = self._sent.value
        if "object" not in held:
            held["object"] = pickle.loads(held["pickled"])
        return held["object"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once under the shared checkpoint folder and read from there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
