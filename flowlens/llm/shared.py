"""Small helpers of the corpus jobs: tables, written intermediates and per-process models."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import remove_run_folder, run_folder, table_path

_KEPT: dict[str, Any] = {}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared work folder, so that later steps read it
    instead of repeating the work, also after executors were lost."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class NewestTable:
    """Written steps of one job that reads each step once; only the newest takes up room."""

    def __init__(self, job: str):
        self.job = job
        self.path: str | None = None

    def written(self, df: DataFrame) -> DataFrame:
        """``df`` as a table; the step before, which ``df`` was made from, is removed."""
        path = run_folder(df.sparkSession, self.job)
        df.write.parquet(path)
        if self.path:
            remove_run_folder(df.sparkSession, self.path)
        self.path = path
        return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(kind: str, key: str, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, made once per worker process and ``key``.

    Only the newest value of each kind is kept, so a long-lived worker does not
    gather the models of past jobs."""
    if _KEPT.get(kind, ("",))[0] != key:
        _KEPT[kind] = (key, build())
    return _KEPT[kind][1]


def range_bits(spark: SparkSession) -> int:
    """How many leading hash bits part an aggregation: at least one range for every shuffle partition."""
    return max(4, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
