"""Run catalog queries concurrently, once per dataset, and cache the results across tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from spendmill.queries.catalog import get_all_queries
from spendmill.session import temporary_scratch


class Results:
    """Cache of query results, keyed by query name and dataset.

    Queries run in a thread pool because a single small query leaves most cores idle.
    """

    def __init__(self, spark: SparkSession, data_dirs: Mapping[str, str]) -> None:
        self._spark, self._data_dirs = spark, data_dirs
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._started: dict[tuple[str, str], Future[pa.Table]] = {}

    def start(self, keys: Iterable[tuple[str, str]]) -> None:
        for key in keys:
            if key not in self._started:
                self._started[key] = self._pool.submit(self._run, *key)

    def __call__(self, name: str, data: str) -> pa.Table:
        self.start([(name, data)])
        return self._started[name, data].result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, name: str, data: str) -> pa.Table:
        with temporary_scratch(self._spark):
            return get_all_queries()[name](self._spark, self._data_dirs[data]).toArrow()
