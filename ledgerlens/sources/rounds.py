"""Rounds of an iterative job, stored one by one so that a stopped run goes on where it was.

Each round's rows are written as Parquet and then vouched for by a small record, so
lineage never grows beyond one round and half-written rounds are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import storage


class RoundStore:
    """Committed rounds under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _data(self, k: int) -> str:
        return f"{self.folder}/round-{k:04d}"

    def _marker(self, k: int) -> str:
        return f"{self.folder}/round-{k:04d}.committed"

    def _committed_rounds(self) -> list[int]:
        names = storage.list_names(self.spark, self.folder)
        return sorted({int(n[len("round-") : len("round-") + 4]) for n in names if ".committed." in n})

    def last_committed(self) -> tuple[int, dict] | None:
        for k in reversed(self._committed_rounds()):
            info = self.info(k)
            if info is not None:
                return k, info
        return None

    def commit(
        self,
        k: int,
        rows: DataFrame,
        info: dict | Callable[[DataFrame], dict],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Store a round and its record; ``info`` may be computed from the stored rows."""
        path = self._data(k)
        if storage.exists(self.spark, path):
            # A stopped run left uncommitted output for this round; write beside it.
            path = f"{path}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path, partitionBy=partition_by)
        stored = self.spark.read.parquet(path)
        record = info(stored) if callable(info) else info
        storage.write_record(self.spark, self._marker(k), dict(record, path=path))
        return stored

    def info(self, k: int) -> dict | None:
        """The record of round ``k``, if it was committed."""
        return storage.read_record(self.spark, self._marker(k))

    def read_committed(self, k: int, info: dict) -> DataFrame:
        return self.spark.read.parquet(info.get("path", self._data(k)))

    def read_all(self) -> DataFrame:
        """The rows of all committed rounds together."""
        infos = [(k, self.info(k)) for k in self._committed_rounds()]
        return self.spark.read.parquet(*[info.get("path", self._data(k)) for k, info in infos])

    def step(self, k: int, make: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        """Round ``k``: read if it was committed, else made and committed now."""
        info = self.info(k)
        if info is not None:
            return self.read_committed(k, info)
        return self.commit(k, make(), {"round": k}, partition_by)
