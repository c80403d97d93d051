"""A table kept current by batches: a base version plus a log of deltas.

Each applied batch writes only its delta (the rows it adds or changes) to a
fresh folder and then a small commit record naming the folder, its kind and the
transaction id below which everything has been applied.  Readers merge the last base with the deltas after it; every few
batches a compaction writes the merged table as a new base, so reads stay
bounded while each batch writes only what it changed.

Only committed folders are read, so a run that stops between writing data and
its record leaves an ignored folder and the batch is applied again on
restart; callers skip the transactions that are already recorded, so applying
a batch twice changes nothing, whatever the batch sizes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import storage

BASE = "base"
DELTA = "delta"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"
        self.compact_every = compact_every

    def commits(self) -> list[dict]:
        names = storage.list_names(self.spark, self.log)
        versions = sorted({n.partition(".")[0] for n in names if n[0].isdigit()})
        found = [storage.read_record(self.spark, f"{self.log}/{v}") for v in versions]
        return [record for record in found if record is not None]

    def applied_below(self) -> int | None:
        """All transactions with a lower id have been applied."""
        return max((c["below"] for c in self.commits() if c["below"] is not None), default=None)

    def _write(self, frame: DataFrame, kind: str, below: int | None) -> None:
        version = len(self.commits())
        path = f"{self.root}/v{version:05d}-{kind}-{uuid.uuid4().hex[:8]}"
        frame.write.parquet(path)
        record = {"version": version, "below": below, "path": path, "kind": kind}
        storage.write_record(self.spark, f"{self.log}/{version:05d}", record)

    def parts(self) -> tuple[DataFrame | None, list[tuple[int, DataFrame]]]:
        """The last base and the (version, delta) frames committed after it."""
        commits = self.commits()
        bases = [i for i, c in enumerate(commits) if c.get("kind", BASE) == BASE]
        if not bases:
            return None, []
        start = bases[-1]
        base = self.spark.read.parquet(commits[start]["path"])
        deltas = [(c["version"], self.spark.read.parquet(c["path"])) for c in commits[start + 1 :]]
        return base, deltas

    def current(self, merge: Callable[[DataFrame, list[tuple[int, DataFrame]]], DataFrame]) -> DataFrame | None:
        """The table as of the last commit, merging the base and its deltas with ``merge``."""
        base, deltas = self.parts()
        if base is None:
            return None
        return merge(base, deltas) if deltas else base

    def commit_base(self, table: DataFrame, below: int | None) -> None:
        self._write(table, BASE, below)

    def commit_delta(
        self,
        delta: DataFrame,
        below: int,
        merge: Callable[[DataFrame, list[tuple[int, DataFrame]]], DataFrame],
    ) -> None:
        """Record one batch's delta; compact into a new base every few deltas."""
        self._write(delta, DELTA, below)
        _, deltas = self.parts()
        if len(deltas) >= self.compact_every:
            self.commit_base(self.current(merge), None)
