"""Tables that a stream writes in numbered batches, each of which it may write again.

Under its folder, a table has

* ``batch=<n>/v=<version>``: the rows of one batch.  A batch that is written again gets a new
  version, and readers take the newest complete one, so a replay replaces and never adds;
* ``merged/upto=<n>/v=<version>``: the rows of all batches up to ``n`` in few large files.
  Readers take the newest complete merge and the batches after it.  A merge shows up at once
  when it is complete; until then, and if it stops midway, readers keep what they had.

Nothing is deleted or overwritten, so a reader's files stay.  Folders that a merge covers are
never read again and may be removed by a storage rule.

A batch may also correct rows of earlier ones.  Its version folder then says so, and readers
pass all rows through the table's ``newest`` function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.publish import complete_versions, list_names, publish

CORRECTS = "corrects"


class BatchTable:
    """One such table; ``schema`` is declared, so that a table without batches reads as empty."""

    def __init__(self, spark: SparkSession, root: str, schema: str,
                 newest: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.root, self.schema, self.newest = spark, root.rstrip("/"), schema, newest
        self.columns = spark.createDataFrame([], schema).columns

    def _numbers(self, folder: str, key: str) -> list[int]:
        return sorted(int(name.split("=")[1]) for name in list_names(self.spark, folder) if name.startswith(f"{key}="))

    def _version(self, folder: str) -> list[str]:
        return complete_versions(self.spark, folder)[-1:]

    def write(self, rows: DataFrame, batch_id: int, corrects: bool = False) -> None:
        """Write the rows of one batch, in place of what it wrote before.  A write error fails the job."""
        publish(rows.select(*self.columns), f"{self.root}/batch={batch_id}", mark=CORRECTS if corrects else "")

    def last_batch(self) -> int | None:
        """The number of the newest batch."""
        return max(self._numbers(self.root, "batch"), default=None)

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch as written."""
        return self.spark.read.schema(self.schema).parquet(*self._version(f"{self.root}/batch={batch_id}"))

    def read(self, before: int | None = None, after: int | None = None) -> DataFrame:
        """The newest rows of all batches, or of those before batch ``before``.

        With ``after``, files that hold no later batch are left out; a merged file may hold both.
        """
        def wanted(number: int) -> bool:
            return before is None or number < before

        merged: list[str] = []
        upto = None
        for number in reversed(self._numbers(f"{self.root}/merged", "upto")):
            if wanted(number) and (merged := self._version(f"{self.root}/merged/upto={number}")):
                upto = number
                merged = merged if after is None or upto > after else []
                break
        paths = [path for number in self._numbers(self.root, "batch")
                 if wanted(number) and (upto is None or number > upto) and (after is None or number > after)
                 for path in self._version(f"{self.root}/batch={number}")]
        if not merged + paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*merged, *paths)
        return self.newest(rows) if any(path.endswith(CORRECTS) for path in paths) else rows

    def merge(self, upto: int | None = None) -> None:
        """Gather the batches up to ``upto`` (by default all so far) in few large files.

        Batches written meanwhile stay as they are.  Only batches that the stream has committed
        may be merged, as later writes of a merged batch are ignored.
        """
        last = self.last_batch() if upto is None else upto
        if last is not None and not self._version(f"{self.root}/merged/upto={last}"):
            publish(self.read(last + 1).hint("rebalance"), f"{self.root}/merged/upto={last}")


def drop_replaced(rows: DataFrame, key: list[str], batch_col: str) -> DataFrame:
    """``rows`` without those whose key and batch another row names in ``replaces``."""
    old = rows.where(F.col("replaces").isNotNull()).select(
        *[F.col(c).alias(f"old_{c}") for c in key], F.col("replaces").alias("old_batch"))
    same = F.col(batch_col) == F.col("old_batch")
    for c in key:
        same = same & (F.col(c) == F.col(f"old_{c}"))
    return rows.join(old, same, "left_anti")
