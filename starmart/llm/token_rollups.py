"""Token totals kept up to date by signed changes.

Totals per source, language and tokenizer version are sums, so a change to the corpus
only adds its own share: a new document counts plus, a withdrawn one minus, a
recounted one the difference.  Each batch of changes is aggregated and committed
once under its name; committing it again changes nothing, and a batch that stopped
half-way never counts.

The store is a folder: ``changes/<attempt>`` holds a batch's aggregated changes, and an
empty marker ``commits/<batch>/<attempt>`` makes it count.  Nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def signed_changes(changes: DataFrame) -> DataFrame:
    """Aggregated changes per key.

    ``changes`` has the keys, ``change`` (``insert``, ``delete`` or ``revise``),
    ``n_tokens`` (the count now; for a delete the count withdrawn) and
    ``old_tokens`` (for a revision the count before).  Missing counts are 0; rows
    with another or no kind of change are ignored.  A null key is a group of its own.
    """
    now, before = (F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in ("n_tokens", "old_tokens"))
    kind = F.col("change")
    docs = F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0)
    tokens = F.when(kind == "insert", now).when(kind == "delete", -now).otherwise(now - before)
    return (
        changes.filter(kind.isin("insert", "delete", "revise"))
        .groupBy(*KEYS)
        .agg(F.sum(docs).cast("long").alias("n_docs"), F.sum(tokens).cast("long").alias("n_tokens"))
    )


class TokenRollup:
    """The totals in one store folder on storage that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *parts]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, *parts: str) -> list[str]:
        path, files = self._path(*parts)
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch's changes; False, without reading them, if the batch is in already."""
        if not batch or "/" in batch:
            raise ValueError(f"a batch name is a non-empty text without slashes, not {batch!r}")
        if self._names("commits", batch):
            return False
        attempt = uuid.uuid4().hex
        signed_changes(changes).write.parquet(f"{self.folder}/changes/{attempt}")
        marker, files = self._path("commits", batch, attempt)
        files.create(marker, False).close()
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version over all committed batches.

        If two writers committed one batch at the same time, one of them counts.  Keys
        whose documents are all withdrawn stay, with zero totals.
        """
        # A commit that stopped before its marker leaves an empty folder, which counts for nothing.
        counted = [attempts[0] for batch in self._names("commits") if (attempts := self._names("commits", batch))]
        if not counted:
            return self.spark.createDataFrame([], SCHEMA)
        changes = self.spark.read.schema(SCHEMA).parquet(*[f"{self.folder}/changes/{a}" for a in counted])
        return changes.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
