"""Fixity audit of web archives: find damaged records by comparing Merkle trees.

An archive is a sequence of WARC records at increasing offsets.  Each record has a
digest; records within one range of offsets form a node, whose digest covers its
records in order; ``FANOUT`` neighbouring nodes form a node above, up to one root
per archive.  Two replicas with equal roots are equal.  Where roots differ, only
the branches that differ are followed down, to the records at fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

RANGE_BYTES = 1 << 20
FANOUT = 16


def warc_record(uri: Column, body: Column, record_id: Column) -> Column:
    """A WARC response record as bytes; null parts count as empty."""
    body = F.coalesce(body.cast("binary"), F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"), _uuid(record_id),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
        F.lit("\r\nWARC-Block-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def _uuid(record_id: Column) -> Column:
    digits = F.sha2(F.coalesce(record_id.cast("string"), F.lit("")).cast("binary"), 256)
    cuts = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return F.concat_ws("-", *[F.substring(digits, start, size) for start, size in cuts])


def with_offsets(records: DataFrame, archive: str, order: str, record: str) -> DataFrame:
    """``records`` with ``offset``: the bytes before each record in its archive.

    An archive is one file of bounded size, so its records fit one task.
    """
    before = Window.partitionBy(archive).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.octet_length(record)).over(before), F.lit(0)))


def record_digests(records: DataFrame, archive: str = "archive", offset: str = "offset", record: str = "record") -> DataFrame:
    """(archive, offset, digest), one row per place.

    Records that repeat a place share a digest over their number and contents.  A null
    archive or offset reads as an empty name or offset -1, a null record as empty.
    """
    digest = F.sha2(F.coalesce(F.col(record).cast("binary"), F.lit(b"")), 256)
    return (
        records.select(
            F.coalesce(F.col(archive).cast("string"), F.lit("")).alias("archive"),
            F.coalesce(F.col(offset).cast("long"), F.lit(-1)).alias("offset"), digest.alias("d"),
        )
        .groupBy("archive", "offset")
        .agg(F.count("d").alias("n"), F.min("d").alias("low"), F.max("d").alias("high"), F.bit_xor(F.xxhash64("d")).alias("all"))
        .select("archive", "offset", F.when(F.col("n") == 1, F.col("low")).otherwise(
            F.sha2(F.concat_ws(",", "n", "low", "high", "all").cast("binary"), 256)).alias("digest"))
    )


def _joined_digest(order: str) -> Column:
    """One digest over child digests in order, each with its place."""
    children = F.array_sort(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c[order], c["digest"])), ",").cast("binary"), 256)


def merkle_levels(digests: DataFrame, height: int, range_bytes: int = RANGE_BYTES) -> list[DataFrame]:
    """(archive, node, digest) per level, from the offset ranges up to the roots (node 0)."""
    level = digests.withColumn("node", F.floor(F.greatest("offset", F.lit(0)) / range_bytes))
    levels = [level.groupBy("archive", "node").agg(_joined_digest("offset").alias("digest"))]
    for _ in range(height):
        above = levels[-1].withColumn("child", F.col("node")).withColumn("node", F.floor(F.col("node") / FANOUT))
        levels.append(above.groupBy("archive", "node").agg(_joined_digest("child").alias("digest")))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ, with both; null where a side lacks the key."""
    both = left.withColumnRenamed("digest", "expected").join(right.withColumnRenamed("digest", "found"), keys, "full")
    return both.filter(~F.col("expected").eqNullSafe(F.col("found")))


def audit_replica(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records that differ: (archive, offset, status, expected, found).

    Both tables have ``archive``, ``offset`` and ``record``.  ``status`` is ``changed``,
    ``missing`` (only in the original) or ``extra`` (only in the replica).  Equal
    replicas, also two empty ones, give no rows.
    """
    checkpoint_dir(original.sparkSession)
    sides = [record_digests(side).checkpoint() for side in (original, replica)]
    last = max((side.agg(F.max("offset")).first()[0] or 0) for side in sides)
    height = 0
    while last // range_bytes >= FANOUT**height:
        height += 1
    trees = [merkle_levels(side, height, range_bytes) for side in sides]
    keys = ["archive", "node"]
    suspects = _differing(trees[0][-1], trees[1][-1], keys).select(keys)
    for level in range(height - 1, -1, -1):
        parents = suspects.withColumnRenamed("node", "parent")
        below = [
            t[level].withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi")
            for t in trees
        ]
        suspects = _differing(*[b.drop("parent") for b in below], keys).select(keys)
    node = F.floor(F.greatest("offset", F.lit(0)) / range_bytes)
    records = [s.withColumn("node", node).join(suspects, keys, "left_semi").drop("node") for s in sides]
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return _differing(*records, ["archive", "offset"]).select("archive", "offset", status.alias("status"), "expected", "found")
