"""Exactly-once micro-batch output without overwriting anything.

Each micro-batch is written into a fresh attempt folder, and a small marker
file then records that folder as the batch's committed output. A batch that
Structured Streaming replays after a restart finds its marker and is skipped,
so no output is lost or doubled and no earlier file is replaced or removed.
Readers only see committed attempts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clicklens.session import join_path, path_exists, read_text_file, write_text_file


class CommittedBatchSink:
    """Parquet output of a streaming query, committed per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, partition_by: list[str] | None = None):
        self.spark, self.folder, self.partition_by = spark, folder, list(partition_by or [])

    def _marker(self, batch_id: int) -> str:
        return join_path(self.folder, "_commits", f"{batch_id:012d}")

    def is_committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._marker(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if self.is_committed(batch_id):
            return
        attempt = join_path(self.folder, "batches", f"batch={batch_id:012d}-{uuid.uuid4().hex}")
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(attempt)
        write_text_file(self.spark, self._marker(batch_id), attempt)

    def committed(self) -> list[tuple[int, str]]:
        """(batch_id, path) of every committed batch, in batch order."""
        jvm = self.spark.sparkContext._jvm
        commits = jvm.org.apache.hadoop.fs.Path(join_path(self.folder, "_commits"))
        fs = commits.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(commits):
            return []
        out = []
        for st in fs.listStatus(commits):
            name = st.getPath().getName()
            if name.isdigit():
                path = read_text_file(self.spark, st.getPath().toString())
                if path:
                    out.append((int(name), path.strip()))
        return sorted(out)

    def read(self, schema: str | None = None, upto: int | None = None) -> DataFrame:
        """Committed rows (of batches up to ``upto`` when given), with their ``batch_id``.

        Attempt folders are named ``batch=<id>-<attempt>``, so one scan over
        all committed attempts yields the batch id as a partition value, and
        filters on partition columns (such as a bucket) prune folders.
        """
        from pyspark.sql import functions as F
        paths = [p for b, p in self.committed() if upto is None or b <= upto]
        if not paths:
            if schema is None:
                raise ValueError("no committed batches and no schema given")
            return self.spark.createDataFrame([], schema + ", batch_id long")
        df = self.spark.read.option("basePath", join_path(self.folder, "batches")).parquet(*paths)
        return df.withColumn("batch_id", F.split(F.col("batch"), "-").getItem(0).cast("long")).drop("batch")
