"""Spark session defaults and the shared work folder.

Jobs that store intermediate tables (the prepared table, keyed rows, streaming
checkpoints, score files) write below the folder that the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so a
lost executor's work can be recomputed or re-read by another one.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution coalesces small
# shuffle partitions, turns joins with a measured small side into broadcasts,
# and splits skewed join partitions (a hot user or the unknown brand).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "clicklens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` itself, the same in every session.

    Spark adds a random folder per session to the path it uses for checkpoints,
    so that one is only the way out where the setting is absent. A session on a
    single machine gets a temporary folder if it has neither.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicklens-work-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach")
    return str(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job`` in the work folder."""
    return join_path(shared_work_dir(spark), "clicklens", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df``, written to a fresh folder for ``job`` and read back.

    What is built on it reads files that outlive any executor, and Spark knows their real size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """The folder in which ``job`` keeps its progress over ``table`` of ``data_dir``, the same in every session.

    Files may be added to the table. If a file that the job has seen is changed or gone, its rows can't be taken
    back from what was counted, so the job starts anew in another folder.
    """
    base = join_path(shared_work_dir(spark), "clicklens", job, hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    files = [f for f in input_state(spark, join_path(data_dir, f"{table}.parquet"))
             if not f[0].rsplit("/", 1)[-1].startswith(("_", "."))]
    inputs = join_path(base, "inputs")  # a list of files for each call, the latest last
    calls = [f[0] for f in input_state(spark, inputs)] if path_exists(spark, inputs) else []
    start = 0
    if calls:
        start, seen = json.loads(read_text_file(spark, calls[-1]))
        if not {tuple(f) for f in seen} <= {tuple(f) for f in files}:
            start = len(calls)
    write_text_file(spark, join_path(inputs, f"{len(calls):09d}"), json.dumps([start, files]))
    return join_path(base, f"from-{start}")


def input_state(spark: SparkSession, *paths: str) -> list[list]:
    """Path, size and modification time of every file at ``paths``, so that changed data is noticed."""
    sc, found = spark.sparkContext, []
    for path in paths:
        jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        files = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).listFiles(jpath, True)
        while files.hasNext():
            f = files.next()
            found.append([f.getPath().toString(), f.getLen(), f.getModificationTime()])
    return sorted(found)


def join_path(base: str, *parts: str) -> str:
    """Join path segments onto a local path or a URI without normalising the scheme."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        p = path[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
        return p
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a pointer) through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text_file`; None if absent."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

