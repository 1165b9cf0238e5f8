"""Reading the text tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicklens.session import join_path, new_run_dir

#: Rows of an Arrow batch that a function handles at once; long texts make large rows.
BATCH_ROWS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, by any path that Spark can read."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df``, written to the shared folder and read back.

    This cuts the lineage: what is built on it reads files that outlive any
    executor, and Spark knows the table's real size.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]],
                schema: str) -> DataFrame:
    """Apply a function to Arrow batches of at most ``BATCH_ROWS`` rows; no rows are shuffled.

    ``make`` runs once in each task and returns that function, so what it loads
    (a tokenizer, a table of weights) serves the whole task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                yield from apply(batch.slice(at, BATCH_ROWS))

    return df.mapInArrow(run, schema)
