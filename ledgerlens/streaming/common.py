"""Shared pieces of the streaming jobs.

Every job reads files as a stream with a declared schema, processes each
micro-batch with ``foreachBatch`` and writes its output under a folder named
for the batch id. Replaying a batch after a failure (Spark replays exactly the
files logged for it) overwrites the same folder, so output is exactly once;
the query's checkpoint makes a restart resume where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, schema: T.StructType, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a table folder (or over one local file, by name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches under ``root`` (empty with ``schema`` when none)."""
    try:
        return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
