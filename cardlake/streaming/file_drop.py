"""Generic load-each-file-once ingestion of dropped files.

Files landing in a folder are read by a ``binaryFile`` stream whose
checkpoint records every processed path; each micro-batch applies a
caller's transform to every file on the executors and appends the rows to a
table partitioned by batch id (a replayed batch overwrites its own
partition). Processed files are moved to an archive folder by the source,
so each file loads exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_file_drop_ingest(spark: SparkSession, landing_dir: str, name_pattern: str,
                           transform: Callable[[str, bytes], Iterator[dict]], schema: str, table_path: str,
                           checkpoint_path: str, archive_dir: str | None = None,
                           max_files_per_trigger: int = 100) -> StreamingQuery:
    """Stream files whose base name matches ``name_pattern`` (a regex anchored at the start).

    ``transform(path, content)`` yields dicts with the ``schema`` columns.
    """
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = list(transform(path, bytes(content)))
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length long, content binary")
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    files = reader.load(landing_dir).filter(
        F.regexp_extract("path", r"([^/]*)$", 1).rlike("^(?:" + name_pattern + ")"))

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("path", "content").mapInPandas(apply, schema)
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_path)

    return (files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())
