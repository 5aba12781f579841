"""Structured Streaming versions of the snapshot load, merge and counts.

Sources are streams of snapshot lines or page captures, for example
``spark.readStream.schema(...).option("maxFilesPerTrigger", 1).parquet(landing)``
over a landing folder where files of lines arrive. Each job writes through
``foreachBatch`` into folders keyed by the batch id: after a stop, Spark
replays an unfinished batch with the same id and the same input, and the
replay overwrites its own output, so no row is lost or written twice. Only
the ``batch=<id>`` folders a stream writes under its target are ever
replaced, and only by the replay of that same batch. The merging stream
replaces nothing: it writes new versions of partitions and then switches to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankpanel.sources import pages as PG
from rankpanel.sources import sinks
from rankpanel.sources import snapshots as S

LINES_SCHEMA = "path string, line_no int, line string, arrived_at timestamp"
PAGES_SCHEMA = "page_id bigint, url string, captured_at timestamp, html string"


def read_landing(spark: SparkSession, landing: str, schema: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _rows_before(spark: SparkSession, target: str, batch_id: int) -> int:
    """Rows loaded by the batches before ``batch_id``, from their reports."""
    if not sinks.table_exists(spark, f"{target}/report"):
        return 0
    earlier = spark.read.parquet(f"{target}/report").filter(F.col("batch") < batch_id)
    return earlier.agg(F.sum("rows_inserted")).first()[0] or 0


def stream_load_snapshots(lines: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Load streamed snapshot lines into ``target/rows`` (partitioned by batch,
    year and round) with per-file inserted and skipped counts in ``target/report``.
    Late files load like any other; there is no watermark. Ids go on without
    gaps from batch to batch, whatever the number of files."""
    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = S.loading_rows(batch).persist()
        before = _rows_before(batch.sparkSession, target, batch_id)
        loaded = S.assign_load_ids(parsed.filter("loads").select(
            *S.TEXT_COLUMNS, "opening_rank", "closing_rank", "year", "round",
            F.col("path").alias("source_path"), F.col("line_no").alias("source_line"))
        ).withColumn("id", F.col("id") + before)
        (loaded.write.mode("overwrite").partitionBy("year", "round")
         .parquet(f"{target}/rows/batch={batch_id}"))
        report = (parsed.groupBy("path", "year", "round")
                  .agg(F.count_if("loads").alias("rows_inserted"),
                       F.count_if(~F.col("loads")).alias("rows_skipped")))
        report.write.mode("overwrite").parquet(f"{target}/report/batch={batch_id}")
        parsed.unpersist()

    return _run(lines.writeStream.foreachBatch(each), checkpoint, available_now)


def read_stream_load(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/rows").select(
        "id", *S.TEXT_COLUMNS, "opening_rank", "closing_rank", "year", "round",
        "source_path", "source_line")


def stream_upsert_snapshots(lines: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Merge each batch into the current table by natural key; the later file
    (arrival time, then path, then line) wins, whatever the batch split."""
    def each(batch: DataFrame, batch_id: int) -> None:
        rows = S.loading_rows(batch).filter("loads").select(
            *S.TEXT_COLUMNS, "opening_rank", "closing_rank", "year", "round",
            F.col("path").alias("source_path"), F.col("line_no").alias("source_line"),
            "arrived_at")
        sinks.merge_by_key(rows, target)

    return _run(lines.writeStream.foreachBatch(each), checkpoint, available_now)


def stream_rows_per_round(lines: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Stateful per-file row counts (Spark state store), written per batch as
    updates; :func:`read_rows_per_round` folds them into counts per round."""
    loaded = S.loading_rows(lines).filter("loads")
    per_file = (loaded.groupBy("year", "round", "path")
                .agg(F.count("*").alias("rows"), F.max("arrived_at").alias("last_arrival")))

    def each(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{target}/updates/batch={batch_id}"))

    return _run(per_file.writeStream.outputMode("update").foreachBatch(each), checkpoint,
                available_now)


def read_rows_per_round(spark: SparkSession, target: str) -> DataFrame:
    """Latest state of every file, summed per year and round."""
    updates = spark.read.parquet(f"{target}/updates")
    latest = (updates.groupBy("year", "round", "path")
              .agg(F.max_by(F.struct("rows", "last_arrival"), "batch").alias("_s")))
    return (latest.groupBy("year", "round")
            .agg(F.sum("_s.rows").alias("rows"), F.count("*").alias("files"),
                 F.max("_s.last_arrival").alias("last_arrival")))


def stream_scrape_pages(pages: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Extract table rows of streamed captures into ``target/rows``, with the
    status of every page as a side output in ``target/status``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        tables = PG.page_tables(batch).persist()
        rows = (tables.filter(F.col("status") == "ok")
                .select("page_id", F.posexplode("rows").alias("pos", "cells"))
                .select("page_id", (F.col("pos") + 1).cast("int").alias("row_no"), "cells"))
        rows.write.mode("overwrite").parquet(f"{target}/rows/batch={batch_id}")
        (tables.select("page_id", "status", "row_count").write.mode("overwrite")
         .parquet(f"{target}/status/batch={batch_id}"))
        tables.unpersist()

    return _run(pages.writeStream.foreachBatch(each), checkpoint, available_now)


def read_stream_pages(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/rows").select("page_id", "row_no", "cells")
