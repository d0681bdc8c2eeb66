"""Structured Streaming jobs over landed files.

Sources are folders where files arrive (Parquet exports of order lines or
questions, CSV files of order lines); the file source tracks which files it
has read in the checkpoint, so a restarted job neither re-reads nor skips a
file. Sinks are exactly-once:

* appends go to Spark's file sink, whose commit log makes each micro-batch
  visible once;
* running totals are written per micro-batch into ``batch=<id>`` folders with
  overwrite, so a replayed batch replaces its own output; ``latest`` reads the
  newest row per key across batches.

Every job runs until the given trigger is done; ``available_now=True``
processes everything that has landed and stops, which is how scheduled
incremental runs and tests use it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopsight.functions.columns import clean_measure, parse_day_first
from shopsight.operators.questions import route
from shopsight.sources.feed_csv import QUARANTINE_COLUMNS, TYPED_COLUMNS, classify_lines, split_records

BATCH = "batch"


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval).start()


def _batch_writer(path: str):
    """foreachBatch function: overwrite this batch's own folder."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id:012d}")
    return write


def latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Newest row per key across the per-batch folders written by a job."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in set(keys) | {BATCH}]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def compact_latest(spark: SparkSession, path: str, keys: Sequence[str], target: str) -> str:
    """Write the newest row per key of a per-batch sink as one table at
    ``target`` (replacing it), so readers need not scan every batch folder.
    Run between micro-batches or on a schedule; the batch folders stay the
    source of truth and can be expired afterwards by the operator."""
    latest(spark, path, keys).write.mode("overwrite").parquet(target)
    return target


# ---------------------------------------------------------------- monthly sales

def monthly_sales_stream(spark: SparkSession, source: str, schema: T.StructType,
                         sink: str, checkpoint: str, files_per_batch: int = 1,
                         allowed_lateness: str | None = None, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Keep monthly sales totals current as order-line files land.

    Rows whose order date does not parse are left out. State holds one total
    per month; with ``allowed_lateness`` (for example "400 days") months older
    than the watermark on the order date are finalised and dropped from state,
    otherwise every month stays open so that no late line is ever lost.
    """
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))
    dated = lines.select(F.trunc(parse_day_first(F.col("order_date")), "month").alias("ds"),
                         clean_measure(lines, "sales").alias("_s"))
    dated = dated.where(F.col("ds").isNotNull())
    if allowed_lateness:
        dated = (dated.withColumn("_t", F.col("ds").cast("timestamp"))
                 .withWatermark("_t", allowed_lateness))
    totals = dated.groupBy("ds").agg(F.coalesce(F.sum("_s"), F.lit(0.0)).alias("y"))
    writer = (totals.writeStream.outputMode("update").foreachBatch(_batch_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now, interval)


# ---------------------------------------------------------------- discount alerts

def discount_loss_alert_stream(spark: SparkSession, source: str, schema: T.StructType,
                               sink: str, checkpoint: str, files_per_batch: int = 1,
                               threshold: float = 0.4, duplicate_window: str | None = None,
                               available_now: bool = True,
                               interval: str = "1 minute") -> StreamingQuery:
    """Append an alert for every arriving line sold above ``threshold``
    discount at a loss, once per row id.

    State remembers the ids of alerting lines. With ``duplicate_window`` (for
    example "30 days" of arrival time) older ids are forgotten, but a line that
    first comes that much behind the newest is then dropped; by default no
    alert is ever lost.
    """
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))
    d, p = clean_measure(lines, "discount"), clean_measure(lines, "profit")
    alerts = (lines.where((d > threshold) & (p < 0))
              .select("row_id", "order_id", "customer_id", d.alias("discount"),
                      p.alias("profit"), "ingested_at")
              .withColumn("_t", F.col("ingested_at").cast("timestamp")))
    if duplicate_window:
        alerts = alerts.withWatermark("_t", duplicate_window).dropDuplicatesWithinWatermark(["row_id"])
    else:
        alerts = alerts.dropDuplicates(["row_id"])
    alerts = alerts.drop("_t")
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _start(writer, available_now, interval)


# ---------------------------------------------------------------- question routing

def question_routing_stream(spark: SparkSession, source: str, schema: T.StructType,
                            sink: str, checkpoint: str, files_per_batch: int = 1,
                            lateness: str | None = None, available_now: bool = True,
                            interval: str = "1 minute") -> StreamingQuery:
    """Count questions per calendar day of asking and route, per micro-batch.

    State holds one count per day and route. With ``lateness`` (for example
    "7 days") days that far behind the newest question are closed and later
    questions for them are dropped; by default every question counts.
    """
    qs = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
          .parquet(source))
    asked = qs.where(F.col("question").isNotNull()).withColumn("_t", F.col("asked_at").cast("timestamp"))
    if lateness:
        asked = asked.withWatermark("_t", lateness)
    routed = (asked.groupBy(F.window("_t", "1 day").alias("w"), route(F.col("question")).alias("route"))
              .agg(F.count(F.lit(1)).alias("questions"))
              .select(F.to_date(F.col("w.start")).alias("day"), "route", "questions"))
    writer = (routed.writeStream.outputMode("update").foreachBatch(_batch_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now, interval)


# ---------------------------------------------------------------- feed ingest

def feed_ingest_stream(spark: SparkSession, landing: str, base: str, sink: str,
                       quarantine: str, checkpoint: str, files_per_batch: int = 1,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Ingest landed CSV order-line files as they arrive, a whole file at a time.

    Each file is read as one text value and split into numbered lines, which
    ``feed_lines_stream`` ingests. ``file_name`` is the file's path relative to
    ``base``.
    """
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("maxFilesPerTrigger", files_per_batch).load(landing))
    prefix = base.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    name = F.regexp_replace(F.regexp_replace(path, "^file:", ""), "^" + _regex_quote(prefix), "")
    lines = (files.select(name.alias("file_name"),
                          F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "line"))
             .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))
    return feed_lines_stream(lines, sink, quarantine, checkpoint, available_now, interval)


def feed_lines_stream(lines: DataFrame, sink: str, quarantine: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Ingest a stream of CSV order lines (file_name, line_no, line).

    Lines are parsed, validated and typed like the batch ingest. Valid records
    are appended to ``sink`` and invalid ones to ``quarantine``, both per
    micro-batch with overwrite of the batch's own folder, so a replay never
    duplicates. Headers and empty lines, such as the one after a file's last
    line break, are no records.
    """
    def write(batch_df: DataFrame, batch_id: int) -> None:
        parsed = classify_lines(batch_df).persist()  # both tables are written from one parse
        typed, bad = split_records(parsed)
        typed.select(*TYPED_COLUMNS).write.mode("overwrite").parquet(
            f"{sink}/{BATCH}={batch_id:012d}")
        bad.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
            f"{quarantine}/{BATCH}={batch_id:012d}")
        parsed.unpersist()

    writer = (lines.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now, interval)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended by a per-batch job, without the batch column."""
    return spark.read.parquet(path).drop(BATCH)
