"""Structured Streaming jobs: continuous ingestion, running totals and lockouts.

Every job reads a file stream (new Parquet files as they land) and processes
each micro-batch with ``foreachBatch``. Exactly-once results come from the
stream checkpoint together with idempotent writes: batch ``n`` only ever
replaces partitions tagged ``batch=n``, and it skips keys that batches before
``n`` already stored (:func:`logscope.sources.sinks.merge_new_rows`). A batch
that is replayed after a crash therefore rewrites the same rows, and nothing is
lost or repeated. Deduplication is exact and keeps no per-key state in memory:
the stored table is the state, and the anti join only reads the partitions of
the days a batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logscope.functions.text import decode_cp1252, parse_records
from logscope.functions.timecols import day_of, epoch_seconds, from_epoch_seconds
from logscope.plans.blocked_log import LOCKOUT, LOCKOUT_CHANGES, refused_changes, standing
from logscope.sources.batches import BATCH, compact, stored
from logscope.sources.requests import PARSED_COLUMNS
from logscope.sources.sinks import merge_new_rows, read_table, write_table
from logscope.sources.tables import ACCESS_LOG_COLUMNS

REQUESTS = ("request_id BIGINT, server STRING, host STRING, ts TIMESTAMP_NTZ, tz_offset STRING, method STRING, resource STRING, "
            f"protocol STRING, status INT, bytes BIGINT, received_at TIMESTAMP_NTZ, day DATE, {BATCH} INT")
EPOCH_DATE = dt.date(1970, 1, 1)


BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """New Parquet files under ``path`` as a stream, oldest first.

    Without ``files_per_batch``, a batch takes all files that have landed, up to :data:`BATCH_BYTES`. A delivery
    of many files then costs one batch, not one for each file.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).option("latestFirst", "false").parquet(path)


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _stored(table: str, like: DataFrame) -> DataFrame:
    return stored(like.sparkSession, table, like.schema)


def _store_requests(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Merge a batch of structured records into the requests table; returns new requests."""
    spark = batch.sparkSession
    records = batch.select(*ACCESS_LOG_COLUMNS, day_of("ts").alias("day"))
    return merge_new_rows(spark, records, table, ["request_id"], "day", BATCH, batch_id, _stored, reread=True)


def ingest_access_log_stream(records: DataFrame, table: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Keep the requests table current: one row per ``request_id``, late records kept."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _store_requests(batch, batch_id, table)

    return start(records, handle, checkpoint, available_now)


def ingest_log_lines_stream(lines: DataFrame, table: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Keep the text requests table current: one row per ``(file_name, line_no)``.

    The table is partitioned by the date in the file name (the file's rotation
    time), so the repeated-delivery check reads only those days. Lines of files
    without a date in their name share the partition ``undated``. Only lines
    that are new are parsed.
    """
    def parsed(new: DataFrame) -> DataFrame:
        return parse_records(new.withColumn("record", decode_cp1252("raw"))).select(*PARSED_COLUMNS, "file_day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.regexp_extract("file_name", r"_(\d{8})T\d{6}", 1)
        lines = batch.select("file_name", "line_no", "raw", F.when(day == "", "undated").otherwise(day).alias("file_day"))
        merge_new_rows(batch.sparkSession, lines, table, ["file_name", "line_no"], "file_day", BATCH, batch_id, _stored, parsed)

    return start(lines, handle, checkpoint, available_now)


def follow_log_files(added: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the text requests table current while log files are still written.

    ``added`` comes from :func:`logscope.sources.tail.follow`. A line's number is its place in its range plus
    the lines of the file's earlier ranges. Each batch keeps one row for each range it read, from which later
    batches count on, and replaces its own partitions only, so a batch that is repeated changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ranges = batch.groupBy("file_name", "begin").agg(F.count(F.lit(1)).alias("lines"))
        write_table(ranges.withColumn(BATCH, F.lit(batch_id)), f"{table}/ranges", [BATCH])
        earlier = Window.partitionBy("file_name").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
        known = read_table(f"{table}/ranges", ranges.withColumn(BATCH, F.lit(batch_id))).where(F.col(BATCH) <= batch_id)
        files = ranges.select("file_name").distinct()
        before = (known.join(files, "file_name", "left_semi").withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
                  .where(F.col(BATCH) == batch_id).select("file_name", "begin", "before"))
        lines = batch.join(before, ["file_name", "begin"]).select(
            "file_name", (F.col("before") + F.col("place") + 1).alias("line_no"), decode_cp1252("raw").alias("record"))
        write_table(parse_records(lines).select(*PARSED_COLUMNS, F.lit(batch_id).alias(BATCH)), f"{table}/requests", [BATCH])
        batch.unpersist()

    return start(added, handle, checkpoint, available_now)


def read_followed(spark: SparkSession, table: str) -> DataFrame:
    """All lines that :func:`follow_log_files` has stored so far."""
    return spark.read.parquet(f"{table}/requests").select(*PARSED_COLUMNS)


def add_totals(new: DataFrame, totals: str, batch_id: int) -> None:
    """Store what a batch's ``new`` requests add to the totals by host, resource and second.

    Each total reads only the columns it needs, and times are written out once a second, not once a request.
    """
    def by(dim: str, key: Column, value: Column) -> DataFrame:
        sums = new.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("hits"), F.sum(F.coalesce("bytes", F.lit(0))).cast("long").alias("total_bytes"))
        return sums.select(F.lit(dim).alias("dim"), value.alias("value"), "hits", "total_bytes")

    key = F.col("_key")
    second = F.date_format(from_epoch_seconds(key), "yyyy-MM-dd HH:mm:ss")
    inc = by("host", F.col("host"), key).unionByName(by("resource", F.col("resource"), key)).unionByName(by("second", epoch_seconds("ts"), second))
    write_table(inc.withColumn(BATCH, F.lit(batch_id)), totals, [BATCH])


def traffic_totals_stream(records: DataFrame, table: str, totals: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Running hits and bytes by host, resource and second.

    Each batch stores its new requests, aggregates only those, and writes the
    increments as partition ``batch=n`` of ``totals``; :func:`read_totals`
    sums the increments. Counting only newly stored requests makes re-sent
    copies count once, and a replayed batch overwrites its own increments.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _store_requests(batch, batch_id, table)
        add_totals(new, totals, batch_id)

    return start(records, handle, checkpoint, available_now)


TOTALS = f"dim STRING, value STRING, hits BIGINT, total_bytes BIGINT, {BATCH} BIGINT"


def _summed(increments: DataFrame) -> DataFrame:
    return increments.groupBy("dim", "value").agg(F.sum("hits").cast("long").alias("hits"),
                                                  F.sum("total_bytes").cast("long").alias("total_bytes"))


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Current totals: the sum of every batch's increments."""
    return _summed(stored(spark, totals, StructType.fromDDL(TOTALS)))


def read_requests(spark: SparkSession, table: str) -> DataFrame:
    """The structured requests stored so far."""
    like = spark.createDataFrame([], REQUESTS)
    return stored(spark, table, like.schema).drop(BATCH)


def compact_tables(spark: SparkSession, requests: str | None = None, totals: str | None = None, blocked: str | None = None) -> None:
    """Merge the many small files that streams leave in their tables, while streams and readers go on.

    Names the requests table, the totals of :func:`traffic_totals_stream` and the folder of
    :func:`blocked_requests_stream`, where they are kept. Totals are added up, and lockouts and refused
    requests that were withdrawn are left out. Doing it again at once changes nothing.
    """
    def net(keys: tuple[str, ...]):
        return lambda rows: standing(rows, keys).withColumn("sign", F.lit(1).cast(rows.schema["sign"].dataType))

    work = [(requests, REQUESTS, None), (totals, TOTALS, _summed)] + [(blocked and f"{blocked}/{name}", schema, merge) for name, schema, merge in (
        ("logins", f"host STRING, t BIGINT, request_id BIGINT, _kind INT, {BATCH} INT", None),
        ("lockouts", f"{LOCKOUT_CHANGES}, {BATCH} INT", net(LOCKOUT)), ("changes", REFUSED, net(LOCKOUT_COLUMNS)))]
    for table, schema, merge in work:
        if table:
            compact(spark, table, StructType.fromDDL(schema), merge)


LOCKOUT_COLUMNS = ("request_id", "host", "ts", "method", "resource", "status", "bytes")
REFUSED = ("request_id BIGINT, host STRING, ts TIMESTAMP_NTZ, method STRING, resource STRING, status INT, bytes BIGINT, "
           f"sign BIGINT, {BATCH} BIGINT")


def blocked_requests_stream(records: DataFrame, table: str, blocked: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Lockout results kept current as records arrive, in any order and days late.

    A late login can start, move or cancel lockouts after it, so each batch appends the requests that are
    refused from now on and those that no longer are (:func:`logscope.plans.blocked_log.refused_changes`).
    Only hosts with new logins are walked, from the earliest of these on. Every output is tagged with the
    batch, so a replayed batch rewrites the same partitions. :func:`read_blocked` reads the result.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _store_requests(batch, batch_id, table).select(*LOCKOUT_COLUMNS, epoch_seconds("ts").alias("t"))

        def earlier(begin: int, end: int) -> DataFrame:
            day = [EPOCH_DATE + dt.timedelta(days=t // 86_400) for t in (begin, end)]  # only these days are read
            requests = stored(batch.sparkSession, table, StructType.fromDDL(REQUESTS))
            return requests.where(F.col("day").between(*map(F.lit, day)) & (F.col(BATCH) < batch_id)).select(*LOCKOUT_COLUMNS, epoch_seconds("ts").alias("t"))

        changes = refused_changes(new, earlier, blocked, BATCH, batch_id)
        write_table(changes.withColumn(BATCH, F.lit(batch_id)), f"{blocked}/changes", [BATCH])

    return start(records, handle, checkpoint, available_now)


def read_blocked(spark: SparkSession, blocked: str) -> DataFrame:
    """Refused requests as of the latest batch."""
    return standing(stored(spark, f"{blocked}/changes", StructType.fromDDL(REFUSED)), LOCKOUT_COLUMNS)
