"""Loading raw text lines and structured records into typed request tables.

Text lines are decoded and parsed with built-in expressions; malformed lines
are flagged, never raised, and set aside with their origin. Structured
records are deduplicated on ``request_id`` and written partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.text import invalid_reason
from logscope.functions.timecols import day_of
from logscope.session import scratch_path
from logscope.sources.requests import PARSED_COLUMNS, decoded_lines, parsed_lines, unified_requests
from logscope.sources.sinks import merge_new_rows, read_table, write_table
from logscope.sources.tables import ACCESS_LOG_COLUMNS, access_log, log_files, log_lines

REQUESTS_COLUMNS = (*ACCESS_LOG_COLUMNS, "day")


def decode_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line decoded from Windows-1252, repeats kept."""
    return decoded_lines(log_lines(spark, data_dir)).withColumnRenamed("record", "line")


def parse_log_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed request rows from raw lines, written as the text requests table.

    The table is partitioned by ``is_valid`` so reports read only valid rows.
    Returns the table as written.
    """
    out_path = out_path or scratch_path(spark, "parsed_requests")
    parsed = parsed_lines(log_lines(spark, data_dir))
    write_table(parsed, out_path, ["is_valid"])
    return read_table(out_path, parsed).select(*PARSED_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Lines that fail to parse, with their file's server and landing time and a reason."""
    out_path = out_path or scratch_path(spark, "quarantine")
    bad = parsed_lines(log_lines(spark, data_dir)).where(~F.col("is_valid"))
    files = log_files(spark, data_dir).select("file_name", "server", "landed_at")
    out = bad.join(files, "file_name", "left").select(
        "file_name", "line_no", "server", "landed_at", "record", invalid_reason(F.col("record")).alias("reason"))
    write_table(out, out_path)
    return read_table(out_path, out)


def file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest file checked against the lines that arrived."""
    lines = log_lines(spark, data_dir)
    delivered = lines.select("file_name", "line_no", F.octet_length("raw").alias("_len")).distinct()
    per_file = delivered.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("max_line_no"),
        F.sum(F.col("_len") + 1).cast("long").alias("delivered_bytes"))
    rows = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    manifest = log_files(spark, data_dir).select("file_name", "server", "size_bytes")
    out = manifest.join(per_file, "file_name", "left").join(rows, "file_name", "left")
    lines_n = F.coalesce("lines", F.lit(0)).cast("long")
    delivered_n = F.coalesce("delivered_bytes", F.lit(0)).cast("long")
    return out.select(
        "file_name", "server", "size_bytes", lines_n.alias("lines"), "max_line_no",
        delivered_n.alias("delivered_bytes"),
        (F.coalesce("_rows", F.lit(0)) - lines_n).cast("long").alias("repeated_rows"),
        F.coalesce((delivered_n == F.col("size_bytes")) & (lines_n == F.col("max_line_no")),
                   F.lit(False)).alias("complete"),
    )


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text server and rotation day: files, and how long after rotation they landed.

    Late files delay every report that reads text lines; this shows which
    servers deliver late and when. Lags are in seconds.
    """
    files = log_files(spark, data_dir)
    lag = F.timestamp_diff("SECOND", F.col("rotated_at"), F.col("landed_at"))
    return files.groupBy("server", F.col("rotated_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.avg(lag).alias("mean_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.count_if(lag > 86_400).alias("over_a_day"),
    )


def structured_requests(records: DataFrame) -> DataFrame:
    """One row per ``request_id`` with all record columns and ``day``."""
    return records.select(*ACCESS_LOG_COLUMNS).distinct().withColumn("day", day_of("ts"))


def ingest_access_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Structured records written as the requests table, partitioned by day.

    Rerunning over the same input rewrites the same day partitions with the
    same rows, so the table is unchanged.
    """
    out_path = out_path or scratch_path(spark, "requests")
    requests = structured_requests(access_log(spark, data_dir))
    write_table(requests, out_path, ["day"])
    return read_table(out_path, requests).select(*REQUESTS_COLUMNS)


def upsert_access_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge records into the requests table one arrival day at a time.

    Each arrival day is a batch; a batch inserts only request ids the table
    lacks (see :func:`merge_new_rows`), so reruns and resumed batches add
    nothing. The loop runs once per arrival date, a count bounded by the
    calendar rather than the data.
    """
    out_path = out_path or scratch_path(spark, "requests_upsert")
    records = access_log(spark, data_dir).withColumn("_arrival", F.col("received_at").cast("date"))
    dates = [r[0] for r in records.select("_arrival").distinct().orderBy("_arrival").collect()]
    for d in dates:
        batch = structured_requests(records.where(F.col("_arrival") == F.lit(d)))
        merge_new_rows(spark, batch, out_path, ["request_id"], "day", "arrival", d.isoformat())
    if not dates:
        return structured_requests(records).select(*REQUESTS_COLUMNS)
    return spark.read.parquet(out_path).select(*REQUESTS_COLUMNS)


def unify_requests(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Structured and valid text requests written as one table, keyed by source."""
    out_path = out_path or scratch_path(spark, "unified_requests")
    unified = unified_requests(access_log(spark, data_dir), log_lines(spark, data_dir)).withColumn("day", day_of("ts"))
    write_table(unified, out_path, ["source", "day"])
    return read_table(out_path, unified).select(
        "source", "source_key", "seq", "host", "ts", "tz_offset", "method", "resource", "protocol",
        "status", "bytes")


BAD_ADDRESS = r"^(\d+)\.(\d+)\.(\d+)\.(\d+)$"


def access_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: re-sent copies, late arrivals, missing fields and odd values.

    Each record is first reduced to what is counted of it. Copies are then told by these few numbers, so no
    task holds whole records.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    octets = [F.regexp_extract("host", BAD_ADDRESS, i) for i in range(1, 5)]
    is_address = F.col("host").rlike(BAD_ADDRESS)
    over = F.greatest(*[o.cast("decimal(38,0)") for o in octets]) > 255
    odd = {
        "null_offset": F.col("tz_offset").isNull(),
        "odd_offset": F.col("tz_offset").isNotNull() & (F.col("tz_offset") != "-0400"),
        "null_bytes": F.col("bytes").isNull(),
        "empty_request": F.col("method").isNull(),
        "bad_address": is_address & over,
    }
    records = access_log(spark, data_dir).select("server", "request_id", micros.alias("_micros"), *[c.alias(name) for name, c in odd.items()])
    requests = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return requests.groupBy("server").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("requests"), (F.sum("_rows") - F.count(F.lit(1))).alias("resent"),
        F.count_if(F.col("_micros") > 3_600_000_000).alias("late"),
        # Whole seconds rounded down: received_at carries microseconds, ts does not.
        F.max(F.floor(F.col("_micros") / 1_000_000)).cast("long").alias("max_delay_s"),
        *[F.count_if(name).alias(name) for name in odd])


# Reference SQL (DuckDB dialect, tables as views).

ACCESS_LOG_QUALITY_SQL = """
WITH rows_per AS (SELECT server, count(*) AS rows FROM access_log GROUP BY server),
req AS (SELECT DISTINCT * FROM access_log),
per AS (
  SELECT server, count(*) AS requests,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
         CAST(max(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0)) AS BIGINT) AS max_delay_s,
         count(*) FILTER (WHERE tz_offset IS NULL) AS null_offset,
         count(*) FILTER (WHERE tz_offset IS NOT NULL AND tz_offset <> '-0400') AS odd_offset,
         count(*) FILTER (WHERE bytes IS NULL) AS null_bytes,
         count(*) FILTER (WHERE method IS NULL) AS empty_request,
         count(*) FILTER (WHERE regexp_full_match(host, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
                          AND list_max(list_transform(string_split(host, '.'), lambda x: TRY_CAST(x AS DOUBLE))) > 255)
           AS bad_address
  FROM req GROUP BY server)
SELECT p.server, r.rows, p.requests, r.rows - p.requests AS resent, p.late, p.max_delay_s, p.null_offset,
       p.odd_offset, p.null_bytes, p.empty_request, p.bad_address
FROM per p JOIN rows_per r USING (server)
"""

FILE_ARRIVAL_LAG_SQL = """
WITH f AS (SELECT server, CAST(rotated_at AS DATE) AS day,
                  datediff('second', rotated_at, landed_at) AS lag FROM log_files)
SELECT server, day, count(*) AS files, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 86400) AS over_a_day
FROM f GROUP BY server, day
"""

FILE_COMPLETENESS_SQL = """
WITH d AS (SELECT DISTINCT file_name, line_no, octet_length(raw) AS len FROM log_lines),
per AS (SELECT file_name, count(*) AS lines, max(line_no) AS max_line_no,
               CAST(sum(len + 1) AS BIGINT) AS delivered_bytes FROM d GROUP BY file_name),
n AS (SELECT file_name, count(*) AS rows FROM log_lines GROUP BY file_name)
SELECT f.file_name, f.server, f.size_bytes, coalesce(p.lines, 0) AS lines, p.max_line_no,
       coalesce(p.delivered_bytes, 0) AS delivered_bytes,
       coalesce(n.rows, 0) - coalesce(p.lines, 0) AS repeated_rows,
       coalesce(coalesce(p.delivered_bytes, 0) = f.size_bytes AND coalesce(p.lines, 0) = p.max_line_no, false)
         AS complete
FROM log_files f LEFT JOIN per p USING (file_name) LEFT JOIN n USING (file_name)
"""
