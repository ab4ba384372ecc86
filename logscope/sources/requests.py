"""The requests tables every report reads: deduplicated, typed, with epoch seconds.

Structured records can be re-sent: a copy equals an earlier row in every
column. Deduplication is therefore a ``distinct`` over ``request_id`` plus only
the columns a job needs. Spark plans that as a partial and a final
``HashAggregate`` around one shuffle, reads only those columns from Parquet, and
never buffers a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.text import decode_cp1252, parse_records
from logscope.functions.timecols import epoch_seconds

PARSED_COLUMNS = ("file_name", "line_no", "host", "ts", "tz_offset", "method", "resource",
                  "protocol", "status", "bytes", "record", "is_valid")

UNIFIED_COLUMNS = ("source", "source_key", "seq", "host", "ts", "tz_offset", "method",
                   "resource", "protocol", "status", "bytes")

STRUCTURED = "structured"
TEXT = "text"


def distinct_requests(access_log: DataFrame, columns: Iterable[str] = (), with_t: bool = True) -> DataFrame:
    """One row per ``request_id`` with the named columns (and ``t`` if asked).

    ``t`` is ``ts`` in whole epoch seconds. Only ``request_id`` and the named
    columns are read.
    """
    cols = [c for c in dict.fromkeys(["request_id", *columns]) if c != "t"]
    if with_t and "ts" not in cols:
        cols.append("ts")
    out = access_log.select(*cols).distinct()
    if with_t:
        out = out.withColumn("t", epoch_seconds("ts"))
    return out


def decoded_lines(log_lines: DataFrame) -> DataFrame:
    """``file_name, line_no, record``: every delivered line decoded, repeats kept."""
    return log_lines.select("file_name", "line_no", decode_cp1252("raw").alias("record"))


def parsed_lines(log_lines: DataFrame) -> DataFrame:
    """One typed row per distinct ``(file_name, line_no)``; malformed lines flagged.

    Repeated deliveries carry identical bytes, so the distinct runs over the raw
    key and bytes before any parsing work.
    """
    distinct_raw = log_lines.select("file_name", "line_no", "raw").distinct()
    with_record = distinct_raw.select("file_name", "line_no", decode_cp1252("raw").alias("record"))
    return parse_records(with_record).select(*PARSED_COLUMNS)


def text_requests(log_lines: DataFrame) -> DataFrame:
    """Valid parsed lines with epoch seconds ``t``."""
    return parsed_lines(log_lines).where("is_valid").withColumn("t", epoch_seconds("ts"))


# Order of requests within a second, over all servers: structured ones first, by request_id, then text lines.
SITE_ORDER = ("source", "file_name", "line_no")


def site_requests(access_log: DataFrame, log_lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Structured and text requests together, with ``source, source_key``, ``t`` and :data:`SITE_ORDER`.

    A structured request has its ``request_id`` as ``line_no`` and no file name, so rows can be put in
    order without numbering them first. Copies of a line are dropped after parsing: a filter on the result
    then goes first, and only the named columns are shuffled.
    """
    columns = list(columns)
    structured = distinct_requests(access_log, ["host", *columns]).select(
        F.lit(STRUCTURED).alias("source"), F.col("request_id").cast("string").alias("source_key"),
        F.lit("").alias("file_name"), F.col("request_id").alias("line_no"), "t", "host", *columns)
    text = parse_records(decoded_lines(log_lines)).where("is_valid").withColumn("t", epoch_seconds("ts"))
    text = text.select("file_name", "line_no", "t", "host", *columns).distinct().select(
        F.lit(TEXT).alias("source"), F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("source_key"),
        "file_name", "line_no", "t", "host", *columns)
    return structured.unionByName(text)


def unified_requests(access_log: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Structured and text requests in one table keyed by ``(source, source_key)``.

    ``seq`` orders requests within a source: the ``request_id`` for structured
    rows and, for text rows, the rank of ``(file_name, line_no)`` among valid
    text rows. The rank comes from a range-partitioned sort with per-partition
    offsets, so no single task numbers every line.
    """
    from logscope.operators.ordering import number_rows

    structured = distinct_requests(
        access_log, ["host", "ts", "tz_offset", "method", "resource", "protocol", "status", "bytes"],
        with_t=False,
    ).select(
        F.lit(STRUCTURED).alias("source"), F.col("request_id").cast("string").alias("source_key"),
        F.col("request_id").alias("seq"), "host", "ts", "tz_offset", "method", "resource",
        "protocol", "status", "bytes",
    )
    text = parsed_lines(log_lines).where("is_valid").drop("record", "is_valid")
    text = number_rows(text, ["file_name", "line_no"], "seq")
    text = text.select(
        F.lit(TEXT).alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("source_key"),
        "seq", "host", "ts", "tz_offset", "method", "resource", "protocol", "status", "bytes",
    )
    return structured.unionByName(text)
