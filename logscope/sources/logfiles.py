"""Reading raw access-log text files into ``file_name, line_no, raw`` rows.

The text source hands each line over as its raw bytes (no character decoding
happens on read), so casting the value to binary recovers the Windows-1252
bytes exactly; :func:`logscope.functions.text.decode_cp1252` decodes them later.
Rows carry the same columns as the ``log_lines`` table, so every text job runs
on files read this way.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.session import shared_dir

# A one-byte-per-character code page: splitting text in it never alters bytes.
BYTE_TRANSPARENT = "ISO-8859-1"

# A line ends at a Windows, Unix or old Mac line ending, which is no part of it.
LINE_END = "\r\n|\r|\n"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files in ``path`` and all its folders with 1-based line numbers per file.

    A large file is read as several splits in parallel. Each line's number is
    its position inside its split plus the lines of the file's earlier splits,
    found from one row per split, so no task numbers a whole file. The scan is
    checkpointed first so that split membership and positions stay fixed.
    ``file_name`` is the file's path below the folder that ``path`` names (see
    :func:`base_folder`), such as ``<server>/<date>/<file>``, so files with the
    same name in different folders stay apart. Lines end as in
    :data:`LINE_END`, which is what the text source splits at unless told otherwise.
    """
    shared_dir(spark)
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").cast("binary").alias("raw"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    splits = lines.groupBy("_path", "_start", "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_start", "_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_pid", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.join(F.broadcast(offsets), ["_path", "_start", "_pid"])  # one row per split, so lines stay where they are
    return numbered.select(
        _below(F.col("_path"), base_folder(spark, path)).alias("file_name"),
        (F.col("_before") + pos - F.col("_first") + 1).cast("long").alias("line_no"),
        "raw",
    )


def base_folder(spark: SparkSession, path: str) -> str:
    """The folder below which files read from ``path`` are named, as a full address.

    That is ``path`` itself, cut before its first folder with a wildcard.
    """
    fixed = re.split(r"[*?\[{]", path, maxsplit=1)
    base = path if len(fixed) == 1 else fixed[0][:fixed[0].rfind("/") + 1] or "."
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(base)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(folder).toUri().toString().rstrip("/")


def _below(path: Column, base: str) -> Column:
    """A file's path below ``base``; the file's own name if ``base`` is the file."""
    plain = F.regexp_replace(path, "^file:/+", "file:/")
    folder = re.sub("^file:/+", "file:/", base) + "/"
    name = F.when(plain.startswith(F.lit(folder)), F.substr(plain, F.lit(len(folder) + 1))).otherwise(
        F.regexp_extract(plain, "[^/]+$", 0))
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))  # addresses write blanks and the like as codes


def split_lines(data: DataFrame, name: str = "file_name") -> DataFrame:
    """``file_name, line_no, raw`` from one row per whole file (``_bytes``).

    A final line ending ends the last line; it does not start an empty one, and
    an empty file has no lines.
    """
    text = F.decode(F.col("_bytes"), BYTE_TRANSPARENT)
    body = F.regexp_replace(text, f"({LINE_END})\\z", "")
    lines = data.where(F.octet_length("_bytes") > 0).select(name, F.posexplode(F.split(body, LINE_END)).alias("_i", "_v"))
    return lines.select(name, (F.col("_i") + 1).cast("long").alias("line_no"),
                        F.encode(F.col("_v"), BYTE_TRANSPARENT).alias("raw"))


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Text log files landing under ``path`` as a stream of ``file_name, line_no, raw``.

    Streams cannot number rows across splits, so each landed file is read
    whole and its lines are numbered with ``posexplode``. Rotated log files
    are bounded in size, which keeps one file per task reasonable.
    """
    files = (spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", files_per_batch).load(path)
             .select(F.col("value").cast("binary").alias("_bytes"),
                     _below(F.col("_metadata.file_path"), base_folder(spark, path)).alias("file_name")))
    return split_lines(files)
