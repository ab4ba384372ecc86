"""Documents in flat token files, found by their end-of-document ids alone.

A flat file holds the ids of one document after another, without an index. It is read in blocks, and
each block is searched at once for the end id. A prefix scan over the blocks then tells each where it
lies in its file, how many documents ended before it, and where the document began that runs into it.
The scan has two levels, so a very large file isn't ordered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.session import shared_dir

RUN = 4_096  # blocks in a run of the scan's lower level


def read_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """The files under ``path`` as rows of ``file`` (its name), ``block`` and ``data``.

    Files are only listed at first; then each task reads the byte ranges of its own blocks, so a file may be of
    any size. ``block_bytes`` must be a multiple of an id's size. The folder must be in a file system that
    Arrow opens.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for row in batch.to_pylist():
                system, name = fs.FileSystem.from_uri(row["path"])
                with system.open_input_file(name) as file:
                    file.seek(row["block"] * block_bytes)
                    data = file.read(block_bytes)
                yield pa.record_batch({"file": [name.rsplit("/", 1)[-1]], "block": pa.array([row["block"]], pa.int64()), "data": pa.array([data], pa.binary())})

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes)))
    blocks = files.select(F.regexp_replace("path", "^file:/+", "file:///").alias("path"), number.alias("block"))
    return blocks.repartition("path", "block").mapInArrow(read, "file string, block long, data binary")


def token_counts(blocks: DataFrame, end_id: int, id_type: str = "<u2") -> DataFrame:
    """One row for each document: ``file``, ``document`` (its number from 0), ``start`` and ``n_tokens``.

    ``blocks`` has ``file``, ``block`` (in order, gaps allowed) and ``data``, whole ids of the numpy
    type ``id_type``. ``start`` counts the ids before the document and ``n_tokens`` leaves out the end
    id, so two end ids in a row enclose a document of 0 tokens. ``closed`` is false for ids after a
    file's last end id. Null or empty blocks hold no ids. Repeated blocks are read as often as they
    come. Further columns are ignored.
    """
    shared_dir(blocks.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for data in batch["data"]:
                ids = np.frombuffer(data.as_buffer() or b"", id_type)
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == end_id))
            yield pa.record_batch({"file": batch["file"], "block": batch["block"], "size": pa.array(sizes, pa.int64()),
                                   "ends": pa.array(ends, pa.list_(pa.int64()))})

    found = (blocks.select(F.col("file").cast("string").alias("file"), F.col("block").cast("long").alias("block"), "data")
             .mapInArrow(search, "file string, block long, size long, ends array<long>")
             .withColumn("run", F.floor(F.col("block") / RUN)).checkpoint())  # the scan reads this three times, the files once
    before = Window.partitionBy("file", "run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summed = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    # Within a run: ids and documents before each block, and where the document began that runs into it.
    inner = (found.withColumn("at", summed("size", before)).withColumn("documents", summed(F.size("ends"), before))
             .withColumn("next", F.when(F.size("ends") > 0, F.col("at") + F.element_at("ends", -1) + 1))
             .withColumn("open", F.max("next").over(before)))
    runs = inner.groupBy("file", "run").agg(F.sum("size").alias("size"), F.sum(F.size("ends")).alias("ended"), F.max("next").alias("next"))
    earlier = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    outer = (runs.withColumn("run_at", summed("size", earlier)).withColumn("run_documents", summed("ended", earlier))
             .withColumn("run_next", F.col("run_at") + F.col("next"))
             .withColumn("run_open", F.coalesce(F.max("run_next").over(earlier), F.lit(0))))
    placed = inner.join(outer.select("file", "run", "run_at", "run_documents", "run_open"), ["file", "run"])
    stops = F.transform("ends", lambda e: e + F.col("run_at") + F.col("at"))
    first = F.coalesce(F.col("run_at") + F.col("open"), F.col("run_open"))
    closed = (placed.where(F.size("ends") > 0).select("file", (F.col("run_documents") + F.col("documents")).alias("before"), first.alias("first"), stops.alias("stops"))
              .select("file", "before", "first", "stops", F.posexplode("stops").alias("k", "stop"))
              .withColumn("start", F.when(F.col("k") == 0, F.col("first")).otherwise(F.try_element_at("stops", F.greatest("k", F.lit(1))) + 1))
              .select("file", (F.col("before") + F.col("k")).alias("document"), "start", (F.col("stop") - F.col("start")).alias("n_tokens"), F.lit(True).alias("closed")))
    whole = outer.groupBy("file").agg(F.sum("size").alias("size"), F.sum("ended").alias("document"), F.coalesce(F.max("run_next"), F.lit(0)).alias("start"))
    rest = whole.where("start < size").select("file", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.unionByName(rest)
