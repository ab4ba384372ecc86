"""Table and text sinks that can be rerun or resumed without duplicating rows.

There is no transactional table format here, so idempotence comes from layout:
every write replaces whole partitions that the same input always produces
(dynamic partition overwrite), and merges only insert keys that earlier
batches did not already write.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write Parquet; with ``partition_by`` only the partitions present are replaced."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, with the columns and types of ``like``, so a table without rows can be read too."""
    return like.sparkSession.read.schema(like.schema).parquet(path)


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def repeated_keys(batch: DataFrame, key: Sequence[str], earlier: DataFrame | None) -> DataFrame:
    """The keys that ``batch`` has more than once or ``earlier`` has too (``_stored``); only keys are read."""
    found = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    stored = F.lit(False)
    if earlier is not None:
        found = found.join(earlier.select(*key, F.lit(True).alias("_known")), list(key), "left")
        stored = F.col("_known").isNotNull()
    return found.where((F.col("_rows") > 1) | stored).select(*key, stored.alias("_stored"))


def without_repeats(batch: DataFrame, key: Sequence[str], repeated: DataFrame) -> DataFrame:
    """One row of ``batch`` for each key that is not stored, given its :func:`repeated_keys`.

    Rows whose key comes once pass as they are. Only those of repeated keys are brought together.
    """
    marks = repeated.select(*[F.col(k).alias(f"_key_{k}") for k in key], "_stored")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key])
    copies = batch.join(marks.where(~F.col("_stored")), same, "left_semi").dropDuplicates(list(key))
    return batch.join(marks, same, "left_anti").unionByName(copies)


def merge_new_rows(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                   partition_col: str, batch_col: str, batch_value,
                   read: Callable[[str, DataFrame], DataFrame] | None = None,
                   complete: Callable[[DataFrame], DataFrame] | None = None, reread: bool = False) -> DataFrame:
    """Insert the rows of ``batch`` whose keys the table at ``path`` lacks.

    The table is partitioned by ``partition_col`` (a function of the key, such
    as the day of a request) and then by ``batch_col``. Rows already written by
    earlier batches (``batch_col < batch_value``) are skipped with an anti join
    on ``(partition_col, *keys)``, which reads only the partitions the batch
    touches: their values, which must not be null, are gathered first. The new rows then replace exactly the ``(partition,
    batch_value)`` partitions, so rerunning a batch, or resuming one that
    failed midway, writes the same rows again and nothing else. Returns the
    new rows. ``read`` replaces :func:`read_table` for tables that are read in
    another way. ``complete`` derives the stored columns from those of
    ``batch``, so costly ones are made for new rows only. With ``reread``, for
    a ``batch`` that comes straight from files, repeated keys are looked for
    first, and whole rows are shuffled and sorted only to write them.

    Rows are brought together by ``partition_col`` before they are written.
    Otherwise every task would write a small file for each of its values.
    """
    key, earlier = [partition_col, *keys], None
    if read_table_or_none(spark, path) is not None:
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        earlier = (read or read_table)(path, batch.select(*key).withColumn(batch_col, F.lit(batch_value))).where(
            F.col(partition_col).isin(touched) & (F.col(batch_col) < F.lit(batch_value))).select(*key)
    repeated = None
    if reread:
        repeated = repeated_keys(batch, key, earlier).persist()
        repeated.count()  # Spark then knows their size, and sends a few keys to the rows, not all rows to the keys
        fresh = without_repeats(batch, key, repeated)
    else:
        fresh = batch.repartition(*key).dropDuplicates(key)  # the join below needs the rows in the same places
        fresh = fresh if earlier is None else fresh.join(earlier, key, "left_anti")
    fresh = (complete(fresh) if complete else fresh).withColumn(batch_col, F.lit(batch_value))
    write_table(fresh.hint("rebalance", partition_col), path, [partition_col, batch_col])
    if repeated is not None:
        repeated.unpersist()
    return read_table(path, fresh).where(F.col(batch_col) == F.lit(batch_value))


def write_text_lines(lines: DataFrame, path: str, order: Sequence[str], line_col: str = "line",
                     single_file: bool = False) -> None:
    """Overwrite a headerless text output, one line per row, in ``order``.

    Range partitioning keeps the part files in order, so reading them by name
    gives the lines in order. ``single_file`` is for short reports.
    """
    ordered = lines.coalesce(1).sortWithinPartitions(*order) if single_file else lines.orderBy(*order)
    ordered.select(line_col).write.mode("overwrite").text(path)
