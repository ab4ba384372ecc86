"""The site's log for public release: pseudonyms for visitors, no search terms, all else kept.

A pseudonym is a keyed digest of the host. Host names and addresses are few enough to try them all, so a
digest without a key would give them away. The key travels to the tasks with the function that uses it, and
stands neither in the query's plan nor in anything that is written.
"""

from __future__ import annotations

import hmac
import secrets
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.text import render_log_line
from logscope.operators.ordering import number_rows
from logscope.session import scratch_path
from logscope.sources.requests import SITE_ORDER, site_requests
from logscope.sources.tables import access_log, log_lines

# Python workers get the functions by value, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEPT = ("ts", "method", "resource", "protocol", "status", "bytes")
DIGITS = 32  # hexadecimal; two of a billion hosts share them once in some 10**20 releases


def with_pseudonyms(requests: DataFrame, secret: bytes) -> DataFrame:
    """Replace ``host`` by ``visitor``: equal for equal hosts, and meaningless without the ``secret``."""
    from pyspark.sql.types import StringType, StructField, StructType

    others = [c for c in requests.columns if c != "host"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, str] = {}
        for batch in batches:
            hosts = batch["host"].to_pylist()
            for host in set(hosts) - known.keys():
                known[host] = hmac.digest(secret, b"" if host is None else b"=" + host.encode(), "sha256").hex()[:DIGITS]
            yield pa.RecordBatch.from_arrays([pa.array([known[h] for h in hosts], pa.string()), *[batch[c] for c in others]], ["visitor", *others])
            if len(known) > 100_000:
                known.clear()

    return requests.mapInArrow(run, StructType([StructField("visitor", StringType()), *[requests.schema[c] for c in others]]))


def publish_log(spark: SparkSession, data_dir: str, out_dir: str | None = None, secret: bytes | None = None) -> DataFrame:
    """All requests of the site without what identifies visitors, as a table and as ``log.txt`` in log format.

    With the same ``secret`` a visitor keeps the pseudonym in later releases. Without one, a new one is
    drawn and forgotten, so that nobody can ever link the pseudonyms to hosts.
    """
    requests = site_requests(access_log(spark, data_dir), log_lines(spark, data_dir), KEPT).drop("source_key")
    hidden = with_pseudonyms(requests.withColumn("resource", F.substring_index("resource", "?", 1)), secret or secrets.token_bytes(32))
    release = number_rows(hidden, ["t", *SITE_ORDER], "line_no").select("line_no", "visitor", *KEPT)
    line = render_log_line(F.col("visitor"), F.col("ts"), F.lit("-0400"), *[F.col(c) for c in KEPT[1:]])
    release.select(line.alias("line")).write.mode("overwrite").text(f"{out_dir or scratch_path(spark, 'release')}/log.txt")  # in order already
    return release
