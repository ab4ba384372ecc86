"""A content-addressed archive of WARC records.

An archive has two tables. ``payloads`` holds the bytes of each distinct payload once, under their
SHA-256 digest. ``headers`` holds the exact header of every record with its payload's digest, so
joining the two restores each record. Digests are computed anew from the stored bytes whenever an
archive is read, and a payload that doesn't match its address stops the reading.

Of records with equal payloads the first is a ``response``, and the others are ``revisit`` records
that refer to it, as in crawls that store unchanged pages once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.texts import NO_ID, look_up
from logscope.session import scratch_path
from logscope.sources.tables import table_path

SMALL = 100  # bytes; smaller payloads aren't worth a reference
COMMON = 1_000  # records of one payload are split where they are more than one in so many

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNDATED = "1970-01-01T00:00:00Z"


def _header(date: str) -> Column:
    """The lines of a record's header, each ended by CR LF, and the empty line that ends it."""
    repeated = F.col("refers_to").isNotNull()
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    fields = {
        "WARC-Type": F.when(repeated, "revisit").otherwise("response"),
        "WARC-Record-ID": name("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(repeated, name("refers_to")),
        "WARC-Profile": F.when(repeated, PROFILE),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.when(repeated, F.lit(0)).otherwise(F.col("size")).cast("string"),
    }
    lines = [F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()]  # null values leave their line out
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n")).cast("binary")


def _field(name: str) -> Column:
    """A field of ``header``, or null."""
    found = F.regexp_extract(F.decode("header", "UTF-8"), rf"\r\n{name}: <?([^\r\n>]*)", 1)
    return F.when(found != "", found)


def archive(pages: DataFrame, path: str, date: str = UNDATED) -> None:
    """Write one record for each row of ``pages`` to an archive under ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``, whose UTF-8 bytes are the payload (null: empty).
    Further columns are ignored. Of records with equal payloads of at least ``SMALL`` bytes, the one
    with the smallest ``page_id`` is the response; if several rows share that id, all of them are. A
    null id counts as larger than every other. All smaller payloads are responses, though they too are
    stored once. An empty table makes an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                           F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    place = F.coalesce("page_id", F.lit(NO_ID))
    groups = records.groupBy("digest").agg(F.count(F.lit(1)).alias("pages"), F.min(place).alias("first")).withColumn(
        "group", F.struct("first", "pages"))
    total = pages.count()
    found = look_up(records, groups, "digest", "group", "page_id", total)
    repeated = (F.col("size") >= SMALL) & (place > F.col("group.first"))
    headers = found.withColumn("refers_to", F.when(repeated, F.col("group.first"))).select(
        "digest", _header(date).alias("header"), _parts(F.col("group.pages"), total).alias("parts"))
    headers.write.parquet(f"{path}/headers")
    stored = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).groupBy("digest").agg(
        F.any_value("payload").alias("payload"), F.count(F.lit(1)).alias("pages"))
    stored.select("digest", "payload", _parts(F.col("pages"), total).alias("parts")).write.parquet(f"{path}/payloads")


def _parts(copies: Column, total: int) -> Column:
    """Over how many groups the records of a payload are dealt when they meet it again."""
    return F.ceil(copies * COMMON / F.lit(max(total, 1))).cast("int")


def restore(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive: ``header``, ``payload``, its ``digest`` and ``size``, and ``record``.

    ``record`` is the record as a WARC file holds it, where a revisit has no block of its own. ``payload``
    is the full one for revisits as well. ``page_id``, ``record_type`` and ``refers_to`` are read from the header.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    actual = F.sha2("payload", 256)
    wrong = F.raise_error(F.concat(F.lit("payload doesn't match its digest "), "digest")).cast("string")
    # A common payload is sent to several groups, at most COMMON times for all payloads together.
    payloads = stored.select(F.when(actual == F.col("digest"), actual).otherwise(wrong).alias("digest"), "payload",
                             F.octet_length("payload").cast("long").alias("size"), F.explode(F.sequence(F.lit(1), "parts")).alias("part"))
    headers = spark.read.parquet(f"{path}/headers").withColumn("part", (F.pmod(F.xxhash64("header"), F.col("parts")) + 1).cast("int"))
    kind, number = _field("WARC-Type"), lambda name: F.regexp_extract(_field(name), "([0-9-]+)$", 1).try_cast("long")
    block = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(payloads, ["digest", "part"]).select(
        number("WARC-Record-ID").alias("page_id"), kind.alias("record_type"), number("WARC-Refers-To").alias("refers_to"),
        "digest", "size", "header", "payload", F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the crawled pages, read the archive back and list its records."""
    path = scratch_path(spark, "warc")
    archive(spark.read.parquet(table_path(data_dir, "pages")), path)
    return restore(spark, path).select("page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                                       "record_type", "refers_to")
