"""Content-addressed web archive: WARC records whose payloads are stored once.

An archive is a folder of two Parquet tables.  ``payloads`` holds the bytes of each
different payload under its SHA-256 digest; ``headers`` holds every record's exact
WARC header block and the digest of its payload.  Joining them gives the original
records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from promolens.llm.storage import saved, table
from promolens.session import run_dir

#: Equal payloads of fewer bytes are records of their own, not revisits.
LEAST_SHARED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    """A fixed URN for a page's record; without a page_id it comes from the payload."""
    h = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.col("digest"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _header_block(kind: Column, date: str) -> Column:
    """The header lines of a record; its block is the payload, or nothing for a revisit."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = kind == "revisit"
    # A line break in an address would start a new header.
    url = F.regexp_replace(F.col("url").cast("string"), r"[\r\n]+", "%0A")
    page = F.col("page_id").cast("string")
    return F.encode(F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        F.coalesce(line("X-Page-ID", page), F.lit("")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)),
                                 line("WARC-Refers-To", _record_id(F.col("response_id"))),
                                 line("X-Refers-To-Page-ID", F.col("response_id").cast("string")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n")), "UTF-8")


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  least_shared: int = LEAST_SHARED) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of equal payloads of at
    least ``least_shared`` bytes the smallest page_id becomes the response and the
    others revisit it; repeated rows of that page are responses as well, and so are
    rows without a page_id whose payload no named page has.  A missing url leaves its
    header out.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    read = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # One copy per digest: equal digests from one task meet before anything is shuffled.
    read.select("digest", "payload").groupBy("digest").agg(F.min("payload").alias("payload")) \
        .write.option("compression", "zstd").parquet(f"{path}/payloads")
    listed = saved(read.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes")),
                   "records")
    first = saved(listed.groupBy("digest").agg(F.min("page_id").alias("response_id")), "responses")
    revisits = (F.col("bytes") >= least_shared) & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    kind = F.when(revisits, "revisit").otherwise("response")
    (listed.join(first, "digest").select(_header_block(kind, date).alias("header"), "digest")
     .write.parquet(f"{path}/headers"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records in full: (header, digest, payload, record).

    ``record`` is the record as it stands in a WARC file; a revisit's block is empty,
    and ``payload`` holds the bytes that it refers to.
    """
    headers, payloads = (spark.read.parquet(f"{path}/{name}") for name in ("headers", "payloads"))
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    revisit = F.decode("header", "UTF-8").contains("\r\nWARC-Type: revisit\r\n")
    block = F.when(revisit, F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    return headers.join(payloads, "digest").select("header", "digest", "payload",
                                                   F.concat("header", block, end).alias("record"))


def read_catalog(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """What each record says and what it holds once it is put together again.

    (page_id, payload_bytes, payload_digest, record_type, refers_to): bytes and digest
    are measured on the block of the full record, for a revisit on the payload that it
    refers to.  A block that differs from its header's length or digest raises an error.
    """
    text = F.decode("header", "UTF-8")
    field = lambda name: F.nullif(F.regexp_extract(text, rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))
    block = F.expr("substring(record, octet_length(header) + 1, octet_length(record) - octet_length(header) - 4)")
    records = read_records(spark, path).select(
        "digest", "payload", block.alias("block"), field("X-Page-ID").cast(id_type).alias("page_id"),
        field("WARC-Type").alias("record_type"), field("X-Refers-To-Page-ID").cast(id_type).alias("refers_to"),
        field("Content-Length").cast("long").alias("length"))
    held = F.when(F.col("record_type") == "revisit", F.col("payload")).otherwise(F.col("block"))
    measured = records.select("*", F.octet_length(held).cast("long").alias("payload_bytes"), F.sha2(held, 256).alias("found"))
    whole = (F.octet_length("block") == F.col("length")) & (F.col("found") == F.col("digest"))
    return measured.select(
        "page_id", "payload_bytes",
        F.when(whole, F.col("found")).otherwise(F.raise_error(F.concat(F.lit("damaged record of payload "), "digest")))
        .alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table and list its records from the files written."""
    path = run_dir(spark, "archive")
    write_archive(table(spark, folder, "pages"), path)
    return read_catalog(spark, path)


#: The same list stated as SQL.
ARCHIVED_PAGES_SQL = """
with payload as (select page_id, encode(coalesce(html, '')) as bytes from pages),
     first as (select *, min(page_id) over (partition by bytes) as response from payload)
select page_id, octet_length(bytes) as payload_bytes, sha256(bytes) as payload_digest,
       case when octet_length(bytes) >= 100 and page_id <> response then 'revisit' else 'response' end as record_type,
       case when octet_length(bytes) >= 100 and page_id <> response then response end as refers_to
from first
"""
