"""Web archives: write pages as WARC records and read them back.

A record begins with a version line, and the same line can also stand inside a
page.  So the reader doesn't trust the line alone.  Every place that looks like
a record names its successor: the place where the next record must begin by its
length.  Pointer jumping from the start of each file then keeps the records that
the chain reaches, in as many steps as the logarithm of their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glint.llm.tables import written

MAGIC = "WARC/1.1\r\n"
# What the version lines of WARC 1.0 and 1.1 have in common.
_START = "WARC/1."
END = "\r\n\r\n"
# Payloads below this many bytes are stored each time.
LEAST_SHARED = 100
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:page:"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", file_records: int = 4_000) -> None:
    """Write a record for each page into gzip-compressed WARC files under the new folder ``path``.

    ``pages`` has page_id long, url and html; other columns are ignored, and a
    null html counts as empty.  Of equal payloads of at least 100 bytes, that
    with the smallest page_id is stored as a response; the others are revisits,
    which name it and hold no payload.  Rows that repeat that page_id are all
    stored.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\x00-\x20\x7F]", "")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), html.alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256)).withColumn("bytes", F.octet_length("html"))

    equal = pages.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest")
    shared = equal.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    pages = pages.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull())

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    def page_uri(page: str) -> Column:
        return F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    head = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page_uri("page_id")),
        field("WARC-Date", date),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("Content-Type", "application/http;msgtype=response"),
    )
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    origin = F.when(revisit, F.concat(field("WARC-Profile", profile), field("WARC-Refers-To", page_uri("first"))))
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("html")))
    size = field("Content-Length", F.octet_length(block).cast("string"))
    record = F.concat(head, F.coalesce(origin, F.lit("")), size, F.lit("\r\n"), block)
    writer = pages.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", file_records).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at each version line, with the order of the pieces."""
    text = spark.read.option("lineSep", _START).text(path)
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return text.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), F.col("value").alias("piece"))


def _placed(pieces: DataFrame) -> DataFrame:
    """Add where each piece's version line begins; what stands before the first has a negative place."""
    before = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("length") + len(_START)
    return pieces.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) - len(_START))


def reachable(records: DataFrame) -> DataFrame:
    """Of candidate records (file, start, next), the (file, start) on the chain from the start of each file."""
    reached = records.where("start = 0").select("file", "start")
    jumps = records.select("file", "start", "next")
    while True:
        jumps = written(jumps, "jumps")
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = written(reached.unionByName(further).distinct(), "reached")
        after = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("last"))
        jumps = jumps.join(after, ["file", "next"]).select("file", "start", F.col("last").alias("next"))
        if jumps.isEmpty():
            return reached.join(records, ["file", "start"], "left_semi")


def _named(name: str) -> Column:
    return F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)


def _page(name: str) -> Column:
    return F.regexp_extract(_named(name), f"{_ID}(-?[0-9]+)", 1).try_cast("long")


def _whole_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record, from its version number on."""
    texts = _pieces(spark, path)
    head = F.substring_index("piece", END, 1)
    slim = texts.select("file", "place", F.octet_length("piece").cast("long").alias("length"), head.alias("head"))
    declared = F.octet_length("head") + len(END) + _named("Content-Length").try_cast("long") + len(END)
    declared = F.when(F.col("head").rlike(r"\A[01]\r\n"), declared)
    pieces = written(_placed(slim.select("file", "place", "length", declared.alias("declared"))), "pieces")

    # Where every piece is as long as it says, each is a record.  Only in other files the chain has to be followed.
    odd = pieces.where("start < 0 and length > 0 or start >= 0 and not (declared <=> length)").select("file").distinct()
    odd = written(odd, "odd-files")
    if odd.isEmpty():
        return texts.where("piece != ''").select("piece")
    records = pieces.join(odd, "file", "left_semi").where("start >= 0 and declared is not null")
    records = records.select("file", "start", (F.col("start") + len(_START) + F.col("declared")).alias("next"))
    records = written(records, "records")
    records = records.join(reachable(records), ["file", "start"], "left_semi").select("file", "start", F.struct("start", "next").alias("begun"))
    again = texts.withColumn("length", F.octet_length("piece").cast("long")).join(F.broadcast(odd), "file", "left_semi")
    so_far = Window.partitionBy("file").orderBy("start")
    parts = _placed(again).join(records, ["file", "start"], "left").withColumn("begun", F.last("begun", True).over(so_far))
    parts = parts.where("start < begun.next").groupBy("file", "begun")
    joined = parts.agg(F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("parts"))
    plain = texts.join(F.broadcast(odd), "file", "left_anti").where("piece != ''").select("piece")
    return plain.unionByName(joined.select(F.array_join("parts.piece", _START).alias("piece")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC 1.0 or 1.1 archives under ``path``.

    page_id and refers_to (a revisit's response) are null for records that
    ``write_archives`` didn't name; record_type, url, http_headers (null without
    HTTP), payload (binary), payload_bytes and payload_digest (SHA-256 in hex)
    are those of the record as read.  A revisit has the payload of a response
    with its WARC-Payload-Digest, or null if there is none.  Version lines
    inside pages don't start a record.
    """
    rows = _whole_pieces(spark, path).withColumn("head", F.substring_index("piece", END, 1))
    size = _named("Content-Length").try_cast("int")
    rows = rows.select("head", size.alias("size"), F.col("piece").cast("binary").alias("raw"))
    rows = rows.withColumn("block", F.expr(f"substring(raw, octet_length(head) + {len(END) + 1}, size)"))
    http = F.when(F.lower(_named("Content-Type")).startswith("application/http"), F.substring_index(F.col("block").cast("string"), END, 1))
    rows = rows.withColumn("http_headers", http)
    payload = F.expr(f"if(http_headers is null, block, substring(block, octet_length(http_headers) + {len(END) + 1}))")
    rows = rows.select(
        _page("WARC-Record-ID").alias("page_id"),
        _named("WARC-Type").alias("record_type"),
        _page("WARC-Refers-To").alias("refers_to"),
        _named("WARC-Target-URI").alias("url"),
        "http_headers",
        _named("WARC-Payload-Digest").alias("digest"),
        payload.alias("payload"),
    )
    found = ["payload", "payload_bytes", "payload_digest"]
    stored = rows.where("record_type != 'revisit'")
    stored = stored.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_digest", F.sha2("payload", 256))
    revisits = rows.where("record_type = 'revisit'").drop("payload")
    origins = stored.where("record_type = 'response' and digest != ''").select("digest", *found).dropDuplicates(["digest"])
    return stored.unionByName(revisits.join(origins, "digest", "left")).drop("digest")
