"""Writing pages to WARC archives and reading archives back, as DataFrames.

A record may hold anything, even text that looks like the start of another
record. Tasks therefore only propose: everything after a "WARC/1." is a
candidate, and its length header says where its successor must begin. Pointer
jumping along these offsets from the start of each file keeps the candidates
that are reached, and with them the true records.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import stored

MAGIC = "WARC/1."
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_A_FILE = 50_000


def digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32."""
    sha1 = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(sha1, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record per row of `pages` (page_id, url, html) to gzipped WARC files in the new folder `path`.

    Null html is an empty page. Of pages with the same payload of at least
    `least_bytes` bytes, that with the largest page_id is stored as a response
    and the others as revisits of it, without the payload. Files hold at most
    `RECORDS_A_FILE` records.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), digest(html.cast("binary")).alias("digest"))
    repeated = (
        rows.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first_seen"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    rows = rows.join(stored(repeated, "repeated-pages"), "digest", "left")
    again = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_seen"))
    size = F.octet_length("html")
    http = F.concat(F.lit(HTTP_HEAD), size, F.lit(END))
    head = F.concat(
        F.lit(MAGIC + "1"),
        _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _page_uri(F.col("page_id"))),
        _line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(_line("WARC-Profile", F.lit(PROFILE)), _line("WARC-Refers-To", _page_uri(F.col("first_seen"))))).otherwise(""),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(http) + F.when(again, 0).otherwise(size)),
        F.lit(END),
    )
    record = F.concat(head, http, F.when(again, "").otherwise(F.col("html")))
    rows.select(record).write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_A_FILE
    ).text(path)


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def _page_in(name: str) -> Column:
    return F.regexp_extract(field(F.col("head"), name), r"urn:page:(-?\d+)", 1).try_cast("bigint")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"\r\n{name}: "), value)


def _octets_before(text: Column, mark: str) -> Column:
    return F.octet_length(F.substring_index(text, mark, 1))


def _reached(candidates: pd.DataFrame) -> pd.DataFrame:
    """Of one file's candidates: those that lie in records reached from its start, with the record and place in it."""
    rows = candidates.sort_values(["block", "nth"])
    ends = np.cumsum(rows["octets"].to_numpy() + len(MAGIC)) - len(MAGIC)
    starts = np.concatenate(([-len(MAGIC)], ends[:-1]))  # where each candidate's magic begins
    follows = starts + len(MAGIC) + rows["record"].to_numpy()
    there = np.append(starts, ends[-1])
    place = np.searchsorted(there, follows)
    lost = len(rows) + 1
    jump = np.where(there[np.minimum(place, len(rows))] == follows, place, lost)
    sound = np.append(jump < lost, [False, False])
    jump = np.append(jump, [len(rows), lost])
    reached = np.zeros(lost + 1, bool)
    if len(rows) > 1 and ends[0] == 0:
        reached[1] = True
    while (jump[: len(rows)] < len(rows)).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    reached[jump[reached]] = True
    first = np.flatnonzero(reached & sound)
    if not len(first):
        return pd.DataFrame({"nth": [], "record": [], "piece": [], "pieces": []})
    counts = np.searchsorted(there, follows[first]) - first
    piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(first, counts) + piece
    return pd.DataFrame(
        {"nth": rows["nth"].to_numpy()[at], "record": np.repeat(starts[first], counts), "piece": piece, "pieces": np.repeat(counts, counts)}
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under `path`: file, record (byte offset, unpacked), head, body (binary).

    Any file system and compression that Spark reads will do. A file's
    candidates (a few numbers each) are followed in one task, so files should
    stay at the usual size of about a gigabyte. After damage, the rest of a
    file cannot be reached and is left out.

    The candidates are stored with their numbers: how Spark deals files to
    tasks, and so the numbering of a second scan, may change with the cluster.
    """
    found = spark.read.option("lineSep", MAGIC).text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"),
    )
    found = stored(found, "archive-pieces", compression="zstd")
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?i)\r\nContent-Length:[ \t]*(\d{1,15})", 1).try_cast("bigint")
    whole = F.octet_length(head) + 2 * len(END) + length
    narrow = found.select(
        "file", "block", "nth", F.octet_length("value").cast("bigint").alias("octets"), F.coalesce(whole, F.lit(-1)).alias("record")
    )
    chained = stored(
        narrow.groupBy("file").applyInPandas(_reached, "nth bigint, record bigint, piece bigint, pieces bigint"), "records"
    )
    parts = found.join(chained, "nth").select("file", "record", "piece", "pieces", "value")
    split = (
        parts.where("pieces > 1")
        .groupBy("file", "record")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "value"))), lambda p: p["value"]), MAGIC).alias("value"))
    )
    records = parts.where("pieces = 1").select("file", "record", "value").unionByName(split)
    start = _octets_before(F.col("value"), END) + len(END)
    body = F.substring(F.col("value").cast("binary"), start + 1, F.octet_length("value") - start - len(END))
    return records.select("file", "record", F.substring_index("value", END, 1).alias("head"), body.alias("body"))


def field(head: Column, name: str) -> Column:
    """Value of a record's named header line, or null."""
    return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), F.lit(""))


def captures(records: DataFrame) -> DataFrame:
    """Page captures among `records`: page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest.

    A response's size and digest come from its payload as read. A revisit has
    no payload; its headers tell the size and digest of the one it repeats.
    """
    http = F.octet_length(F.substring_index(F.col("body").cast("string"), END, 1)) + len(END)
    kind = field(F.col("head"), "WARC-Type")
    parts = records.where(kind.isin("response", "revisit")).select(
        "head", kind.alias("record_type"), F.substring("body", F.lit(1), http).cast("string").alias("http"), F.substring("body", http + 1, F.octet_length("body")).alias("payload")
    )
    again = F.col("record_type") == "revisit"
    told = field(F.col("http"), "Content-Length").try_cast("bigint")
    return parts.select(
        _page_in("WARC-Record-ID").alias("page_id"),
        field(F.col("head"), "WARC-Target-URI").alias("url"),
        "record_type",
        _page_in("WARC-Refers-To").alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"),
        F.when(again, told).otherwise(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(again, F.regexp_replace(field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "")).otherwise(digest(F.col("payload"))).alias("payload_digest"),
    )
