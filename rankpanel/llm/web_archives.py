"""WARC archives of web pages in which repeated payloads are revisit records."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.M)


def resolve_revisits(pages: DataFrame, least: int = 100) -> DataFrame:
    """Decide which pages repeat the payload of another page.

    Only headers (id, digest, size) are shuffled by digest, and reduced to the
    smallest id before that. Returns ``page_id``, ``payload_digest``,
    ``payload_bytes``, ``record_type`` and ``refers_to``, a row for each
    distinct id and payload. Payloads under ``least`` bytes are always
    responses, and so are rows without an id.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    heads = pages.select("page_id", F.sha2(html, 256).alias("payload_digest"),
                         F.octet_length(html).cast("long").alias("payload_bytes"))
    firsts = (heads.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first != last").drop("last"))
    again = F.col("page_id") > F.col("first")
    return (heads.distinct().join(firsts, "payload_digest", "left").select(
        "page_id", "payload_digest", "payload_bytes",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first")).alias("refers_to")))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", least: int = 100) -> None:
    """Write a WARC 1.1 record for each row of ``pages`` into new gzip archives under ``path``.

    The first page with a payload gets a response record, others a revisit
    record with fresh headers and no payload. A null payload is empty; a null
    URL leaves its header out; control characters in a URL are percent-coded.
    """
    key = F.struct("page_id", "payload_digest").alias("key")
    resolved = resolve_revisits(pages, least).select(key, "payload_bytes", "record_type", "refers_to")
    digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    rows = pages.select("page_id", "url", "html", digest.alias("payload_digest")).select("*", key)
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    revisit = F.col("record_type") == "revisit"
    ident = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace("url", r"\r", "%0D"), r"\n", "%0A")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", ident("page_id")),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.when(revisit, ident("refers_to"))), line("WARC-Profile", F.when(revisit, PROFILE)),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("payload_bytes").cast("string"))), F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    (rows.join(resolved, "key").select(record.alias("value")).write
     .option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", 5000).text(path))


def records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields and block of each record of archives that come cut at ``END``, one record in memory at a time."""
    end, head, parts, held = END.encode(), None, [], 0
    for piece in pieces:
        while True:
            if head is None:
                piece = piece.lstrip(b"\r\n")
                if not piece:
                    break
                head, parts, held = dict(FIELDS.findall(piece)), [], 0
            else:
                held += len(piece) + (len(end) if parts else 0)
                parts.append(piece)
            size = int(head[b"Content-Length"])
            if held < size or size and not parts:
                break
            block = end.join(parts)
            yield head, block[:size]
            # A block that ends with a line break moves the cut into the next header.
            head, piece = None, block[size:]
    if head is not None:
        raise ValueError("an archive ends within a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: a row for each record, revisits resolved to their response.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. Digests and sizes of responses are taken
    from the payload itself; a revisit gets its size from the response it
    refers to, and a null size where that is missing. Archives are read as
    streams, so they may be of any size.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda x: int(m[1]) if (m := re.search(rb":(-?\d+)>", x or b"")) else None
        pieces = (piece.as_py() for batch in batches for piece in batch.column("value"))
        rows = ((number(h.get(b"WARC-Record-ID")), h.get(b"WARC-Target-URI", b"").decode() or None,
                 None if h[b"WARC-Type"] == b"revisit" else len(body),
                 h[b"WARC-Payload-Digest"].decode().partition(":")[2] if h[b"WARC-Type"] == b"revisit"
                 else hashlib.sha256(body).hexdigest(), h[b"WARC-Type"].decode(), number(h.get(b"WARC-Refers-To")))
                for h, body in records(pieces))
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*some, strict=True), kinds, strict=True)], names)

    names = ["page_id", "url", "own_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    found = (spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
             .mapInArrow(parse, "page_id long, url string, own_bytes long, payload_digest string, "
                                "record_type string, refers_to long"))
    originals = (found.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
                 .agg(F.min("own_bytes").alias("payload_bytes")))
    return (found.join(originals, ["refers_to", "payload_digest"], "left")
            .select("page_id", "url", F.coalesce("own_bytes", "payload_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))
