"""Write web pages to WARC archives with an index, and read records back through it.

Every record is a gzip member of its own, so any of them can be read alone. The index has a row per record with its
archive, offset and length; readers sort what they want by place and fetch neighbouring records in one read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import shared_path, stored

ARCHIVE_BYTES = 1 << 30
#: One read covers at most this much, and skips at most this much between two wanted records.
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(column) -> F.Column:
    """Upper-case base32 SHA-1: twenty bits at a time are five digits of base 16 and four of base 32."""
    digest = F.sha1(column)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), *_DIGITS)


def _record(page_id, url, html: bytes, digest: str, first, date: str) -> bytes:
    """A response with its payload, or a revisit that names the response to ``first`` and has only the HTTP head."""
    revisit = first is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    content = head if revisit else head + html
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{first}:{digest}>"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(content)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + content + b"\r\n\r\n"


def _write(batches, folder: str, date: str):
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    out, name, at = None, "", 0
    try:
        for batch in batches:
            places = []
            for page_id, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(3, wbits=31)
                data = packer.compress(_record(page_id, url, (html or "").encode(), digest, first, date)) + packer.flush()
                out.write(data)
                places.append((name, at, len(data)))
                at += len(data)
            archive, offset, length = zip(*places, strict=True) if places else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(archive, pa.string()), pa.array(offset, pa.int64()), pa.array(length, pa.int64()), batch["page_id"], batch["url"], batch["digest"]],
                ["archive", "offset", "length", "page_id", "url", "digest"])
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages (page_id, url, html)`` into new files in ``folder``; return their index.

    ``folder`` is a URI that all executors reach. The payload is the html in UTF-8, null counting as empty. Of pages with the
    same payload of at least ``least_revisit_bytes``, the one with the smallest page_id becomes a response and the
    others revisit it; rows that repeat that page are responses, too. Smaller payloads are always written out. If all
    such pages lack an id, they are responses. The index has ``archive, offset, length, page_id, url, digest``. A task
    that is run again writes new files; the index only names those of the run that counted.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1("html"))
    large = pages.filter(F.octet_length("html") >= least_revisit_bytes).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    # joined by digest without the html, then to the html by page: a payload that many pages share is no hot key there
    revisits = large.join(firsts, "digest").filter("not page_id <=> first and first is not null").select(
        F.col("page_id").alias("page"), F.col("digest").alias("same"), "first").distinct()
    records = pages.join(revisits, F.expr("page_id <=> page and digest = same"), "left").select("page_id", "url", "html", "digest", "first")
    return stored(records.mapInArrow(partial(_write, folder=folder, date=date),
                                     f"archive string, offset long, length long, page_id {kind}, url string, digest string"), "index")


def _spans(records):
    """Join neighbouring ``(archive, offset, length)`` into reads."""
    span = []
    for record in records:
        if span and (record[0] != span[0][0] or record[1] + record[2] - span[0][1] > READ_BYTES
                     or not 0 <= record[1] - span[-1][1] - span[-1][2] <= GAP_BYTES):
            yield span
            span = []
        span.append(record)
    if span:
        yield span


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _parse(data: bytes, with_html: bool) -> tuple:
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(_fields(http)["Content-Length"])
    page = lambda name: None if (text := fields[name].split(":")[2]) == "None" else text
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    found = page("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], page("WARC-Refers-To") if revisit else None
    return (*found, None if revisit else payload.decode()) if with_html else found


def _read(batches, folder: str, with_html: bool):
    store, root = FileSystem.from_uri(folder)
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    kinds = [pa.string(), pa.string(), pa.int64(), *[pa.string()] * 4]
    for batch in batches:
        for span in _spans(zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length")), strict=True)):
            start, end = span[0][1], span[-1][1] + span[-1][2]
            with store.open_input_file(f"{root}/{span[0][0]}") as f:
                data = f.read_at(end - start, start)
            rows = zip(*(_parse(data[at - start:at - start + n], with_html) for _, at, n in span), strict=True)
            columns = [pa.array(c, k) for c, k in zip(rows, kinds, strict=False)]
            yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])


def read_records(index: DataFrame, folder: str, with_html: bool = True) -> DataFrame:
    """Read the records that ``index`` names (all of it, or any selection of its rows).

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to`` and, if asked for, ``html`` (null for
    revisits). The size and digest of a revisit are those of the payload that it shares. Damaged records raise an error.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    wanted = index.select("archive", "offset", "length").repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    columns = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    read = wanted.mapInArrow(partial(_read, folder=folder, with_html=with_html), columns + ", html string" * with_html)
    return read.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all ``pages`` to archives and read every record back, without the html."""
    folder = folder or shared_path(pages.sparkSession, "archives")
    return read_records(write_archives(pages, folder), folder, with_html=False)
