"""Web archives (WARC 1.1): write records with an index, and read back the ones that are asked for.

The index has a row for each record with its file, offset, length, URL and payload digest. A read
takes index rows, sorts them by place, and fetches neighbouring records with one range request.
Each record is compressed by itself, so any of them can be read alone.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.session import qualify, scratch_path

INDEX = "file string, offset bigint, length bigint, page_id bigint, url string, digest string"
RECORDS = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
#: Equal payloads are stored once from this many bytes on.
REVISIT_BYTES = 1000
_GAP = 1 << 16
_READ = 1 << 23


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a URI. Hadoop has other names for some stores."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/*", "/", uri)))


def record_id(page_id: int | None, digest: str) -> str:
    """The same for the same page and payload, so that a revisit can name the record that it stands for."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record, compressed. A revisit keeps the HTTP headers of its payload but not the payload."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Refers-To": record_id(refers_to, digest) if revisit else None,
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=3)


def parse(data: bytes) -> dict:
    """The fields of :data:`RECORDS` but for the URL, from the bytes of one record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        "refers_to": int(refers_to) if refers_to else None,
        "payload": payload if refers_to is None else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``) under ``folder``; the index.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least 1000 bytes the
    one with the largest page_id is a response and the others refer to it; rows that share that id
    are all responses. The index is written too, under ``folder``/index. A task that runs again
    writes new files; the index names only those of the tasks that counted.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    large = rows.where(F.octet_length("html") >= REVISIT_BYTES)
    kept = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    # Small payloads, such as those of all empty pages, have no one to refer to; their ids spread them.
    ids = [F.col("page_id").cast("string"), F.col("digest")]
    asks = F.when(F.octet_length("html") >= REVISIT_BYTES, F.col("digest")).otherwise(F.concat_ws(" ", *ids))
    kept = kept.withColumnRenamed("digest", "asked")
    # Ids go to Python as text: next to a null, whole numbers would become inexact.
    rows = rows.withColumn("asked", asks).join(kept, "asked", "left").select(
        ids[0].alias("page_id"), "url", "html", "digest", refers_to.cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = _open_folder(folder)
        store.create_dir(top, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, html, digest, refers in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if out is None or offset >= file_bytes:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                page_id = None if page_id is None else int(page_id)
                data = record(page_id, url, html.encode(), digest, None if refers is None else int(refers), date)
                out.write(data)
                index.append((name, offset, len(data), page_id, url, digest))
                offset += len(data)
            yield pd.DataFrame(index, columns=[x.split()[0] for x in INDEX.split(", ")], dtype=object)
        if out is not None:
            out.close()

    rows.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of some index rows, with the columns of :data:`RECORDS`.

    Revisits have the size and digest of the payload that they stand for, and a null payload.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = _open_folder(folder)
        for batch in batches:
            found, k = [], 0
            rows = list(batch[["file", "offset", "length", "url"]].itertuples(index=False))
            while k < len(rows):
                file, start, length, _ = rows[k]
                stop, last = start + length, k + 1
                while last < len(rows) and rows[last].file == file and rows[last].offset <= stop + _GAP and rows[last].offset - start < _READ:
                    stop = max(stop, rows[last].offset + rows[last].length)
                    last += 1
                with store.open_input_file(f"{top}/{file}") as source:
                    data = source.read_at(stop - start, start)
                for r in rows[k:last]:
                    found.append(parse(data[r.offset - start : r.offset - start + r.length]) | {"url": r.url})
                if len(found) >= 500:
                    yield _frame(found)
                    found = []
                k = last
            yield _frame(found)

    places = index.select("file", "offset", "length", "url").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInPandas(read, RECORDS)


def _frame(records: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(records, columns=[x.split()[0] for x in RECORDS.split(", ")], dtype=object)
    return frame.astype({c: "Int64" for c in ("page_id", "payload_bytes", "refers_to")})


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the shared checkpoint folder."""
    return qualify(pages.sparkSession, scratch_path(pages.sparkSession, "warc"))
