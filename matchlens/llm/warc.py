"""Web archives (WARC 1.1): write pages as compressed records and read archives record by record.

Every record is a gzip member of its own. Pages with equal content are stored
once, as a ``response``; the others are ``revisit`` records that refer to it.
Tasks write one archive after another, and read each in order with memory for one
record: members are decompressed piece by piece, blocks are framed by their
stated length, and digests are compared with those in the record.

Archives are opened through Arrow's file systems, so folders may be local paths or
addresses of any store that Arrow knows.

Odd input: a null page is an empty one; a null id or url is left out of the record
and read back as null; rows that share both content and the largest id are all
responses; an empty table gives no archive. A damaged record gives a row that names
the ``problem``, and reading goes on with the next member. Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.durable import durable

ARCHIVE_BYTES = 1 << 30
PIECE = 1 << 20
ROWS = 256
BROADCAST_GROUPS = 1_000_000
ID = "urn:page:"
END = b"\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
RECORDS = "path string, offset bigint, record_type string, record_id string, refers_to string, url string, payload_bytes bigint, payload_digest string, payload binary, problem string"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(page: dict, date: str) -> bytes:
    """One page as a compressed record; a revisit holds the headers of the response only."""
    payload = page["payload"] or b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % page["size"] + payload
    url = None if page["url"] is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    revisit = page["payload"] is None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Refers-To": f"<{ID}{page['response']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{_base32(page['digest'])}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + END) + packer.flush()


def _written(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, count = None, "", 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                for page in batch.slice(at, ROWS).to_pylist():
                    if out is None:
                        path, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{path}", compression=None)
                    out.write(_record(page, date))
                    count += 1
                    if out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [count]})

    return run


def _with_responses(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``response``, the largest id with the same content, to pages whose content occurs more than once.

    A join by content would bring the copies of one page together. If there are too
    many groups to send to every task, those with the most copies still are: no more
    than ``BROADCAST_GROUPS`` groups can have more than that share of all pages.
    """
    sized = pages.where(F.col("size") >= min_bytes)
    groups = durable(sized.groupBy("digest", "size").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    n_groups, n_pages = groups.agg(F.count(F.lit(1)), F.sum("_n")).first()
    on = ["digest", "size"]
    if n_groups <= BROADCAST_GROUPS:
        return pages.join(F.broadcast(groups), on, "left")
    hot = F.broadcast(groups.where(F.col("_n") > n_pages / BROADCAST_GROUPS))
    return pages.join(hot, on).unionByName(pages.join(hot, on, "left_anti").join(groups, on, "left"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write rows of (page_id, url, html) as archives in ``folder``, and list them as (path, records).

    ``folder`` must exist and be shared by all executors. Contents below ``min_bytes``
    are stored as often as they occur. Files that the result does not list were left
    by lost tasks.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    known = pages.select("page_id", "url", html.alias("payload"))
    known = known.withColumns({"digest": F.unhex(F.sha1("payload")), "size": F.octet_length("payload").cast("long")})
    first = F.col("response").isNull() | F.coalesce(F.col("page_id") == F.col("response"), F.lit(False))
    rows = _with_responses(known, min_bytes).withColumn("payload", F.when(first, F.col("payload")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    ready = rows.select("page_id", "url", "payload", "digest", "size", "response")
    return durable(ready.mapInArrow(_written(folder, date), "path string, records bigint"))


class _Record:
    """One record, taken in piece by piece."""

    def __init__(self, keep: bool):
        self.keep, self.head, self.fields = keep, b"", None
        self.http, self.size, self.left = None, 0, 0
        self.block, self.body, self.parts, self.after = hashlib.sha1(), hashlib.sha1(), [], b""

    def _fields(self, text: bytes) -> dict[str, str]:
        lines = re.sub(rb"\r\n[ \t]+", b" ", text).split(b"\r\n")[1:]
        pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
        return {k.strip().lower(): v.strip() for k, _, v in pairs}

    def take(self, piece: bytes) -> None:
        if self.fields is None:
            self.head += piece
            if END not in self.head:
                return
            head, piece = self.head.split(END, 1)
            self.fields, self.head = self._fields(head), b""
            length = self.fields.get("content-length", "")
            self.left = int(length) if length.isdecimal() else 0
            if not self.fields.get("content-type", "").startswith("application/http"):
                self.http = {}
        own, over = piece[: self.left], piece[self.left :]
        self.left -= len(own)
        self.after = (self.after + over)[:5]
        self.block.update(own)
        if self.http is None:
            self.head += own
            if END not in self.head:
                return
            head, own = self.head.split(END, 1)
            self.http, self.head = self._fields(head), b""
        self.size += len(own)
        self.body.update(own)
        if self.keep:
            self.parts.append(own)

    def row(self, damage: str | None) -> dict:
        fields, revisit = self.fields or {}, (self.fields or {}).get("warc-type") == "revisit"
        stated = {k: fields.get(f"warc-{k}-digest", "") for k in ("payload", "block")}
        found = {"payload": self.body, "block": self.block}
        wrong = [k for k, v in stated.items() if v.startswith("sha1:") and v[5:].upper() != _base32(found[k].digest()) and not (revisit and k == "payload")]
        length = (self.http or {}).get("content-length", "")
        problem = damage or ("header" if not fields else "length" if self.left or self.after != END else f"{wrong[0]} digest" if wrong else None)
        return {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "url": fields.get("warc-target-uri"),
            "payload_bytes": int(length) if revisit and length.isdecimal() else self.size,
            "payload_digest": stated["payload"].partition(":")[2] if revisit else _base32(self.body.digest()),
            "payload": b"".join(self.parts) if self.keep and not revisit else None,
            "problem": problem,
        }


def read_records(read: Callable[[int], bytes], keep: bool = True) -> Iterator[dict]:
    """The records of one archive in order, from a function that reads up to so many bytes."""
    at, rest = 0, read(PIECE)
    while rest:
        member, record, damage, start = zlib.decompressobj(wbits=31), _Record(keep), None, at
        while not member.eof:
            if not rest and not (rest := read(PIECE)):
                damage = "truncated"
                break
            try:
                record.take(member.decompress(rest, PIECE))
            except zlib.error:
                damage = "damaged"
                break
            left = member.unused_data if member.eof else member.unconsumed_tail
            at, rest = at + len(rest) - len(left), left
        yield {"offset": start, **record.row(damage)}
        if damage == "damaged":  # go on where the next member begins
            skip = 1 if at == start else 0
            while (next_one := rest.find(MEMBER, skip)) < 0 and (more := read(PIECE)):
                at, rest, skip = at + max(0, len(rest) - 2), rest[-2:] + more, 0
            at, rest = (at + next_one, rest[next_one:]) if next_one >= 0 else (at, b"")
        if not rest:
            rest = read(PIECE)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in the column ``path``, with their payloads if wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS.split(", "))]
        )
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream.read, payloads):
                        rows.append({"path": path, **record})
                        size += len(record["payload"] or b"")
                        if len(rows) == ROWS or size > 16 * PIECE:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").mapInArrow(run, RECORDS)


def page_key(record_id: Column) -> Column:
    """The page id within a record id; null without one."""
    return F.nullif(F.substring(record_id, len(ID) + 1, 1 << 30), F.lit("")).cast("long")


def new_folder(shared: str) -> str:
    """Make a new folder for archives below ``shared``."""
    path = f"{shared}/archives-{uuid.uuid4().hex}"
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name)
    return path
