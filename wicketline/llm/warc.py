"""WARC archives: write pages, give every record its own gzip member, read records back.

``write`` makes one archive per task, compressed as a single gzip stream. ``normalise`` inflates
such a stream once and rewrites every record as a member of its own, with a sidecar file that
gives each record's offset and length; any record can then be read without the ones before it.
``read`` opens records by that index.

Archives are written under names that no other attempt uses, and each step returns the list of
finished files. A task that is repeated after a lost executor leaves files that no list names.

Defined results for odd input: a null payload is empty; a null address gives a record whose
target is its own id; a null key is read back as null. Payloads shorter than
``LEAST_REVISIT_BYTES`` are always written out. Rows that share the largest key of a group of
equal payloads are all written out. A table without rows makes no archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketline.llm.storage import sized, stored
from wicketline.session import new_work_root

LEAST_REVISIT_BYTES = 1000
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _payload(html: str) -> Column:
    return F.coalesce(F.col(html), F.lit("")).cast("binary")


def revisits(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, digest, refers_to) of the payloads that are stored with a page of a larger key."""
    payload = _payload(html)
    digests = pages.select(F.col(key).alias("key"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    digests = stored(digests.where(F.col("size") >= LEAST_REVISIT_BYTES).drop("size"), "payload-digests")
    groups = digests.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(groups, "digest").where(F.col("key") != F.col("refers_to")).select("key", "digest", "refers_to").distinct()


def _record(key: str | None, url: str | None, html: str | None, refers_to: str | None, date: str) -> bytes:
    payload = (html or "").encode("utf-8", "replace")
    name = ID + quote(key or "", safe="")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%') if url else name}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID}{quote(refers_to, safe='')}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page; returns the finished archives as a stored table (archive)."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    known = stored(revisits(pages, key, html).withColumn("refers_to", F.col("refers_to").cast("string")), "revisits")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    # Pages that share a key but not a payload are told apart by the digest.
    rows = rows.withColumn("digest", F.sha1(_payload("html"))).join(sized(known), ["key", "digest"], "left")
    rows = rows.select(F.col("key").cast("string").alias("key"), "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        files.create_dir(root)
        name, out = f"pages-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in zip(*[batch.column(n) for n in ("key", "url", "html", "refers_to")]):
                if out is None:
                    out, stream = files.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(1, wbits=31)
                out.write(stream.compress(_record(*[value.as_py() for value in row], date)))
        if out is not None:
            out.write(stream.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["archive"])

    return stored(rows.mapInArrow(run, "archive string"), "archives")


def _records(stream) -> Iterator[tuple[bytes, int]]:
    """(header, length of the block) of each record; the caller reads the block."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        head = [line]
        while head[-1].strip():
            head.append(stream.readline())
            if not head[-1]:
                raise EOFError("archive ends within a record's header")
        length = next(int(h.split(b":", 1)[1]) for h in head if h.lower().startswith(b"content-length:"))
        yield b"".join(head), length


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrite each archive with one gzip member per record and write its offset index.

    Returns a stored table (archive, index). The originals stay. Blocks pass through in chunks,
    so a record may be larger than memory.
    """

    def rewrite(path: str) -> tuple[str, str]:
        files, source = _open(path)
        target = source.removesuffix(".warc.gz") + f"-{uuid.uuid4().hex[:8]}.members.warc.gz"
        offset = 0
        with (
            files.open_input_stream(source, compression=None) as packed,
            gzip.GzipFile(fileobj=packed) as stream,
            files.open_output_stream(target, compression=None) as out,
            files.open_output_stream(f"{target}.index", compression=None) as index,
        ):
            for head, length in _records(stream):
                member = zlib.compressobj(wbits=31)
                written = out.write(member.compress(head))
                while length:
                    chunk = stream.read(min(length, CHUNK))
                    if not chunk:
                        raise EOFError("archive ends within a record")
                    length -= len(chunk)
                    written += out.write(member.compress(chunk))
                written += out.write(member.compress(b"\r\n\r\n") + member.flush())
                entry = {"id": _fields(head)["warc-record-id"], "offset": offset, "length": written}
                index.write(json.dumps(entry).encode() + b"\n")
                offset += written
        root = path[: path.rindex("/") + 1] + target[target.rindex("/") + 1 :]
        return root, f"{root}.index"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                archive, index = rewrite(path)
                yield pa.RecordBatch.from_arrays([pa.array([archive]), pa.array([index])], ["archive", "index"])

    return stored(_spread(archives).mapInArrow(run, "archive string, index string"), "archive-members")


def _spread(files: DataFrame) -> DataFrame:
    """One file per task."""
    return files.repartition(max(1, files.count()))


def read(members: DataFrame, payloads: bool = True) -> DataFrame:
    """Read every record through the index: its fields and, if asked for, its payload.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload also where a
    record only revisits it. A stored payload that doesn't match its digest raises an error.
    """

    def record(data: bytes) -> tuple:
        head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
        fields = _fields(head)
        block = rest[: int(fields["content-length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        kind = fields["warc-type"]
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
        key, refers_to = (
            unquote(fields[name].strip("<>").removeprefix(ID)) or None if name in fields else None
            for name in ("warc-record-id", "warc-refers-to")
        )
        size = int(_fields(http)["content-length"])
        return key, fields["warc-target-uri"], kind, refers_to, size, digest, payload if payloads and kind == "response" else None

    names = ["key", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist()):
                files, path = _open(archive)
                with files.open_input_file(path) as data, files.open_input_stream(_open(index)[1], compression=None) as lines:
                    rows, size = [], 0
                    for line in _lines(lines):
                        entry = json.loads(line)
                        data.seek(entry["offset"])
                        rows.append(record(data.read(entry["length"])))
                        size += entry["length"]
                        if size > CHUNK or len(rows) == 1000:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return _spread(members).mapInArrow(run, schema)


def _lines(stream) -> Iterator[bytes]:
    rest = b""
    while chunk := stream.read(CHUNK):
        *whole, rest = (rest + chunk).split(b"\n")
        yield from whole


def round_trip(pages: DataFrame, **columns: str) -> DataFrame:
    """Write the pages below the checkpoint folder, normalise the archives and read them back."""
    folder = new_work_root(pages.sparkSession, "warc")
    return read(normalise(write(pages, folder, **columns)), payloads=False)
