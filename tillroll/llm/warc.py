"""Write, normalise and read WARC archives on storage that all executors share."""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import store
from tillroll.session import new_run_dir

#: Bytes read and written at a time.
CHUNK = 1 << 20
#: Smaller payloads are always stored, as a reference to them would save nothing.
LEAST_REVISIT = 100

_FIELDS = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def mark_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """``pages`` with ``digest`` and ``refers_to``: the smallest key with the same payload, null on that row itself.

    Payloads under ``LEAST_REVISIT`` bytes refer to nothing.  Null counts as an empty payload.
    """
    marked = pages.withColumn("digest", F.sha2(F.coalesce(F.col(payload), F.lit("")), 256))
    first = (marked.where(F.octet_length(payload) >= LEAST_REVISIT).groupBy("digest").agg(F.min(key).alias("_first")))
    other = ~F.col(key).eqNullSafe(F.col("_first"))
    return marked.join(first, "digest", "left").withColumn("refers_to", F.when(other, F.col("_first"))).drop("_first")


def record(page: dict) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, which states the payload's length, and no payload."""
    payload = (page["payload"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    name = "" if page["key"] is None else page["key"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]") if page["url"] else f"urn:page:{name}",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http if revisit else http + payload
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _open(uri: str, mode: str):
    system, path = fs.FileSystem.from_uri(uri)
    if mode == "r":
        return system.open_input_file(path)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def write_archives(pages: DataFrame, key: str, url: str, payload: str) -> DataFrame:
    """Write ``pages``, as marked by ``mark_revisits``, and return the ``path`` of each archive.

    Each task writes one archive, gzipped as a whole, under a name of its own.  A repeated
    attempt writes another file, and only the files of successful attempts are listed.
    """
    folder = new_run_dir(pages.sparkSession, "warc")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if batch.num_rows and out is None:
                raw = _open(path, "w")
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0)
            for page in batch.to_pylist():
                out.write(record(page))
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(payload).alias("payload"), "digest", "refers_to")
    return store(rows.mapInArrow(written, "path string"), "warc")


def _header(stream) -> tuple[bytes, dict[str, str]]:
    """The next record's header as read and as a dictionary; empty at the end of the archive."""
    lines = []
    while line := stream.readline():
        if line.strip() or lines:
            lines.append(line)
            if not line.strip():
                break
    fields = (x.decode().partition(":") for x in lines[1:-1])
    return b"".join(lines), {k.strip().lower(): v.strip() for k, _, v in fields}


def normalise(source: str, target: str) -> int:
    """Rewrite an archive with one gzip member per record, and index it in ``target``.idx.

    The source may be gzipped as a whole or in members; it is inflated once, as a stream, and
    neither it nor a record is ever held whole.  The index has a JSON line per record: offset
    and length of its member, record id and type.  Returns the number of records.
    """
    count = offset = 0
    with _open(source, "r") as raw, _open(target, "w") as out, _open(f"{target}.idx", "w") as index:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK)
        while (head := _header(stream))[0]:
            text, fields = head
            member, length, left = zlib.compressobj(6, zlib.DEFLATED, 31), 0, int(fields["content-length"])
            parts = [member.compress(text)]
            while left or parts:
                for part in parts:
                    out.write(part)
                    length += len(part)
                parts = []
                if left:
                    data = stream.read(min(left, CHUNK))
                    if not data:
                        raise EOFError(f"{source} ends within record {fields.get('warc-record-id')}")
                    left -= len(data)
                    parts = [member.compress(data)]
            tail = member.compress(b"\r\n\r\n") + member.flush()
            out.write(tail)
            length += len(tail)
            line = {"offset": offset, "length": length, "id": fields.get("warc-record-id"), "type": fields.get("warc-type")}
            index.write(json.dumps(line).encode() + b"\n")
            offset, count = offset + length, count + 1
    return count


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Normalise each archive of ``path``; returns ``path`` of the new ones and their ``records``."""
    folder = new_run_dir(archives.sparkSession, "warc")

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([normalise(source, path)])], names=["path", "records"])

    return store(_one_each(archives).mapInArrow(rewritten, "path string, records long"), "warc")


def _one_each(archives: DataFrame) -> DataFrame:
    """Archives in as many partitions as there are of them."""
    return archives.select("path").repartition(max(1, archives.count()))


def read_record(data: bytes) -> dict:
    """The fields of one record: its ids, type and the payload's digest, length and bytes.

    Digest and length are taken from the payload itself; a revisit has none, so its header states them.
    """
    stream = io.BytesIO(data)
    _, fields = _header(stream)
    block = stream.read(int(fields["content-length"]))
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    if kind == "revisit":
        payload, digest = None, fields["warc-payload-digest"].partition(":")[2]
        length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    else:
        digest, length = sha256(payload).hexdigest(), len(payload)
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": fields["warc-target-uri"], "payload_digest": digest,
            "payload_bytes": length, "payload": payload}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, each inflated on its own by its place in the index."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
                           ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _open(path, "r") as data, _open(f"{path}.idx", "r") as index:
                    rows, size = [], 0
                    for line in io.BufferedReader(index, CHUNK):
                        place = json.loads(line)
                        data.seek(place["offset"])
                        rows.append(read_record(gzip.decompress(data.read(place["length"]))))
                        size += place["length"]
                        if size > CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return _one_each(archives).mapInArrow(read, _FIELDS)
