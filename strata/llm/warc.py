"""Writing web pages to WARC archives and reading archives back."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from strata.session import materialize, ship_package

#: Bytes of payload after which a task begins another archive.
ARCHIVE_BYTES = 256 << 20
#: Bytes that the reader takes from an archive, or unpacks, at once.
STEP_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, " \
         "payload binary, problem string"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder's address (``file:``, ``hdfs:``, ``s3:`` or a plain path)."""
    address = re.sub(r"^file:/+", "file:///", folder)
    return fs.FileSystem.from_uri(address if ":" in address else f"file://{address}")


def pack_record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int,
                refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own: a response, or a revisit if ``refers_to`` is given."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name = lambda key: f"<urn:page:{'' if key is None else key}>"
    revisit = refers_to is not None
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if revisit:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def unpack_members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream in turn, each unpacked in steps of bounded size."""
    rest = b""

    def member() -> Iterator[bytes]:
        nonlocal rest
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            rest = rest or stream.read(STEP_BYTES)
            if not rest:
                raise EOFError("the archive ends within a record")
            piece = unpacker.decompress(rest, STEP_BYTES)
            rest = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            yield piece

    while rest := rest or stream.read(STEP_BYTES):
        yield member()


def parse_fields(head: bytes) -> tuple[str, dict[str, str]]:
    """The first line and the named fields (lower-case names) of a header."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}


def read_record(pieces: Iterable[bytes]) -> tuple[dict[str, str], bytes]:
    """The header fields and the block of one record; the block is as long as the header says."""
    data, pieces = bytearray(), iter(pieces)
    while (end := data.find(b"\r\n\r\n")) < 0:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record has no complete header")
        data += piece
    first, fields = parse_fields(bytes(data[:end]))
    if not first.startswith("WARC/"):
        raise ValueError("a record does not begin with a WARC version")
    length = int(fields["content-length"])
    for piece in pieces:
        data += piece
        if len(data) > end + 8 + length:
            break
    block = bytes(data[end + 4:end + 4 + length])
    if len(data) != end + 8 + length or data[-4:] != b"\r\n\r\n":
        raise ValueError("a record is not as long as its header says")
    return fields, block


def describe_record(fields: dict[str, str], block: bytes) -> dict:
    """A row of ``read_archives`` from a record, its payload checked against the digest in its header."""
    key = lambda name: int(found[1]) if (found := re.search(r"urn:page:(-?\d+)>", fields.get(name, ""))) else None
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    stated = fields.get("warc-payload-digest", "").partition(":")[2]
    digest = base64.b32decode(stated).hex() if revisit else hashlib.sha1(payload).hexdigest()
    wrong = not revisit and base64.b32encode(bytes.fromhex(digest)).decode() != stated
    return {
        "page_id": key("warc-record-id"), "record_type": fields.get("warc-type"), "refers_to": key("warc-refers-to"),
        "url": fields.get("warc-target-uri"), "payload_digest": digest, "payload": None if revisit else payload,
        "payload_bytes": int(parse_fields(http)[1].get("content-length", 0)) if revisit else len(payload),
        "problem": "the payload does not match its digest" if wrong else None,
    }


def read_stream(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order. Where it is damaged, a last row states the problem."""
    try:
        for member in unpack_members(stream):
            yield describe_record(*read_record(member))
    except (EOFError, KeyError, ValueError, zlib.error) as problem:
        yield {"problem": f"{type(problem).__name__}: {problem}"}


def plan_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Decide which pages are stored whole and which refer to another with the same payload.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads of at least ``least_bytes``, that
    with the largest id is stored, and the others get its id as ``refers_to``. A NULL page has an empty payload.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    marked = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    stored = materialize(marked.where(F.col("size") >= least_bytes).groupBy("digest", "size")
                         .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1"),
                         "stored").drop("copies")
    return marked.join(stored, ["digest", "size"], "left").select(
        "page_id", "url", "payload", "digest", "size",
        F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write each page as a WARC record, a gzip member of its own, to archives in ``folder``.

    Returns the finished archives (``path``, ``records``). A task that is repeated writes new files, and only those of
    the attempt that succeeded are listed. ``date`` is the capture time of pages that carry none.
    """
    def write(batches):
        store, top = open_folder(folder)
        store.create_dir(top, recursive=True)
        path, archive, written, records = "", None, 0, 0
        paths, counts = [], []
        for batch in batches:
            for row in batch.to_pylist():
                if archive is None:
                    path, written, records = f"{top}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    archive = store.open_output_stream(path, compression=None)
                archive.write(pack_record(row["page_id"], row["url"], row["payload"], row["digest"], row["size"],
                                          row["refers_to"], date))
                written, records = written + row["size"], records + 1
                if written >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
                    paths.append(path), counts.append(records)
        if archive is not None:
            archive.close()
            paths.append(path), counts.append(records)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())],
                                         names=["path", "records"])

    ship_package(pages.sparkSession)
    return materialize(plan_revisits(pages, least_bytes).mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the records of the archives listed in the column ``path``, each archive in sequence by one task.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``url``, ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``payload`` and ``problem``. Revisits have no payload; their size and digest are those in their header. ``problem``
    is NULL for a sound record; a damaged archive ends with a row that holds only ``problem``.
    """
    columns = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                         ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                         ("payload", pa.binary()), ("problem", pa.string())])

    def read(batches):
        store, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    rows, held = [], 0
                    for record in read_stream(stream):
                        rows.append(record)
                        held += len(record.get("payload") or b"")
                        if held > 8 * STEP_BYTES or len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, columns)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, columns)

    ship_package(archives.sparkSession)
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORD)
