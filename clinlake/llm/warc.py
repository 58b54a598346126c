"""Web archives (WARC 1.1) with dictionary compression, written and read in parallel.

Every task writes archives of its own.  An archive begins with a skippable frame
that holds a Zstandard dictionary trained on its first records, and each record
follows as a frame of its own, so that a reader can start at any record.  A page
whose payload another page has already is written as a revisit, without payload.

Archive names are unique to each attempt of a task, and only archives named in
the result are part of it, so a task can fail and run again at any time.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.texts import filled
from clinlake.session import reliable_checkpoint

LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
DICTIONARY_FRAME = 0x184D2A5D
LEVEL = 3
RECORD_DATE = "1970-01-01T00:00:00Z"
MANIFEST = "archive string, n_records long, n_bytes long"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def archive_records(pages: DataFrame, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages with what their records need: ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, all but the one
    with the smallest ``page_id`` refer to it.  Payloads stay where they are; only
    digests are grouped.
    """
    html = filled(F.col("html"))
    rows = pages.select(
        "page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"), F.sha2(html, 256).alias("payload_digest")
    )
    shared = (
        rows.filter(F.col("payload_bytes") >= least_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1")
        .select("payload_digest", "original")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return rows.join(reliable_checkpoint(shared), "payload_digest", "left").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest", refers.alias("refers_to")
    )


def _record(row: dict) -> bytes:
    """One WARC record; line ends in a URL are percent-encoded so that they can't end a header."""
    revisit = row["refers_to"] is not None
    block = HTTP_HEAD.format(row["payload_bytes"]).encode() + (b"" if revisit else row["html"].encode())
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or "")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>"]
    head += [f"WARC-Date: {RECORD_DATE}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for first in range(0, len(batch), 256) for row in batch.slice(first, 256).to_pylist())


def _write_archive(folder: str, records: Iterator[bytes]) -> tuple[str, int, int]:
    """Write records until the archive is full."""
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    name = f"pages-{uuid.uuid4().hex}.warc.zst"
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    frames, written, count = {"level": LEVEL, "write_checksum": True}, 0, 0
    with store.open_output_stream(f"{base}/{name}", compression=None) as out:
        try:
            frames["dict_data"] = zstandard.train_dictionary(DICTIONARY_BYTES, [x[:SAMPLE_BYTES] for x in sample], level=LEVEL)
            content = frames["dict_data"].as_bytes()
            written += out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        except zstandard.ZstdError:
            pass  # too few records to learn from; the format allows archives without a dictionary
        compressor = zstandard.ZstdCompressor(**frames)
        for record in chain(sample, records):
            written += out.write(compressor.compress(record))
            count += 1
            if count >= len(sample) and written >= ARCHIVE_BYTES:
                break
    return f"{folder}/{name}", count, written


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write every record once, and return the manifest: one row per archive, kept in the checkpoint folder.

    ``folder`` is a path or URI that all executors can write to.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first in rows:
            archive = _write_archive(folder, map(_record, chain([first], rows)))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in archive], ["archive", "n_records", "n_bytes"])

    return reliable_checkpoint(records.mapInArrow(write, MANIFEST))


def _read_record(stream) -> dict | None:
    """The next record's headers, lower-case, and its ``block``; None at the end."""
    head = stream.readline()
    if not head:
        return None
    if not head.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {head[:40]!r}")
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    fields["block"] = stream.read(int(fields["content-length"]))
    stream.read(4)
    return fields


def _archive_stream(file):
    """The records of an archive as one stream, decompressed with the dictionary it brings."""
    options = {}
    magic, length = struct.unpack("<II", file.read(8))
    if magic == DICTIONARY_FRAME:
        options["dict_data"] = zstandard.ZstdCompressionDict(file.read(length))
    else:
        file.seek(0)
    return zstandard.ZstdDecompressor(**options).stream_reader(file, read_across_frames=True)


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read archives back: one row per record with ``page_id`` and ``refers_to`` as text, ``url``, ``record_type``, ``html``, ``payload_bytes`` and ``payload_digest``.

    The digest of a response is that of the payload found, and must be the one recorded.
    """
    import hashlib
    import io

    names = ["page_id", "url", "record_type", "html", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [pa.string()] * 4 + [pa.int64()] + [pa.string()] * 2

    def row(record: dict) -> tuple:
        http, _, payload = record["block"].partition(b"\r\n\r\n")
        size, digest = int(http.rpartition(b":")[2]), record["warc-payload-digest"].removeprefix("sha256:")
        response = record["warc-type"] == "response"
        if response and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
            raise ValueError(f"damaged record {record['warc-record-id']}")
        ids = [record.get(k, "").removeprefix("<urn:page:").removesuffix(">") or None for k in ("warc-record-id", "warc-refers-to")]
        return ids[0], record["warc-target-uri"], record["warc-type"], payload.decode() if response else None, size, digest, ids[1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (x for batch in batches for x in batch["archive"].to_pylist()):
            store, path = fs.FileSystem.from_uri(archive)
            with store.open_input_file(path) as file, _archive_stream(file) as plain:
                stream, rows, size = io.BufferedReader(plain, 1 << 20), [], 0
                while record := _read_record(stream):
                    rows.append(row(record))
                    size += len(record["block"])
                    if size >= SAMPLE_BYTES:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return manifest.select("archive").mapInArrow(
        read, "page_id string, url string, record_type string, html string, payload_bytes long, payload_digest string, refers_to string"
    )


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives in ``folder`` and return what they hold, read back.

    A NULL ``html`` is an empty payload and a NULL ``url`` an empty address.
    Repeated rows become a record each; those that share the smallest ``page_id``
    of a payload are all responses.  A NULL ``page_id`` stays NULL; nothing refers
    to it, and it refers to an equal payload as any other page does.  Columns other than ``page_id``, ``url`` and ``html`` are not read.
    An empty table writes no archive and gives no rows.
    """
    kind = pages.schema["page_id"].dataType
    held = read_archives(write_archives(archive_records(pages), folder))
    return held.withColumns({name: F.col(name).cast(kind) for name in ("page_id", "refers_to")})
