"""Web archives: WARC records, each in a Zstandard frame of its own.

An archive starts with a skippable frame that holds the dictionary of all its
records' frames.  A page whose payload another page has too is written as a
revisit record, which refers to that page's response and has no payload.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.files import create, new_file, open_file
from skein.session import job_folder, materialize

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 2_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
READ_AT_ONCE = 16_384


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """A record's row of ``RECORDS``. Raises ValueError where headers, lengths or the digest do not hold."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if version != "WARC/1.1" or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload of {headers['WARC-Record-ID']}")
    page, refers_to = (int(v) if (v := headers.get(k, "").removeprefix("<urn:page:").removesuffix(">")) else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return page, headers.get("WARC-Target-URI"), kind, refers_to, digest, size, payload if kind == "response" else None


def train(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for records like the samples; of too few to learn from, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(stream, records: Iterator[bytes]) -> int:
    """Write the dictionary, learned from the first records, and a frame for each record; returns their number."""
    waiting, held, count = [], 0, 0
    for data in records:
        waiting.append(data)
        held += len(data)
        if held >= SAMPLE_BYTES:
            break
    dictionary = train(waiting)
    raw = dictionary.as_bytes()
    stream.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for part in (waiting, records):
        for data in part:
            stream.write(compressor.compress(data))
            count += 1
    stream.close()
    return count


def read_archive(path: str) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    file = open_file(path)
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError(f"{path} does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    data = file.read(READ_AT_ONCE)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError(f"{path} ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(READ_AT_ONCE)
        yield b"".join(parts)
        data = data or file.read(READ_AT_ONCE)


def write_pages(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100) -> DataFrame:
    """Archive every page; returns a row for each archive: ``path`` and ``records``.

    Reads ``page_id``, ``url`` and ``html``; a null page is empty.  Of pages with
    equal payloads of at least ``least_bytes``, that with the smallest ``page_id``
    is the response and the others revisit it.  The folder, by default a new
    one in the shared checkpoint folder, must be on storage that PyArrow can write.
    """
    folder = folder or job_folder(pages.sparkSession, "warc")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= least_bytes)
    copied = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written first, so that Spark can split a payload with very many copies in the join.
    rows = rows.join(materialize(copied.drop("n"), "warc-copies"), "digest", "left").select("page_id", "url", "payload", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, body, digest, first in zip(*batch.columns, strict=True):
                    page, response = page_id.as_py(), first.as_py()
                    yield record(page, url.as_py(), body.as_py(), digest.as_py(), None if response == page else response, date)

        ahead = records()
        if (one := next(ahead, None)) is not None:
            path = new_file(folder, ".warc.zst")
            count = write_archive(create(path), (r for part in ([one], ahead) for r in part))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return materialize(rows.mapInArrow(write, "path string, records long"), "warc-archives")


def read_pages(archives: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``, checked: headers, lengths, and the digest of each payload."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found, held = [], 0
                for data in read_archive(path):
                    found.append(parse_record(data))
                    held += len(data)
                    if held > 4_000_000:
                        yield rows(found)
                        found, held = [], 0
                if found:
                    yield rows(found)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
