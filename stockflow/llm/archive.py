"""Web archives: WARC files with records compressed one by one against a shared dictionary.

Records of web pages are much alike but short, so each file gets a Zstandard
dictionary made from its own first records.  The dictionary stands in a skippable
frame at the start of the file, as the WARC-Zstandard convention has it, and every
record is a frame of its own: a reader can start at any of them.

A page whose payload is that of another page becomes a revisit record, which
refers to the other instead of holding the payload again.

Each task writes its own files and returns their names.  Only names that Spark
has accepted are read, so what a lost or repeated task left is never seen.
Files can lie in any store that Arrow reaches by its address.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import WorkTables
from stockflow.session import new_work_dir

# Frame type that the convention keeps for dictionaries.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Records kept back to make the dictionary from, in bytes.
SAMPLE_BYTES = 4 << 20
# A file is closed once it has so many bytes; the limit keeps retries cheap.
FILE_BYTES = 256 << 20
DATE = "2026-07-01T00:00:00Z"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response, or a revisit with only the head of the response."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if revisit else head + payload
    fields = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if revisit:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("WARC/1.1\r\n" + "\r\n".join(fields) + "\r\n\r\n").encode() + body + b"\r\n\r\n"


class ArchiveFile:
    """Writes records to one file; the first ones wait until there is a dictionary."""

    def __init__(self, folder: str):
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.waiting, self.held, self.bytes, self.records, self.coder = [], 0, 0, 0, None

    def add(self, found: bytes) -> None:
        self.records += 1
        if self.coder is not None:
            self._write(self.coder.compress(found))
            return
        self.waiting.append(found)
        self.held += len(found)
        if self.held >= SAMPLE_BYTES:
            self._start()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.bytes += len(data)

    def _start(self) -> None:
        import zstandard

        try:
            known = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting)
        except zstandard.ZstdError:  # too few or too short records to learn from
            known = None
        if known is not None:
            self._write(struct.pack("<II", DICTIONARY_FRAME, len(known.as_bytes())) + known.as_bytes())
        self.coder = zstandard.ZstdCompressor(level=3, dict_data=known)
        for found in self.waiting:
            self._write(self.coder.compress(found))
        self.waiting = []

    def close(self) -> tuple[str, int, int]:
        if self.coder is None:
            self._start()
        self.out.close()
        return self.name, self.records, self.bytes


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` below ``folder``; returns ``file``, ``records`` and ``bytes``.

    Of pages with equal payloads the one with the largest key holds it and the
    others revisit that.  Null texts are empty payloads.  A page without a
    key, and rows that repeat the largest key, hold their payload themselves.
    """
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    # Few payloads repeat, so the side that meets the pages has one row for each of those.
    repeated = rows.groupBy("sha1").agg(F.max("page").alias("last"), F.count("*").alias("n")).where("n > 1").select("sha1", "last")
    marked = rows.join(repeated, "sha1", "left").select("page", "url", "payload", F.when(F.col("page") < F.col("last"), F.col("last")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done = None, []
        for batch in batches:
            for page, address, payload, refers_to in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                file = file or ArchiveFile(folder)
                file.add(record(page, address, payload, refers_to))
                if file.bytes >= FILE_BYTES:
                    done.append(file.close())
                    file = None
        if file is not None:
            done.append(file.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["file", "records", "bytes"])

    return marked.mapInArrow(run, "file string, records long, bytes long")


def records_of(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and body of each record in an open archive, read piece by piece."""
    import zstandard

    start, known = source.read(8), None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        known, start = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1])), b""

    class Rest:
        """The source with the bytes already taken put back."""

        def read(self, size: int = -1) -> bytes:
            nonlocal start
            taken, start = start, b""
            return taken or source.read(size)

    text = zstandard.ZstdDecompressor(dict_data=known).stream_reader(Rest(), read_across_frames=True)
    held = b""

    def fill(size: int) -> None:
        nonlocal held
        parts, have = [held], len(held)
        while have < size and (more := text.read(max(size - have, 1 << 16))):
            parts.append(more)
            have += len(more)
        held = b"".join(parts)

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            before = len(held)
            fill(before + 1)
            if len(held) == before:
                if held:
                    raise ValueError("the archive ends within a record")
                return
        fields = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        fill(end + 4 + size + 4)
        yield fields, held[end + 4:end + 4 + size]
        held = held[end + 8 + size:]


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records in ``files``: ``page_id``, ``record_type``, ``refers_to``, ``url``, ``payload_bytes``, ``payload_digest`` and ``payload`` (null for revisits).

    A payload that does not fit its digest stops the job.
    """

    def page(value: str | None) -> int | None:
        number = value[len("<urn:page:"):-1] if value else ""
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        names = ["page_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        rows, held = [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for fields, body in records_of(source):
                        head, _, payload = body.partition(b"\r\n\r\n")
                        size, kind, named = int(head.rsplit(b": ", 1)[1]), fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and (len(payload) != size or digest(payload) != named):
                            raise ValueError(f"record {fields['WARC-Record-ID']} in {name} is damaged")
                        rows.append((page(fields["WARC-Record-ID"]), kind, page(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"), size, named, payload if kind == "response" else None))
                        held += len(payload)
                        if held > 1 << 22 or len(rows) >= 10_000:
                            yield flush()
                            rows, held = [], 0
        if rows:
            yield flush()

    # One row a file: each is a task's work.
    spread = files.select("file").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(run, "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark, base_dir: str) -> DataFrame:
    """Archive all pages, and report each as the archives have it."""
    tables = WorkTables(spark, "page-archives")
    folder = new_work_dir(spark, "warc")
    folder = folder if ":/" in folder else f"file://{folder}"
    files = tables.written(write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), folder), "archive-files")
    return tables.last(read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
