"""WARC archives whose records are compressed one by one with a shared dictionary.

An archive starts with a Zstandard dictionary, built from its own records, in a
skippable frame. Every record follows as a frame of its own, so that a single
record can be read from its offset. Pages with an equal payload are stored once
and referred to by revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.llm.tables import new_folder, read_table, stored
from countflow.session import ship_code

#: Bytes of records in one archive, before compression. They are held in memory
#: until their dictionary is built.
ARCHIVE_BYTES = 48 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is built from records spread evenly over the archive, up to this many bytes.
TRAINING_BYTES = 4 << 20
LEVEL = 3
#: Marks the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records passed on at once when reading.
READ_BYTES = 8 << 20
FRAME_READ_BYTES = 64 << 10

INDEX_SCHEMA = "archive string, offset long, length long, record_id string"
RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, payload binary, payload_bytes long, payload_digest string, refers_to string"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_value(text: str) -> str:
    """A URI safe to stand in a header line: control characters, spaces and non-ASCII are percent-encoded."""
    return urllib.parse.quote(text, safe="%:/?#[]@!$&'()*+,;=~-._")


def format_record(record_id: str, uri: str, date: str, payload: bytes, digest: str, original: str | None) -> bytes:
    """One response record, or a revisit of ``original`` that leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if original is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {header_value(uri)}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if original is not None:
        lines[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{original}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records spread over the list, or none where there is too little to learn from."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    # A long page must not crowd out the others.
    samples = [record[: TRAINING_BYTES // 64] for record in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(filesystem: pa.fs.FileSystem, path: str, records: list[bytes]) -> list[tuple[int, int]]:
    """Write the records and return the offset and length of each."""
    dictionary, places = build_dictionary(records), []
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    with filesystem.open_output_stream(path, compression=None) as out:
        at = 0
        if dictionary is not None:
            content = dictionary.as_bytes()
            at += out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for record in records:
            frame = compressor.compress(record)
            out.write(frame)
            places.append((at, len(frame)))
            at += len(frame)
    return places


def open_archive(filesystem: pa.fs.FileSystem, path: str) -> tuple[pa.NativeFile, zstandard.ZstdDecompressor]:
    """Open an archive behind its dictionary frame, with a decompressor that knows the dictionary."""
    source = filesystem.open_input_file(path)
    head = source.read(8)
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        content = source.read(struct.unpack("<I", head[4:])[0])
        return source, zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    source.seek(0)
    return source, zstandard.ZstdDecompressor()


def read_frames(source: pa.NativeFile, decompressor: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    """The content of each remaining frame, which is one record."""
    data = source.read(FRAME_READ_BYTES)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(FRAME_READ_BYTES)
        data = data or source.read(FRAME_READ_BYTES)
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into its header fields, by lower-case name, and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = [line.partition(": ") for line in head.decode().split("\r\n")[1:]]
    fields = {name.lower(): value for name, _, value in lines}
    return fields, rest[: int(fields["content-length"])]


def record_row(fields: dict[str, str], block: bytes) -> tuple:
    """A row of ``RECORD_SCHEMA``; a revisit still tells size and digest of the full payload."""
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    size = int(http.lower().partition(b"content-length: ")[2].partition(b"\r\n")[0])
    return (
        fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-target-uri"], None if revisit else payload,
        size if revisit else len(payload), fields["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
        fields["warc-refers-to"].strip("<>") if revisit else None,
    )


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write archives below ``folder``, any location that Arrow file systems open, and return their index.

    ``records`` has ``record_id`` and ``uri`` (strings, not null), ``payload`` (string) and
    ``original``, the record id that a revisit refers to, else null. The index is
    stored, so the archives are written once. A task that runs again writes
    new files, and the index names only those of the attempt that counted.
    """
    ship_code()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pa.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        ids: list[str] = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            places = write_archive(filesystem, f"{base}/{name}", held)
            index = [[f"{folder}/{name}"] * len(ids), [p[0] for p in places], [p[1] for p in places], list(ids)]
            ids.clear()
            held.clear()
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(index, kinds)], names=["archive", "offset", "length", "record_id"])

        size = 0
        for batch in batches:
            for row in zip(*[column for column in batch.columns]):
                record_id, uri, payload, original = (value.as_py() for value in row)
                content = (payload or "").encode()
                held.append(format_record(record_id, uri, date, content, sha1_base32(content), original))
                ids.append(record_id)
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    size = 0
        if held:
            yield close()

    return stored(records.select("record_id", "uri", "payload", "original").mapInArrow(write, INDEX_SCHEMA), "warc-index")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the archives named in the column ``archive``.

    Returns the columns of ``RECORD_SCHEMA``. Payloads of revisits are null; their
    size and digest are those of the payload they refer to.
    """
    ship_code()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]
        emit = lambda rows: pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=names)
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                source, decompressor = open_archive(*pa.fs.FileSystem.from_uri(uri))
                rows, size = [], 0
                with source:
                    for record in read_frames(source, decompressor):
                        rows.append(record_row(*parse_record(record)))
                        size += len(record)
                        if size >= READ_BYTES:
                            yield emit(rows)
                            rows, size = [], 0
                if rows:
                    yield emit(rows)

    # One archive is the unit of work, whatever the index looked like.
    paths = archives.select("archive").distinct()
    return paths.repartition(max(1, archives.sparkSession.sparkContext.defaultParallelism * 4), "archive").mapInArrow(read, RECORD_SCHEMA)


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide which pages are stored and which refer to an equal payload.

    ``pages`` has ``row`` (unique), ``page_id``, ``uri`` and ``payload``. Of pages with an
    equal payload of at least ``least_bytes`` bytes, the one with the largest id is
    stored; the others get its record id as ``original``. Null ids come first, rows
    with the same id are told apart by ``row``, and a null payload is empty. Adds
    ``record_id``, which names the page id and the row.

    The largest id of each payload is found before the shuffle and joined back,
    so even a payload that fills much of the table is not gathered in one task.
    """
    record_id = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.col("row").cast("string"))
    content = F.coalesce(F.col("payload"), F.lit(""))
    marked = pages.withColumn("record_id", record_id).withColumn("digest", F.sha1(content))
    long_enough = marked.filter(F.octet_length(content) >= least_bytes)
    largest = (
        long_enough.groupBy("digest")
        .agg(F.max(F.struct("page_id", "row", "record_id")).alias("stored"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1").select("digest", F.col("stored.record_id").alias("stored_id"))
    )
    refers = (F.octet_length(content) >= least_bytes) & (F.col("stored_id") != F.col("record_id"))
    return marked.join(largest, "digest", "left").select(
        "record_id", F.coalesce("uri", "record_id").alias("uri"), "payload", F.when(refers, F.col("stored_id")).alias("original")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report what the archives hold.

    Columns: page_id, payload_bytes, payload_digest (base32 SHA-1), record_type,
    refers_to (page id of the stored copy, for revisits), uri.
    """
    pages = stored(
        read_table(spark, folder, "pages").select(
            F.monotonically_increasing_id().alias("row"), "page_id", F.col("url").alias("uri"), F.col("html").alias("payload")
        ),
        "warc-pages",
    )
    records = read_archives(write_archives(find_revisits(pages), new_folder(spark, "warc")))
    page_id = lambda record_id: F.split_part(F.col(record_id), F.lit(":"), F.lit(3))
    number = lambda record_id: F.when(page_id(record_id) != "", page_id(record_id)).cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "uri"
    )
