"""Web archives compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary; every
record is a frame of its own, so a reader can start at any record. Spark's text
writer commits the files, which works on every file system Spark can write to:
a record's frame is a line, and the line separator is an empty skippable frame,
which Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workers import slices, tidy

DICTIONARY_MAGIC = 0x184D2A5D
#: Frames with a magic number from 0x184D2A50 to 0x184D2A5F hold no data.
SKIPPABLE_MAGIC = 0x184D2A50
SEPARATOR = struct.pack("<II", SKIPPABLE_MAGIC, 0).decode("ascii")
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(value: str) -> str:
    """A header value without line breaks, which would end the header."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def format_record(record_id: str, uri: str | None, refers_to: str | None, payload: bytes,
                  date: str) -> bytes:
    """A response record, or a revisit record without the payload it repeats."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = [VERSION, f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <page:{one_line(record_id)}>", f"WARC-Date: {date}"]
    if uri is not None:
        headers.append(f"WARC-Target-URI: {one_line(uri)}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <page:{one_line(refers_to)}>",
                    f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
                "Content-Type: application/http; msgtype=response",
                f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = [line.decode().partition(":") for line in lines]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Fields of a record; raises ValueError when a header or a length is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise ValueError("a record does not start with a WARC header")
    headers = parse_headers(lines)
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in headers:
            raise ValueError(f"a record lacks the header {name}")
    size = int(headers["content-length"])
    if len(rest) != size + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"a record announces {size} bytes and holds {len(rest) - 4}")
    http, found, payload = rest[:size].partition(b"\r\n\r\n")
    announced = int(parse_headers(http.split(b"\r\n")[1:]).get("content-length", -1))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    if not found or announced < 0:
        raise ValueError("a record holds no complete HTTP response")
    if not revisit and (announced != len(payload) or digest != payload_digest(payload)):
        raise ValueError("a payload differs from its announced length or digest")
    if revisit and "warc-refers-to" not in headers:
        raise ValueError("a revisit record does not say what it repeats")
    bare = lambda value: value.removeprefix("<page:").removesuffix(">")
    return {"record_id": bare(headers["warc-record-id"]), "target_uri": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"], "payload_bytes": announced, "payload_digest": digest,
            "refers_to": bare(headers["warc-refers-to"]) if revisit else None,
            "payload": None if revisit else payload}


def frame_end(archive: memoryview, start: int) -> int:
    """Where a compressed frame ends, from the sizes of its blocks."""
    head = bytes(archive[start:start + 18])
    place = start + zstandard.frame_header_size(head)
    last = False
    while not last:
        block = int.from_bytes(archive[place:place + 3], "little")
        last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
        place += 3 + (1 if kind == 1 else size)
        if place > len(archive):
            raise ValueError("an archive ends inside a frame")
    return place + 4 * zstandard.get_frame_parameters(head).has_checksum


def read_records(content: bytes) -> Iterator[dict]:
    """The records of one archive, each decoded from its own frame."""
    archive, place = memoryview(content), 0
    decoder = zstandard.ZstdDecompressor()
    while place < len(archive):
        if len(archive) - place < 8:
            raise ValueError("an archive ends inside a frame")
        magic, size = struct.unpack_from("<II", archive, place)
        if magic & 0xFFFFFFF0 == SKIPPABLE_MAGIC:
            if magic == DICTIONARY_MAGIC and place == 0:
                raw = bytes(archive[8:8 + size])
                if raw[:4] == zstandard.FRAME_HEADER:
                    raw = decoder.decompress(raw)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            place += 8 + size
        else:
            end = frame_end(archive, place)
            yield parse_record(decoder.decompress(archive[place:end]))
            place = end


def train_dictionary(pages: DataFrame, html: str, size: int = 32 << 10, rows: int = 500,
                     length: int = 8192) -> bytes:
    """A compression dictionary from the heads of ``rows`` pages at most.

    It only affects how small the archives get. With too few pages to train on,
    their text itself, or else the usual record headers, serve as dictionary.
    """
    sample = [r[0].encode() for r in
              pages.where(F.length(html) > 0).select(F.left(html, F.lit(length))).limit(rows).collect()]
    sample = [format_record("0", "https://", None, page, "") for page in sample]
    try:
        return zstandard.train_dictionary(size, sample).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(sample) + format_record("0", "https://", "0", b"", ""))[-size:]


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every page to new archives in ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, those with the
    smallest id become responses and the others revisits that refer to it; a
    null id comes last. A null page counts as empty, a null address is left out.
    Each Spark partition becomes one archive.
    """
    dictionary = train_dictionary(pages, html_column)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("uri"),
                        F.coalesce(html_column, F.lit("")).alias("html"))
    large = rows.where(F.octet_length("html") >= min_bytes).select("id", F.sha1("html").alias("digest"))
    # Only repeated payloads are looked up, by page, so a page copied often makes no large group.
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = (large.join(first, "digest").where(~F.col("id").eqNullSafe(F.col("first")))
                .select(F.col("id").alias("again"), F.col("first").cast("string").alias("refers_to"),
                        F.col("digest").alias("same")).distinct())
    typed = (rows.join(revisits, F.col("id").eqNullSafe(F.col("again"))
                       & (F.sha1("html") == F.col("same")), "left")
             .select(F.col("id").cast("string").alias("id"), "uri", "refers_to", "html"))

    @tidy
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        encoder = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=False)
        packed = zstandard.ZstdCompressor(level=19).compress(dictionary)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed]
        for batch in slices(batches, "html"):
            for record_id, uri, refers_to, html in zip(*(c.to_pylist() for c in batch.columns)):
                frames.append(encoder.compress(
                    format_record(record_id or "", uri, refers_to, html.encode(), date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
            frames = []

    (typed.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
     .write.mode("errorifexists").option("lineSep", SEPARATOR).text(folder))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``.

    Returns ``record_id``, ``target_uri``, ``record_type``, ``payload_bytes``
    and ``payload_digest`` (base32 SHA-1), both of the full payload,
    ``refers_to`` and, unless left out, ``payload`` (null for revisits). The
    read fails on a broken frame, a missing header or a wrong length.
    """
    schema = ("record_id string, target_uri string, record_type string, payload_bytes bigint, "
              "payload_digest string, refers_to string" + ", payload binary" * with_payload)

    @tidy
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(n, pa.int64() if n == "payload_bytes" else
                            pa.binary() if n == "payload" else pa.string()) for n in names])
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in read_records(content.as_py()):
                    held += record["payload_bytes"] * with_payload
                    rows.append({n: record[n] for n in names})
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    names = [part.split()[0] for part in schema.split(", ")]
    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInArrow(decode, schema))
