"""Web archives (WARC) under Zstandard, written and read by Spark.

An archive begins with a skippable frame that holds the dictionary of all its
records; each record is one frame. Spark's own writer puts the frames into files,
so a repeated task leaves no half-written archive, in any storage Spark can
reach. It ends every row with a separator, which is an empty skippable frame here
and thus part of the format.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import materialize

# The dictionary is trained on at most this many texts, on this many characters of
# each. It decides how small the archives are, not what they hold.
SAMPLE, SAMPLE_CHARS = 1000, 8000
DICTIONARY_BYTES = 64_000
# Records are handed on whenever they hold this many bytes.
HELD_BYTES = 4 << 20

_FRAME = b"\x28\xb5\x2f\xfd"
_DICTIONARY = b"\x5d\x2a\x4d\x18"
_SEPARATOR = "\x50\x2a\x4d\x18\0\0\0\0"
_ID = "urn:page:"
_END = b"\r\n\r\n"

RECORD = (
    "archive string, offset bigint, record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary, problem string"
)
_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        *((name, pa.string()) for name in ("record_id", "record_type", "url", "refers_to", "payload_digest")),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("problem", pa.string()),
    ]
)


def _skippable(content: bytes) -> bytes:
    return _DICTIONARY + len(content).to_bytes(4, "little") + content


def _trained(df: DataFrame, body: str) -> bytes | None:
    """A dictionary of what the texts have in common; none if they are too few or too short."""
    rows = df.where(F.length(body) > 0).select(F.substring(body, 1, SAMPLE_CHARS)).limit(SAMPLE).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return None


def _record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit with the response's headers but without its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<{_ID}{quote(key or '', '')}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\s\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = f"<{_ID}{quote(refers_to, '')}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + _END


def write_archives(df: DataFrame, key: str, url: str, body: str, folder: str, least_bytes: int = 0) -> None:
    """Write each row as a record of an archive in ``folder``, one archive for each task.

    Of equal payloads of at least ``least_bytes`` bytes, only one with the largest
    key is written out; the others are revisits of it. A null body is an empty
    payload. A row without a key gives a record without an id, which revisits the
    copy with the largest key if there is one. Rows that repeat both key and payload
    each give the same record. A null url is left out; white space in one is
    percent-encoded.
    """
    text = F.coalesce(F.col(body), F.lit(""))
    pages = df.select(F.col(key).alias("key"), F.col(url).alias("url"), text.alias("body"), F.sha1(text).alias("digest"))
    copies = pages.where(F.octet_length("body") >= least_bytes).groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n"))
    copies = materialize(copies.where("n > 1 and first is not null").select("digest", "first"), "copied-pages")
    again = F.col("key").isNull() | (F.col("key") < F.col("first"))
    marked = pages.join(copies, "digest", "left").select(
        F.col("key").cast("string"), "url", "body", "digest", F.when(again, F.col("first").cast("string")).alias("refers_to")
    )
    dictionary, date = _trained(df, body), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(dict_data=known, write_checksum=True).compress
        ahead = [_skippable(dictionary)] if dictionary else []
        for batch in batches:
            size = 0
            for page, address, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                ahead.append(pack(_record(page, address, payload.encode(), digest, refers_to, date)))
                size += len(ahead[-1])
                if size > HELD_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(ahead, pa.binary())], ["frame"])
                    ahead, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(ahead, pa.binary())], ["frame"])
            ahead = []

    packed = marked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    packed.write.option("lineSep", _SEPARATOR).option("compression", "none").text(folder)


def _frames(content: memoryview) -> Iterator[tuple[int, bytes]]:
    """Where each frame begins and what it holds; the leading dictionary, if any, serves them all."""
    unpack, at = zstandard.ZstdDecompressor(), 0
    while at < len(content):
        magic = bytes(content[at : at + 4])
        if magic == _FRAME:
            frame, parts, fed, step = unpack.decompressobj(), [], at, 1 << 14
            while not frame.eof:
                if fed >= len(content):
                    raise ValueError("the last frame is cut off")
                parts.append(frame.decompress(content[fed : fed + step]))
                fed, step = fed + step, step * 2
            yield at, b"".join(parts)
            at = min(fed, len(content)) - len(frame.unused_data)
        elif len(magic) == 4 and 0x50 <= magic[0] < 0x60 and magic[1:] == _DICTIONARY[1:]:
            size = int.from_bytes(content[at + 4 : at + 8], "little")
            if at + 8 + size > len(content):
                raise ValueError("the last frame is cut off")
            if not at and magic == _DICTIONARY:
                words = bytes(content[8 : 8 + size])
                if words.startswith(_FRAME):
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            at += 8 + size
        else:
            raise ValueError(f"no frame begins at byte {at}")


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    """The first line and the named fields; a line that begins with white space continues the one before."""
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def _name(uri: str | None) -> str | None:
    """The key in a record id of our own, or else the id itself."""
    uri = (uri or "").strip("<>")
    return (unquote(uri[len(_ID) :]) if uri.startswith(_ID) else uri) or None


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORD`` that one record gives; ``problem`` says what is wrong with it, if anything."""
    head, found, block = record.partition(_END)
    version, fields = _fields(head)
    out = {
        "record_id": _name(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": _name(fields.get("warc-refers-to")),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(name)]
    if not found or not version.startswith("WARC/"):
        return out | {"problem": "not a WARC record"}
    if missing:
        return out | {"problem": f"no {missing[0]}"}
    if not block.endswith(_END) or fields["content-length"] != str(len(block) - 4):
        return out | {"problem": f"{len(block) - 4} bytes instead of {fields['content-length']}"}
    payload = block[:-4]
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(_END)
        size = len(payload)
        stated = _fields(http)[1].get("content-length", "")
        if out["record_type"] == "revisit":
            size = int(stated) if stated.isdecimal() else None
        elif stated and stated != str(size):
            return out | {"problem": f"payload of {size} bytes instead of {stated}"}
    out |= {"payload": payload, "payload_bytes": size}
    digest = fields.get("warc-payload-digest", "")
    if out["record_type"] != "revisit" and digest.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != out["payload_digest"]:
            out["problem"] = "payload differs from its digest"
    return out


def _records(path: str, content: memoryview) -> Iterator[dict]:
    at = 0
    try:
        for at, record in _frames(content):
            yield {"archive": path, "offset": at} | parse_record(record)
    except (ValueError, zstandard.ZstdError) as error:
        yield {"archive": path, "offset": at, "problem": f"unreadable after this record: {error}"}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, with the columns of ``RECORD``.

    Each record's headers, lengths and digest are checked; ``problem`` is null for
    sound ones. Where an archive can't be read on, a last row says so. A revisit
    has the digest and size of the payload it refers to, but no payload. Without
    ``payloads``, that column is null. An archive is read by one task and must be
    under 2 GB.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                held, size = [], 0
                for record in _records(path.as_py(), memoryview(content.as_buffer())):
                    payload = record.get("payload") or b""
                    if not payloads or record.get("record_type") == "revisit":
                        record["payload"], payload = None, b""
                    held.append(record)
                    size += 500 + len(payload)
                    if size > HELD_BYTES:
                        yield pa.RecordBatch.from_pylist(held, _SCHEMA)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, _SCHEMA)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, RECORD)
