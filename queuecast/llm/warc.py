"""Web archives (WARC) compressed with Zstandard: one frame per record, and a dictionary that all records share.

An archive begins with a skippable frame that holds the dictionary. Archives are written and read by Spark's own
sources, so they can lie wherever Spark can write, and a task that is run again leaves no half archive.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from string import ascii_letters, digits, punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.lookup import look_up
from queuecast.runtime import ship_package
from queuecast.storage import TableStore

DICTIONARY_BYTES = 64 << 10
SAMPLES = 500  # pages that the dictionary is trained on, about; never more than twice as many
SAMPLE_CHARS = 16 << 10  # of each of them
CHUNK = 64 << 10  # bytes given to the decoder at a time
BATCH_BYTES = 8 << 20  # bytes of records handed back to Spark at a time
_SKIPPABLE = 0x184D2A50  # first of sixteen frame types that decoders skip
_DICTIONARY = 0x184D2A5D  # the one of them that holds an archive's dictionary
#: An empty skippable frame. Its eight bytes are ASCII, so it can stand between the records as a line separator.
_EMPTY_FRAME = struct.pack("<II", _SKIPPABLE, 0).decode("ascii")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, uri: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names an equal one.

    Characters of the URI other than printable ASCII are percent-encoded; a missing URI is the record's id.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or record_id, safe=ascii_letters + digits + punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **({"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _REVISIT} if refers_to else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_record(record: bytes) -> dict:
    """A record's fields and payload; ``problem`` says what is wrong with it, if anything."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    found = {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": fields.get("warc-type"),
        "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": None, "payload": None, "problem": None,
    }
    missing = [name for name in _REQUIRED if name not in fields]
    if not blank or head.split(b"\r\n")[0] not in (b"WARC/1.0", b"WARC/1.1"):
        return found | {"problem": "not a WARC record"}
    if missing:
        return found | {"problem": f"no {missing[0]}"}
    if not fields["content-length"].isdigit() or int(fields["content-length"]) + 4 != len(rest) or rest[-4:] != b"\r\n\r\n":
        return found | {"problem": "the block's length differs from content-length"}
    block = rest[:-4]
    if not fields.get("content-type", "").startswith("application/http"):
        return found | {"payload": block, "payload_bytes": len(block)}
    head, _, payload = block.partition(b"\r\n\r\n")
    size = _fields(head).get("content-length", str(len(payload)))
    found |= {"payload_bytes": int(size) if size.isdigit() else None, "payload": payload}
    if found["record_type"] == "revisit":
        return found | {"payload": None}
    if found["payload_bytes"] != len(payload):
        return found | {"problem": "the payload's length differs from its content-length"}
    if found["payload_digest"] not in (None, payload_digest(payload)):
        return found | {"problem": "the payload differs from its digest"}
    return found


def _frame(data: memoryview, start: int, decoder: zstandard.ZstdDecompressor) -> tuple[bytes, int]:
    """The content of the frame that begins at ``start``, and where it ends."""
    frame, parts, at = decoder.decompressobj(), [], start
    while not frame.eof:
        if at >= len(data):
            raise zstandard.ZstdError("the frame is cut off")
        parts.append(frame.decompress(data[at : at + CHUNK]))
        at = min(at + CHUNK, len(data))
    return b"".join(parts), at - len(frame.unused_data)


def read_archive(content: bytes) -> Iterator[dict]:
    """The records of an archive in order. What follows a frame that cannot be decoded is one last row with a problem."""
    data, at, decoder = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        if _SKIPPABLE <= magic < _SKIPPABLE + 16:
            if at == 0 and magic == _DICTIONARY:
                words = bytes(data[8 : 8 + size])
                if words[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
                    words = _frame(memoryview(words), 0, decoder)[0]
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            at += 8 + size
            continue
        try:
            record, at = _frame(data, at, decoder)
        except zstandard.ZstdError as error:
            yield read_record(b"") | {"problem": f"byte {at}: {error}"}
            return
        yield read_record(record)


def _train(pages: DataFrame) -> bytes:
    """A dictionary from a sample of pages; a few pages serve as one themselves."""
    one_in = pages.count() // SAMPLES + 1
    sample = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(one_in)) == 0).where("html <> ''")
    texts = [r[0].encode() for r in sample.select(F.substring("html", 1, SAMPLE_CHARS)).limit(2 * SAMPLES).collect()]
    records = [format_record("urn:page:0", None, t, "2000-01-01T00:00:00Z") for t in texts or [b""]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def write_archives(pages: DataFrame, folder: str, store: TableStore) -> None:
    """Write ``pages`` (page_id, url, html) to a new ``folder``, one archive per partition.

    Of pages with equal html that with the smallest id gets the response record and the others revisit it; rows
    that share the smallest id all get a response. A null html is empty. Pages without an id revisit like others.
    """
    ship_package(pages.sparkSession)
    words = _train(pages)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    rows = pages.select("page_id", "url", "html", digest.alias("digest"))
    repeated = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = look_up(rows, store.write(repeated, "repeated"), "digest", "n")
    revisit = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words), write_checksum=True)
        packed = zstandard.compress(words)
        made, size = [struct.pack("<II", _DICTIONARY, len(packed)) + packed], 0
        for batch in batches:
            for page, url, html, first in zip(*batch.columns):
                first = first.as_py()
                record = format_record(f"urn:page:{page.as_py()}", url.as_py(), (html.as_py() or "").encode(), date,
                                       None if first is None else f"urn:page:{first}")
                made.append(encoder.compress(record))
                size += len(made[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["frame"])
                    made, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["frame"])

    archived = rows.select("page_id", "url", "html", revisit.alias("first")).mapInArrow(frames, "frame binary")
    # The text source writes the bytes of its column as they are.
    archived.select(F.col("frame").cast("string")).write.option("lineSep", _EMPTY_FRAME).option("maxRecordsPerFile", 0).text(folder)


_RECORD = pa.schema([(name, pa.string()) for name in ("record_id", "record_type", "uri", "date", "refers_to", "payload_digest")]
                    + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])


def scan_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives in ``folder``: its fields, payload and ``problem`` (null if it is sound).

    Every record's headers, lengths and payload digest are checked. Without ``payloads`` that column is null.
    """
    ship_package(spark)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found, size = [], 0
                for record in read_archive(content.as_buffer()):
                    found.append(record if payloads else record | {"payload": None})
                    size += 500 + len(found[-1]["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, _RECORD)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, _RECORD)

    schema = ("record_id string, record_type string, uri string, date string, refers_to string, payload_digest string, "
              "payload_bytes bigint, payload binary, problem string")
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` and read the archives back: page_id, payload_bytes, payload_digest, record_type, refers_to, problem."""
    store = TableStore(pages.sparkSession)
    write_archives(pages, store.path("archives"), store)
    number = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    return scan_archives(pages.sparkSession, store.path("archives"), payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "problem")
