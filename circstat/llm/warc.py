"""Web archives with Zstandard compression: one frame per record, a shared dictionary in front.

A ``.warc.zst`` file starts with a skippable frame that holds the dictionary
of all its records. Reading loads it, then decodes frame after frame as a
stream, so a task holds one record at a time, and checks each record's
headers and lengths. A damaged record comes back as a row that says what is
wrong; it never stops the job.

Writing stores pages with equal payloads once: one record is the response,
the others are revisits that refer to it. Every task writes files of its own
under new names and reports them; only reported files count, so repeated or
lost tasks leave no double records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circstat.llm.batches import text_slices
from circstat.sources.store import written

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
# Records a dictionary is trained on, its size, and the size at which a new file is begun.
TRAINED, DICTIONARY_BYTES, FILE_BYTES = 300, 32_768, 512 << 20
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id string, record_type string, page_id bigint, url string, payload binary, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, fault string"
)
FILES = "file string, records bigint"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: int | None) -> str:
    return f"<urn:page:{page}>" if page is not None else f"<{uuid.uuid4().urn}>"


def _page_of(record_id: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(number[1]) if number else None


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to``'s record with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page)}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_file(records: Iterator[bytes], folder: str) -> tuple[str, int] | None:
    """One archive file of ``records``, until they end or it is large enough; its path and number of records."""
    head = list(islice(records, TRAINED))
    if not head:
        return None
    try:
        held = zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, head)) // 8), head).as_bytes()
    except zstandard.ZstdError:  # too few or too small records to learn from
        held = b""
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(held) if held else None, write_checksum=True)
    system, path = FileSystem.from_uri(folder)
    file, count = f"{uuid.uuid4().hex}.warc.zst", 0
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{file}", compression=None) as out:
        packed = zstandard.ZstdCompressor().compress(held)
        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed if held else b"")
        while head:
            for one in head:
                out.write(packer.compress(one))
            count += len(head)
            head = list(islice(records, 50)) if out.tell() < FILE_BYTES else []
    return f"{folder}/{file}", count


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Store ``pages`` as archives under ``folder`` and return the files with their number of records.

    A null page has an empty payload. Of pages whose payloads are equal and
    have at least ``least_bytes`` bytes, the one with the largest id is the
    response and the others revisit it; all others are responses. Rows
    without an id are stored as responses and read back without one.
    ``folder`` is a path or URI that all executors reach.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html")
    given = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), html)
    keyed = given.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    same = keyed.where(F.octet_length("html") >= least_bytes).select("id", "digest").distinct()
    kept = same.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    others = same.join(kept, "digest").where(F.col("id") != F.col("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record(page, url, text.encode("utf-8", "surrogatepass"), refers_to, date)
            for batch in batches for part in text_slices(batch, 2) for page, url, text, refers_to in zip(*map(pa.Array.to_pylist, part.columns), strict=True)
        )
        while done := write_file(records, folder):
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in done], ["file", "records"])

    rows = keyed.join(others, ["id", "digest"], "left").select("id", "url", "html", "refers_to")
    return written(rows.mapInArrow(stored, FILES), "archive_files")


def frames(stream) -> Iterator[bytes]:
    """The decoded frames of a ``.warc.zst`` stream, one at a time."""
    head, held = stream.read(8), None
    if len(head) == 8 and int.from_bytes(head[:4], "little") == DICTIONARY_FRAME:
        held = stream.read(int.from_bytes(head[4:], "little"))
        if held[:4] == ZSTD_MAGIC:
            held = zstandard.ZstdDecompressor().decompress(held)
        held, head = zstandard.ZstdCompressionDict(held), b""
    opener = zstandard.ZstdDecompressor(dict_data=held)
    # Small reads: what is left over behind a frame's end is copied for each frame.
    rest = head or stream.read(1 << 14)
    while rest:
        tool, parts = opener.decompressobj(), []
        while not tool.eof:
            if not rest:
                raise ValueError("the last frame is cut off")
            parts.append(tool.decompress(rest))
            rest = tool.unused_data if tool.eof else stream.read(1 << 14)
        yield b"".join(parts)
        rest = rest or stream.read(1 << 14)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> dict:
    """A record's fields; ``fault`` says what is wrong with its headers, lengths or digest, null if nothing is."""
    head, split, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    found = dict.fromkeys(name.split()[0] for name in RECORDS.split(", "))
    found |= {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri")}
    found |= {"page_id": _page_of(found["record_id"]), "refers_to": _page_of(fields.get("warc-refers-to"))}
    if not split or not re.match(rb"WARC/1\.[01]\r\n", head):
        return found | {"fault": "no WARC header"}
    if missing := [name for name in REQUIRED if name not in fields]:
        return found | {"fault": f"missing {', '.join(missing)}"}
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return found | {"fault": f"content length {fields['content-length']} of a block of {len(rest) - 4} bytes"}
    http, split, payload = rest[:-4].partition(b"\r\n\r\n")
    if found["record_type"] not in ("response", "revisit"):
        return found
    length = _headers(http).get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    found |= {"payload_bytes": int(length) if length.isdecimal() else None, "payload_digest": digest or None}
    if found["record_type"] == "revisit":
        return found
    found |= {"payload": payload, "payload_bytes": len(payload)}
    if length.isdecimal() and int(length) != len(payload):
        return found | {"fault": f"HTTP content length {length} of a payload of {len(payload)} bytes"}
    if digest and digest != sha1_base32(payload):
        return found | {"fault": "the payload doesn't match its digest"}
    return found | {"payload_digest": digest or sha1_base32(payload)}


def read_archives(files: DataFrame, file_col: str = "file") -> DataFrame:
    """The records of all archives named in ``files``; a file is read by one task, as a stream.

    A revisit has no payload of its own, but the length and digest of the
    full one. A file that breaks off gives its whole records and a last row
    with the fault.
    """
    shape = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("fault", pa.string()),
    ])

    def records(file: str) -> Iterator[dict]:
        system, path = FileSystem.from_uri(file)
        with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
            try:
                yield from map(parse_record, frames(stream))
            except (zstandard.ZstdError, ValueError) as err:
                yield {"fault": f"{file}: {err}"}

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                found = records(file)
                while rows := list(islice(found, 200)):
                    yield pa.RecordBatch.from_pylist(rows, shape)

    named = files.select(file_col)
    return named.repartition(max(1, named.count())).mapInArrow(opened, RECORDS)
