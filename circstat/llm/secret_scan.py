"""Finding credentials in texts, also inside nested encodings.

A text is scanned as it stands, and then every layer hidden in it: escaped
URL and Unicode sequences are resolved, base64 runs decoded and compressed
data unpacked. Each new layer joins a worklist and is treated the same way,
until nothing new comes up; a layer seen before is not opened again, so
encodings that lead back to themselves end too. What is found in a layer is
reported at the stretch of the original text that encodes it.
"""

from __future__ import annotations

import base64
import binascii
import re
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat.llm.batches import spare_name, text_slices
from circstat.llm.unpacking import contents, search_bytes

KINDS = ("assign", "access", "hex")
MASK = "[removed]"
# Unpacked data beyond this size is scanned as a stream, never held as a whole.
LARGEST_LAYER = 32 << 20

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Long runs without a blank; access keys and hex strings are of this kind.
RUN = re.compile(r"[A-Za-z0-9]{20,}")
# The shortest secret, such as token=abcdef, has this many characters in base64.
SHORTEST = 16
# Base64 data: runs on lines that follow one another, or one long run.
BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]++(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++|[A-Za-z0-9+/_-]{16,}+)={0,2}"
)
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
# Half a character, as left behind by a byte or escape that stands for none, and what is put there.
LONE, UNREADABLE = re.compile("[\ud800-\udfff]"), "\ufffd"

FOUND = "array<struct<kind: string, start_at: int, end_at: int, layer: int>>"

Layer = tuple[str | frozenset[str], np.ndarray, np.ndarray]
"""A text (or the kinds of secrets in a very large one) with the start and end in the original text of each of its characters."""


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret that stands openly in ``text``."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if RUN.search(text):
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def _url_piece(run: str) -> tuple[str, list[int]]:
    """What ``run`` stands for and the width of each character in it; a byte that is no text becomes a mark of its own."""
    out = bytes.fromhex(run.replace("%", "")).decode("utf-8", "surrogateescape")
    return LONE.sub(UNREADABLE, out), [3 if LONE.match(c) else 3 * len(c.encode("utf-8")) for c in out]


def _unicode_piece(run: str) -> tuple[str, list[int]]:
    out = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "surrogatepass")
    return LONE.sub(UNREADABLE, out), [12 if ord(c) > 0xFFFF else 6 for c in out]


def _unescaped(layer: Layer, pattern: re.Pattern, piece: Callable) -> Iterator[Layer]:
    """The layer with the escapes of one kind resolved, if it has any."""
    text, starts, ends = layer
    parts, firsts, lasts, done = [], [], [], 0
    for m in pattern.finditer(text):
        solved = piece(m[0])
        stops = m.start() + np.cumsum(solved[1])
        parts += [text[done : m.start()], solved[0]]
        firsts += [np.arange(done, m.start()), stops - solved[1]]
        lasts += [np.arange(done, m.start()), stops - 1]
        done = m.end()
    if done:
        rest = np.arange(done, len(text))
        yield "".join([*parts, text[done:]]), starts[np.concatenate([*firsts, rest])], ends[np.concatenate([*lasts, rest])]


def _kinds(text: str, opened: bool) -> set[str]:
    """The kinds of secrets in ``text``, those in its encodings included if it is ``opened``."""
    return {kind for kind, *_ in (find_secrets(text) if opened else plain_spans(text))}


def _streams(data: bytes) -> tuple[bytes | frozenset[str], bytes]:
    """The joined contents of the compressed streams that ``data`` begins with (empty: none), and what follows them.

    Of contents larger than a layer may be, only the kinds of secrets in them are returned.
    """
    rest: list[bytes] = []
    pieces, held, size = contents(iter([data]), rest), [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        if size > LARGEST_LAYER:
            found = search_bytes(chain(held, pieces), _kinds)
            for _ in pieces:
                pass
            return frozenset(found), rest[0]
    return b"".join(held), rest[0]


def _unpacked(data: bytes) -> Iterator[tuple[bytes | frozenset[str], int, int]]:
    """What is left of ``data`` when nothing in it is compressed any more, each part with the bytes of ``data`` that hold it.

    A part that is larger than a layer may be comes as the kinds of secrets in it.
    """
    work, seen = [(data, 0, len(data))], {data}
    while work:
        part, begin, end = work.pop()
        inner, rest = _streams(part)
        if len(rest) == len(part):
            yield part, begin, end
        else:
            # Only what follows the streams of ``data`` itself has a place of its own in it.
            border = end - len(rest) if part is data else end
            if isinstance(inner, frozenset):
                yield inner, begin, border
                inner = b""
            for new in ((inner, begin, border), (rest, border if part is data else begin, end)):
                if new[0] and new[0] not in seen:
                    seen.add(new[0])
                    work.append(new)


def _wraps(lengths: list[int]) -> list[tuple[int, int]]:
    """Which lines (from, to) may hold one encoding together, the most lines first; each line alone is among them.

    Wrapped data has lines of one length; the first may begin further right
    and the last may be shorter. A word on the line before or after it looks
    just like that, so the lines count with and without these two.
    """
    found = {(k, k + 1) for k in range(len(lengths))}
    for _, group in groupby(range(len(lengths)), lengths.__getitem__):
        begin, *others = group
        last = begin + len(others)
        begins = {begin, max(0, begin - 1)}
        ends = {last + 1} | ({last + 2} if last + 1 < len(lengths) and lengths[last + 1] < lengths[last] else set())
        found |= set(product(begins, ends))
    return sorted(found, key=lambda lines: (lines[0] - lines[1], lines))


def _decoded(layer: Layer) -> Iterator[Layer]:
    """Texts encoded in the layer's base64 data, wrapped or not, compressed or not; of very large ones the kinds of secrets in them."""
    text, starts, ends = layer
    for m in BASE64.finditer(text):
        if m.end() - m.start() < SHORTEST:
            continue
        lines = [line.span() for line in LINE.finditer(text, *m.span())]
        lengths = [end - start for start, end in lines]
        borders = [0, *accumulate(lengths)]
        if borders[-1] < SHORTEST:
            continue
        # Per line, the decoded stretches it is in: their last line, first character and the places where secrets begin.
        inside: list[list[tuple[int, int, set[int]]]] = [[] for _ in lines]
        for begin, end in _wraps(lengths):
            if borders[end] - borders[begin] < SHORTEST:
                continue
            wider = [known for to, at, known in inside[begin] if to >= end and (borders[begin] - at) % 4 == 0]
            if wider and end - begin > 1:
                continue
            places = np.concatenate([np.arange(*line) for line in lines[begin:end]])
            for inner, first, last in _opened("".join(text[slice(*line)] for line in lines[begin:end])):
                first, last = places[first], places[last]
                known = {int(first[s[1]]) for s in plain_spans(inner) if s[0] != "hex"} if isinstance(inner, str) else set()
                # A line that was decoded with its neighbours only counts alone if a secret of its own begins there.
                if wider and known <= set().union(*wider):
                    continue
                for k in range(begin, end):
                    inside[k].append((end, borders[begin], known))
                yield inner, starts[first], ends[last]


def _opened(run: str) -> Iterator[Layer]:
    """The texts that a base64 run encodes, with the first and last character of the run that hold each of theirs."""
    bare = run.rstrip("=").translate({45: 43, 95: 47})
    if len(bare) % 4 == 1:
        return
    try:
        data = base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except binascii.Error:
        return
    for part, begin, end in _unpacked(data):
        first, last = begin * 4 // 3, (len(run) if end == len(data) else (end * 4 + 2) // 3) - 1
        if isinstance(part, frozenset):
            yield part, np.array([first]), np.array([last])
            continue
        try:
            inner = part.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if part is data:
            widths = np.array([len(c.encode("utf-8")) for c in inner])
            stops = np.cumsum(widths)
            yield inner, (stops - widths) * 4 // 3, np.minimum((stops * 4 + 2) // 3, len(run)) - 1
        elif inner:
            yield inner, np.full(len(inner), first), np.full(len(inner), last)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """Kind, start, end (code points, end exclusive) and layer of every secret, ordered by start, then kind.

    Layer 0 is the text itself; a secret also found in a deeper layer at the
    same place is listed once. A null text holds none.
    """
    text = text or ""
    found = {span: 0 for span in plain_spans(text)}
    if "%" in text or "\\u" in text or BASE64.search(text):
        whole = np.arange(len(text))
        work, seen = [((text, whole, whole + 1), 0)], {text}
        while work:
            layer, depth = work.pop()
            inner = [*_unescaped(layer, URL, _url_piece), *_unescaped(layer, UNICODE, _unicode_piece), *_decoded(layer)]
            for new, starts, ends in inner:
                if isinstance(new, frozenset):
                    for kind in new:
                        found.setdefault((kind, int(starts[0]), int(ends[0])), depth + 1)
                    continue
                for kind, start, end in plain_spans(new):
                    found.setdefault((kind, int(starts[start]), int(ends[end - 1])), depth + 1)
                # The same text at another place is opened again there: its secrets lie elsewhere.
                if (key := (new, int(starts[0]), int(ends[-1])) if new else "") not in seen:
                    seen.add(key)
                    work.append(((new, starts, ends), depth + 1))
    return sorted(((*span, layer) for span, layer in found.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str | None, spans: list[tuple[str, int, int, int]]) -> str | None:
    """``text`` with every stretch that holds a secret replaced by a fixed mark."""
    parts, done = [], 0
    for _, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def scan_secrets(docs: DataFrame, text_col: str = "text", mask: bool = False, found_col: str = "secrets") -> DataFrame:
    """``docs`` with ``found_col``: every secret's kind, stretch of the text and layer; none gives an empty list.

    With ``mask``, the texts come back with those stretches replaced. A
    column already named ``found_col`` is replaced.
    """
    given = docs.drop(found_col)
    names = [*given.columns, found_col]
    at = given.columns.index(text_col)
    shape = given.withColumn(found_col, F.array().cast(FOUND)).schema

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start_at", pa.int32()), ("end_at", pa.int32()), ("layer", pa.int32())]))
        fields = ("kind", "start_at", "end_at", "layer")
        for batch in batches:
            for part in text_slices(batch, at):
                texts = part.column(at).to_pylist()
                found = [find_secrets(text) for text in texts]
                columns = list(part.columns)
                if mask:
                    columns[at] = pa.array(list(map(masked, texts, found)), part.column(at).type)
                listed = pa.array([[dict(zip(fields, s, strict=True)) for s in spans] for spans in found], kind)
                yield pa.RecordBatch.from_arrays([*columns, listed], names)

    return given.mapInArrow(scanned, shape)


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a mark in place of every secret; all other columns stay as they are."""
    return scan_secrets(docs, text_col, mask=True, found_col=spare_name(docs, "secrets")).select(docs.columns)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start_at"], s["end_at"])))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_secrets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of each kind stand openly in it, a digest of their places, and all places found."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan_secrets(docs).select("doc_id", "secrets")
    plain = F.filter("secrets", lambda s: s["layer"] == 0)
    counts = [_count(plain, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
