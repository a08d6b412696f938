"""Unpacking compressed data and searching it piece by piece, so that its size never decides what is found.

Contents too large to hold are read as a stream of windows. What may be
unfinished at the end of a window, a match or an encoding, is carried over
to the next one. Base64 data longer than a window is decoded as a stream of
its own, which may be compressed again, and so on.
"""

from __future__ import annotations

import binascii
import bz2
import codecs
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

# Bytes unpacked at a time, and the characters searched at a time.
PIECE = 1 << 18
WINDOW = 1 << 20
# Characters repeated in front of what is carried over: room for a name and its quotes.
BEFORE = 16
# Base64 data with its line breaks; a line with blanks inside ends it.
CODED = re.compile(r"(?:[A-Za-z0-9+/_-]++|[ \t]*+\r?\n[ \t]*+)*+")
BREAKS = str.maketrans("-_", "+/", " \t\r\n")

Search = Callable[[str, bool], set[str]]
"""Gives what is found in a text; the second argument says whether to open its encodings."""


def _tool(data: bytes):
    """What unpacks ``data``, or None if it doesn't look compressed."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2], "big") % 31 == 0:
        return zlib.decompressobj(wbits=47)
    return bz2.BZ2Decompressor() if data[:3] == b"BZh" else None


def contents(source: Iterator[bytes], rest: list[bytes]) -> Iterator[bytes]:
    """What the compressed streams at the start of ``source`` hold, in pieces.

    What was read of ``source`` behind them goes to ``rest``. A damaged
    stream gives what can be read of it; if that is nothing, it stays in
    ``rest``.
    """
    data = b""
    while True:
        while len(data) < 3 and (more := next(source, None)) is not None:
            data += more
        if (tool := _tool(data)) is None:
            break
        start, some = data, False
        try:
            while not tool.eof:
                piece = tool.decompress(data, PIECE)
                data = getattr(tool, "unconsumed_tail", b"")
                if piece:
                    some = True
                    yield piece
                elif not data and not tool.eof:
                    if (data := next(source, None)) is None:
                        break
        except (zlib.error, OSError):
            pass
        if not tool.eof:
            data = b"" if some else start
            break
        data = tool.unused_data
    rest.append(data)


def search_bytes(source: Iterator[bytes], search: Search) -> set[str]:
    """What ``search`` finds in the texts that ``source`` holds, compressed any number of times; other data holds nothing."""
    rest: list[bytes] = []
    inner = contents(source, rest)
    if (first := next(inner, None)) is not None:
        found = search_bytes(chain([first], inner), search)
        for _ in inner:
            pass
        return found | search_bytes(chain(rest, source), search)
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        return search_text((decoder.decode(piece) for piece in chain(rest, source)), search)
    except UnicodeDecodeError:
        return set()


def _unfinished(text: str) -> int:
    """Where the last lines of ``text`` begin that are a word each, as wrapped data are; of the line before, its last word counts."""
    end = len(text)
    while True:
        start = text.rfind("\n", 0, end) + 1
        line = text[start:end].rstrip()
        word = max(line.rfind(" "), line.rfind("\t")) + 1
        if line[:word].strip():
            return start + word
        if not start:
            return 0
        end = start - 1


def _first_line(text: str) -> int:
    """Where encoded data begins among the first lines of ``text``, which may be words before it."""
    lines = text[:4096].split("\n")[:4]
    starts = [sum(len(line) + 1 for line in lines[:k]) for k in range(len(lines))]
    for start, line in zip(starts, lines, strict=True):
        head = CODED.match(line.strip())[0][:8].translate(BREAKS)
        if len(head) == 8 and _tool(binascii.a2b_base64(head)):
            return start
    return next((start for start, line, after in zip(starts, lines, lines[1:], strict=False) if len(line) == len(after)), 0)


def _decoded(text: Iterator[str], rest: list[str]) -> Iterator[bytes]:
    """The bytes of the base64 data at the start of ``text``; what follows it goes to ``rest``."""
    held = ""
    for piece in text:
        end = CODED.match(piece).end()
        held += piece[:end].translate(BREAKS)
        whole = len(held) // 4 * 4
        yield binascii.a2b_base64(held[:whole])
        held = held[whole:]
        if end < len(piece):
            rest.append(piece[end:])
            break
    if len(held) > 1:
        yield binascii.a2b_base64(held + "=" * (-len(held) % 4))


def search_text(pieces: Iterator[str], search: Search) -> set[str]:
    """What ``search`` finds in the text that ``pieces`` make up."""
    found, held = set(), ""
    for piece in pieces:
        held += piece
        if len(held) < WINDOW:
            continue
        start = _unfinished(held)
        if len(held) - start < WINDOW // 2:
            found |= search(held, True)
            held = held[max(0, len(held[:start].rstrip(" \"':=")) - BEFORE) :]
        else:
            # One encoding fills half the window: it is decoded on its own. The text goes on behind it.
            rest: list[str] = []
            start += _first_line(held[start:])
            found |= search(held[:start], True) | search(held[max(0, start - 256) : start + 256], False)
            coded = _decoded(_seen(chain([held[start:]], pieces), search, found), rest)
            found |= search_bytes(coded, search)
            for _ in coded:
                pass
            held = "".join(rest)
    return found | search(held, True)


def _seen(pieces: Iterator[str], search: Search, found: set[str]) -> Iterator[str]:
    """``pieces``, searched as they stand while they pass, each with the end of the one before."""
    before = ""
    for piece in pieces:
        found |= search(before + piece, False)
        before = piece[-256:]
        yield piece
