"""Secrets in made-up texts, open and in nested encodings. All credentials here are invented for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import random
import re
import zlib
from urllib.parse import quote

import pytest

from circstat.llm import secret_scan as scan
from circstat.llm import unpacking

KEY = 'api_key = "Zq81-made.up/value"'


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


@pytest.mark.parametrize("wrap", [
    lambda s: quote(s, safe=""),
    lambda s: quote(quote(s, safe=""), safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: b64(s.encode()),
    lambda s: b64(b64(quote(s, safe="").encode()).encode()),
    lambda s: b64(gzip.compress(s.encode())),
    lambda s: b64(zlib.compress(b64(gzip.compress(f"é {s}".encode())).encode())),
])
def test_nested_encodings_are_found_where_they_stand(wrap):
    hidden = wrap(KEY)
    text = f"é before {hidden} after"
    found = [s for s in scan.find_secrets(text) if s[0] == "assign" and s[3] > 0]
    assert found
    for _, start, end, _ in found:
        assert 9 <= start < end <= 9 + len(hidden)
    assert hidden[4:-4] not in scan.masked(text, scan.find_secrets(text))


def test_places_inside_base64_are_exact():
    inner = f"some words first, {KEY}"
    start = inner.index("api_key")
    ((_, at, end, _),) = scan.find_secrets(b64(inner.encode()))
    assert (at, end) == (start * 4 // 3, -(-(len(inner) - 1) * 4 // 3))


@pytest.mark.parametrize("odd", ["\ufeff", "\u00a0", "\u3000", "\u200d", "\f", "\0", "\x1b[0m"])
def test_unprintable_characters_hide_nothing(odd):
    inner = f"{odd}first line\n{KEY}\n"
    for data in (inner.encode(), gzip.compress(inner.encode())):
        assert [s[0] for s in scan.find_secrets(b64(data))] == ["assign"]


@pytest.mark.parametrize("pack", [
    lambda s: gzip.compress(gzip.compress(s)),
    lambda s: zlib.compress(bz2.compress(gzip.compress(s))),
    lambda s: gzip.compress(b"first part") + gzip.compress(s),
    lambda s: bz2.compress(s[:9]) + bz2.compress(s[9:]),
    lambda s: gzip.compress(gzip.compress(b"") + bz2.compress(s)),
    lambda s: gzip.compress(b"first part") + s,
])
def test_every_compressed_stream_is_opened(pack):
    assert [s[0] for s in scan.find_secrets(b64(pack(KEY.encode())))] == ["assign"]


@pytest.fixture
def large() -> bytes:
    """Text of more than a layer may hold, easy to compress."""
    return b"nothing to see here, just words.\n" * (scan.LARGEST_LAYER // 33 + 99)


@pytest.mark.parametrize("hide", [
    lambda large: large + KEY.encode(),
    lambda large: large[:1_048_576 - 12] + KEY.encode() + large,
    lambda large: large + b"see " + base64.b64encode(KEY.encode()) + b" there " + large[:2_000_000],
    lambda large: gzip.compress(large) + zlib.compress(KEY.encode()),
    lambda large: gzip.compress(large + KEY.encode()),
    lambda large: b"as follows\n" + base64.encodebytes(gzip.compress(large + KEY.encode(), 0)),
    lambda large: base64.b64encode(large + KEY.encode() + large),
    lambda large: quote(KEY * 3, safe="").encode() + large,
])
def test_secrets_behind_any_amount_of_unpacked_text(large, hide):
    hidden = b64(gzip.compress(hide(large), 1))
    found = scan.find_secrets(f"see {hidden} there")
    assert found == [("assign", 4, 4 + len(hidden), found[0][3])]


def test_windows_miss_nothing_at_their_borders(monkeypatch):
    monkeypatch.setattr(unpacking, "WINDOW", 400)
    rng = random.Random(8)
    for k in range(600):
        hidden = rng.choice([KEY, "token = " + " " * 30 + "abcdef12", b64(KEY.encode()), b64(gzip.compress(KEY.encode())), quote(KEY, safe="")])
        text = "some words " * 30 + "x" * (k % 97) + " " + hidden + " more words" * rng.choice([1, 60])
        cuts = sorted(rng.sample(range(len(text)), 6))
        pieces = (text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True))
        assert "assign" in unpacking.search_text(pieces, scan._kinds), (k, hidden)
        assert unpacking.search_text(iter(["some words " * 200] * 3), scan._kinds) == set()


@pytest.mark.parametrize("bad", ["%E9", "%FF%FE", "%C3"])
def test_bytes_that_are_no_text_hide_nothing(bad):
    hidden = "".join(f"%{b:02X}" for b in b"token=abcdef12")
    assert scan.find_secrets(f"a {bad}{hidden}{bad} b") == [("assign", 2 + len(bad), 2 + len(bad) + len(hidden), 1)]


def test_half_characters_hide_nothing():
    hidden = "".join(f"\\u{ord(c):04x}" for c in "token=abcdef12")
    assert scan.find_secrets(f"\\ud83d{hidden}\\ude00\\ud83d\\ude00") == [("assign", 6, 6 + len(hidden), 1)]


def test_the_shortest_secret_is_decoded():
    assert scan.find_secrets(f"see {b64(b'token=abcdef')} there") == [("assign", 4, 20, 1)]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\n    "])
@pytest.mark.parametrize("width", [20, 64, 76])
@pytest.mark.parametrize("around", [("", ""), ("-----BEGIN DATA-----\n", "\n-----END DATA-----"), ("as follows\n", "\nRegards"), ("data: ", "\n\nword")])
def test_wrapped_base64_is_joined(width, end, around):
    rng = random.Random(width)
    for pad in range(120):
        lead = "".join(rng.choice("abc xyz.") for _ in range(pad)) + " "
        for data in (f"{lead}{KEY} and more".encode(), gzip.compress(f"{rng.random()} {lead}{KEY}".encode())):
            coded = b64(data)
            text = around[0] + end.join(coded[k : k + width] for k in range(0, len(coded), width)) + around[1]
            ((kind, start, stop, layer),) = scan.find_secrets(text)
            assert (kind, layer) == ("assign", 1)
            assert len(around[0]) <= start < stop <= len(text) - len(around[1])
            if data[:2] != b"\x1f\x8b":
                held = "".join(text[start:stop].split())
                assert held == coded[len(lead) * 4 // 3 : -(-(len(lead) + len(KEY) - 1) * 4 // 3)]


def test_encoded_secrets_on_lines_of_their_own_stay_apart():
    lines = [b64(s) for s in (b"password=hunter2xy", b"token=abcdefgh1234", b"secret=abcdef12", b"token=abcdef")]
    assert {s[1] for s in scan.find_secrets("\n".join(lines))} == {0, 25, 50, 71}


def test_open_secrets_match_the_plain_patterns():
    rng = random.Random(4)
    bits = ["token", "Secret", "PASSWD", "ſecret", "=", ": ", '"', "abc", "AKIA", "ABCDEFGH12345678", "0f" * 12, "0f" * 11, " ", "\n", "ß", "api-key", "apikey"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(12)))
        slow = [("assign", *m.span()) for m in re.finditer(
            r"((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))"
            r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 6]
        slow += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        slow += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(slow) == sorted(s[:3] for s in scan.find_secrets(text) if s[3] == 0)


def test_scan_of_odd_rows(spark):
    # "%2525..." resolves step by step; the large one unpacks to more than a task may hold.
    bomb = b64(zlib.compress(b"a" * (scan.LARGEST_LAYER + 9), 9))
    texts = [None, "", "%25" * 40, "x" * 300_000 + " token=abcdef1", bomb, "token = abc", KEY]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id bigint, text string, secrets string")
    got = {r.doc_id: [(s.kind, s.start_at, s.end_at) for s in r.secrets] for r in scan.scan_secrets(docs).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [("assign", 300_001, 300_014)], 4: [("hex", 0, len(bomb))], 5: [], 6: [("assign", 0, 29)]}
    kept = scan.scan_secrets(docs, mask=True)
    assert {r.doc_id: r.text for r in kept.collect()}[6] == scan.MASK + '"'
    assert scan.scan_secrets(docs.limit(0)).count() == 0


def test_digest_query(spark, tmp_path):
    text = f"{KEY} {'ab' * 12}"
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in scan.document_secrets_from_tables(spark, str(tmp_path)).collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex, rows[1].spans) == (1, 0, 1, "assign:0:29,hex:31:55")
    assert rows[1].base_sha256 == hashlib.sha256(b"assign:0:29,hex:31:55").hexdigest()
    assert (rows[2].n_hex, rows[2].spans, rows[2].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
