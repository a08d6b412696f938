"""License notices in made-up documents."""

from __future__ import annotations

import os
import random
import re

import pytest

from circstat.llm import licenses

# Full license texts as Linux systems keep them.
TEXTS = "/usr/share/common-licenses"
OWN_TEXTS = {
    "Apache-2.0": {"Apache-2.0"}, "BSD": {"BSD-3-Clause"}, "GPL-1": set(), "GPL-2": {"GPL-2.0"}, "GPL-3": {"GPL-3.0"}, "LGPL-2": {"LGPL-2.0"},
    "LGPL-2.1": {"LGPL-2.1"}, "LGPL-3": {"LGPL-3.0"}, "MPL-1.1": {"MPL-1.1"}, "MPL-2.0": {"MPL-2.0"}, "Artistic": set(), "GFDL-1.3": set(),
}


@pytest.mark.skipif(not os.path.isdir(TEXTS), reason="this system keeps no license texts")
def test_full_texts_give_their_own_license_only(spark):
    rows = []
    for name in OWN_TEXTS:
        with open(os.path.join(TEXTS, name), encoding="utf-8") as file:
            text = file.read()
        rows += [(name, text), (f"{name}, inside a text", "Some words before. " * 37 + text + " and after" * 50)]
    found = {}
    for row in licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        found.setdefault(row.doc_id, set()).add(row.license)
    assert {name: found.get(name, set()) for name, _ in rows} == {name: OWN_TEXTS[name.split(",")[0]] for name, _ in rows}


def contained(text: str) -> set[str]:
    """Licenses by comparing every notice with every stretch of its length, without hashing."""

    def runs(words: list[str]) -> list[tuple]:
        return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]

    def words(text: str) -> list[str]:
        return [word for word in re.split(r"[\W_]+", text.lower()) if word]

    notices = [(name, runs(words(wording))) for name, wording in licenses.NOTICES]
    held, found = runs(words(text)), set()
    for name, notice in notices:
        wanted = set(notice)
        own = [wanted - set(other) for license, other in notices if license != name and wanted & set(other) and wanted - set(other)]
        for at in range(max(1, len(held) - len(notice) + 1)):
            here = wanted & set(held[at : at + len(notice)])
            if len(here) >= 0.8 * len(wanted) and all(2 * len(here & marks) >= len(marks) for marks in own):
                found.add(name)
    return found


def test_licenses_equal_a_search_of_all_stretches(spark):
    rng = random.Random(2)
    rows = []
    for k in range(400):
        name, wording = rng.choice(licenses.NOTICES)
        words = wording.split()
        for at in rng.sample(range(len(words)), rng.choice([0, 0, 1]) * (len(words) > 60)):
            words[at] = "changed"
        cut = rng.choice([0, 0, len(words) // 2])
        rows.append((k, " ".join([*(f"w{rng.random()}" for _ in range(rng.randrange(30))), *words[cut:], "end"] + ["more"] * rng.randrange(9))))
    found = {}
    for row in licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        found.setdefault(row.doc_id, set()).add(row.license)
    assert {k: found.get(k, set()) for k, _ in rows} == {k: contained(text) for k, text in rows}


def test_every_notice_is_found_anywhere(spark):
    filler = [f"word{k}" for k in range(60)]
    rows, want = [], set()
    for k, (name, wording) in enumerate(licenses.NOTICES):
        for shift in range(4):
            number = 10 * k + shift
            rows.append((number, " ".join([*filler[: 7 * shift + shift], wording.upper() + ".", *filler[: 9 * shift]]), "clash"))
            want.add((number, name))
    rows += [(1000, "all rights to redistribute the license of this work", ""), (1001, None, ""), (1002, "", ""), (None, "Released under the MIT License", "")]
    rows += [(1003, "filler " * 50_000 + "Licensed under CC BY-NC 4.0", ""), (1003, "filler " * 50_000 + "Licensed under CC BY-NC 4.0", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, license string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert found == want | {(None, "MIT"), (1003, "CC-BY-NC-4.0")}
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_short_notices_are_never_missed(spark):
    rows = [(k, f"{'word ' * (k % 4)}Released under the MIT License by author{k} in year{k} of our{k} time{k}") for k in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    assert licenses.find_licenses(docs).where("license = 'MIT'").count() == len(rows)


def test_lookalike_notices_count_where_they_stand(spark):
    old, new = (next(w for name, w in licenses.NOTICES if name == wanted and w.startswith("This program")) for wanted in ("GPL-2.0", "GPL-3.0"))
    apart = " other words" * 100 + " "
    edited = new.replace("This program is", "This tool is")
    texts = [old, new, old + apart + new, old + " " + new, old + apart + edited, new + apart + new]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    both = {(k, name) for k in (2, 3, 4) for name in ("GPL-2.0", "GPL-3.0")}
    assert found == {(0, "GPL-2.0"), (1, "GPL-3.0"), (5, "GPL-3.0")} | both


def test_changed_notices_count_by_their_share(spark):
    name, wording = max(licenses.NOTICES, key=lambda n: len(n[1]))
    words = wording.split()
    one, many = [*words], [*words]
    one[len(words) // 2] = "changed"
    many[::4] = ["changed"] * len(many[::4])
    docs = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(many))], "doc_id bigint, text string")
    assert {r.doc_id for r in licenses.find_licenses(docs).collect()} == {1}
