"""Duplicates, benchmark passages and licenses against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from clinicspark.llm import decontamination, exact_dedup, licenses, simhash
from clinicspark.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"
VOCABULARY = ["alpha", "Beta", "gamma", "déjà", "x1", "ЖУК", "omega", "42"]


def _texts(seed: int, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    made = [" ".join(rng.choice(VOCABULARY) for _ in range(rng.choice([1, 3, 4, 12, 40]))) for _ in range(n)]
    return [*made, None, "", " \t\n", "!!!", made[0].upper(), made[0], made[0], "word " * 20_000]


def _docs(spark, texts):
    rows = [(i, t, "en", "s", 0, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def _fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_duplicates(spark, keep):
    texts = _texts(1) + ["copy"] * 300  # one group over many ranges
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(_fold(t), []).append(i)
    found = exact_dedup.mark_exact_duplicates(_docs(spark, texts), keep=keep, partitions=7).collect()
    assert len(found) == len(texts)
    for r in found:
        own = groups[_fold(texts[r["doc_id"]])]
        assert r["keep_id"] == (max(own) if keep == "largest" else min(own))
        assert r["group_size"] == len(own) and r["kept"] == (r["doc_id"] == r["keep_id"])
        assert r["text_sha256"] == hashlib.sha256(_fold(texts[r["doc_id"]]).encode()).hexdigest()


def test_exact_duplicates_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    kept = [r["text_sha256"] for r in exact_dedup.mark_exact_duplicates(docs).collect() if r["kept"]]
    assert sorted(kept) == sorted(hashlib.sha256(t).hexdigest() for t in (b"a", b"b"))
    assert exact_dedup.mark_exact_duplicates(docs.limit(0)).count() == 0


def _simhash(text: str | None, size: int = 4) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", _fold(text)) if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: list[int], distance: int) -> list[int]:
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= distance and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


@pytest.mark.parametrize("distance", [3, 4])
def test_simhash_components(spark, distance):
    base = " ".join(f"w{i}" for i in range(300))
    texts = _texts(2) + [base.replace(f"w{i} ", "new ") for i in range(0, 200, 9)] + [base]
    prints = [_simhash(t) for t in texts]
    want = _components(prints, distance)
    found = simhash.near_duplicates(_docs(spark, texts), distance=distance).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {
        i: (p, c) for i, (p, c) in enumerate(zip(prints, want))}
    kept = {r["doc_id"] for r in simhash.drop_near_duplicates(_docs(spark, texts), distance=distance).collect()}
    assert kept == set(want)


@pytest.mark.parametrize("distance", [3, 4])
def test_long_lists_of_close_fingerprints_keep_every_connection(spark, distance, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_ENTRIES", 5_000)
    rng = random.Random(distance)
    prints = sorted({rng.getrandbits(14) << 3 for _ in range(300)})  # equal in all high bytes
    free = np.array([1 << b for b in range(32)], np.uint64)
    a, b = simhash._long_list(np.array(prints, np.uint64), free, distance)
    assert all((int(x) ^ int(y)).bit_count() <= distance for x, y in zip(a, b))
    a, b = simhash._forest(a, b)
    root = {p: p for p in prints}
    root.update((int(y), int(x)) for x, y in zip(a, b))
    want = _components(prints, distance)
    assert [root[p] for p in prints] == [prints[w] for w in want]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def _passages(text: str | None, items: list[tuple[str | None, str | None]], size: int) -> tuple[int, int, list[str]]:
    def split(t: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _fold(t))

    words, hit, ids = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i:i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    ids.update([] if item_id is None else [item_id])
    return len(words), len(hit), sorted(ids)


def test_benchmark_passages(spark):
    rng = random.Random(3)
    items = [(str(i), " ".join(rng.choice(VOCABULARY[:4]) for _ in range(n))) for i, n in enumerate([1, 2, 3, 3, 5, 8])]
    items += [("10", "!!"), ("11", None), (None, "omega, 42"), ("2", "x1-x1")]
    texts = [t for t in _texts(4) if t is None or len(t) < 5_000] + ["no-ALPHA.beta; déjà!gamma (alpha)"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_benchmark_passages(_docs(spark, texts), benchmark, window=3).collect()
    assert len(found) == len(texts)
    for r in found:
        text, hits = texts[r["doc_id"]], r["benchmark_hits"]
        assert (hits["n_words"], hits["n_hit"], hits["item_ids"]) == _passages(text, items, 3), text
        inside = [text[s["start"]:s["end"]] for s in hits["spans"]]
        assert sum(_passages(t, [], 3)[0] for t in inside) == hits["n_hit"]
    none = decontamination.find_benchmark_passages(_docs(spark, texts), benchmark.limit(0))
    assert {r["benchmark_hits"]["n_hit"] for r in none.collect()} == {0}


def test_license_notices(spark):
    notice = licenses.TEMPLATES["GPL-3.0"]
    filler = " ".join(f"word{i}" for i in range(200))
    texts = [f"{filler}\n{notice}.\n{filler}", notice.upper(), f"é {notice} {filler} {licenses.TEMPLATES['MIT']}", filler,
             None, "", "Released under the MIT", notice.replace("version 3", "edition 3"), notice.replace("GNU", "new")]
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(_docs(spark, texts)).collect()}
    assert [[f["license"] for f in found[i]] for i in range(9)] == [
        ["GPL-3.0"], ["GPL-3.0"], ["GPL-3.0", "MIT"], [], [], [], [], [], []]
    span = found[0][0]
    assert texts[0][span["start"]:span["end"]] == notice and span["containment"] == 1.0


def test_reworded_license_notices(spark):
    texts = {"Licensed under the MIT License": "MIT", "It is distributed under the GNU General Public License, version 2.": "GPL-2.0",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
             "version 3 of the License, or any later version": "LGPL-3.0", "Released under the ISC license.": "ISC",
             "available under the Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
             "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007": "AGPL-3.0",
             "published under the CC0 1.0 Universal license": "CC0-1.0"}
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(_docs(spark, list(texts))).collect()}
    assert [[f["license"] for f in found[i]] for i in range(len(texts))] == [[name] for name in texts.values()]


def test_near_copies_that_share_an_id(spark):
    long, other = " ".join(f"word{i}" for i in range(300)), " ".join(f"other{i}" for i in range(300))
    docs = spark.createDataFrame([(1, long), (1, long), (2, long), (2, other), (None, long)], "doc_id bigint, text string")
    left = simhash.drop_near_duplicates(docs).collect()
    assert sorted(map(str, left)) == sorted(map(str, [docs.collect()[i] for i in (0, 3, 4)]))
