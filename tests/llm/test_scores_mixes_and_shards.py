"""Personal data, toxicity, language model, mixing, sharding and transcripts on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicspark.llm import language_model, mixing, pii, sharding, toxicity, transcripts
from clinicspark.session import ensure_checkpoint_dir

# made-up addresses and numbers; the card numbers are published test numbers
PRIVATE = ["a.b+c@mail-1.example.org, x@y@z.example.com; @no.example", "éé 10.0.0.255 256.1.1.1 1.2.3.4.5.6.7.8 01.002.3.4",
           "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 5500005555555559x", "call +49 (30) 1234-567 or +1 2, +123456789012345678",
           "user@a.b_c@d.example.co", "1 2 3", None, "", "🙂 q@r.example 🙂 +44 20 7946 0958.", "9" * 3000, "a" * 3000 + "@b"]
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _private(text: str | None) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and _luhn(digits)):
                continue
            out.append((kind, *m.span()))
    return out


def test_personal_data(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in pii.find_private_data(docs).collect()}
    assert {i: [tuple(s)[:3] for s in r["found"]] for i, r in found.items()} == {i: _private(t) for i, t in enumerate(PRIVATE)}
    clean = docs.select("doc_id", pii.redact(F.col("text"), pii.personal_data(F.col("text"))).alias("t")).collect()
    assert {r["doc_id"]: r["t"] for r in clean}[8] == "🙂 [EMAIL] 🙂 [PHONE]."


def test_words_that_reveal_an_entity(spark):
    told = [f"the Falcon project wrote to chief@falcon.example about item {chr(97 + i) * 4}" for i in range(12)]
    other = [f"the project wrote about item {chr(97 + i % 26) * 5} again" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(told + other)), "doc_id bigint, text string")
    found = {r["doc_id"]: [s["value"] for s in r["revealing"]] for r in pii.find_private_data(docs).collect()}
    assert all(found[i] == (["Falcon"] if i < 12 else []) for i in found)
    copies = docs.where("doc_id = 0").crossJoin(spark.range(50)).drop("id").unionByName(docs.where("doc_id > 11"))
    assert not any(r["revealing"] for r in pii.find_private_data(copies).collect())  # copies prove nothing


def test_revealing_words_are_found_where_the_entity_is_not_named(spark, monkeypatch):
    # made-up address
    texts = [f"the Falcon project wrote to chief@falcon.example about item {chr(97 + i) * 4}" for i in range(12)]
    texts += [f"the project wrote about item {chr(97 + i % 26) * 5}{chr(97 + i // 26) * 3} again" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, "ask falcon, then leave", None])), "doc_id bigint, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["revealing"]] for r in pii.find_private_data(docs).collect()}
    assert found[312] == [("term", 4, 10, "falcon")] and found[313] == [] and found[100] == []
    monkeypatch.setattr(pii, "MAX_LISTED_TERMS", 0)  # many revealing words are joined instead
    assert found == {r["doc_id"]: [tuple(s) for s in r["revealing"]] for r in pii.find_private_data(docs).collect()}


def test_parts_of_rare_values_are_protected(spark):
    # made-up addresses, each in one text only; they share a domain that one word goes with
    told = [f"we met Osprey staff, write to {chr(97 + i) * 5}@birds.example today" for i in range(4)]
    other = [f"we met {chr(97 + i % 26) * 4}{chr(97 + i // 26) * 4} staff and left today" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(told + other)), "doc_id bigint, text string")
    found = {r["doc_id"]: [s["value"] for s in r["revealing"]] for r in pii.find_private_data(docs).collect()}
    assert all(found[i] == (["Osprey", "write"] if i < 4 else []) for i in found)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    plain, insults = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)], ["vilething", "grimson", "zorkness"]

    def text(toxic: bool) -> str:
        words = [rng.choice(plain) for _ in range(60)]
        return " ".join(words[:30] + [rng.choice(insults) + rng.choice(["", "es"])] * toxic + words[30:])

    toxic = [int(i % 5 == 0) for i in range(500)]
    docs = spark.createDataFrame([(i, text(bool(t))) for i, t in enumerate(toxic)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 300], "doc_id bigint, toxic int")
    tagger = toxicity.train_tagger(docs, labels)
    found = {r["doc_id"]: r for r in toxicity.tag_toxicity(docs, tagger).where("doc_id >= 300").collect()}
    assert {i: int(r["toxicity"]["score"] >= 0.7) for i, r in found.items()} == {i: toxic[i] for i in found}
    spans = found[300]["toxicity"]["spans"]
    assert len(spans) == 1 and found[300]["text"][spans[0]["start"]:spans[0]["end"]].startswith(tuple(insults))
    odd = spark.createDataFrame([(None,), ("",), ("wa " * 20_000,)], "text string")
    assert all(0 <= r["toxicity"]["score"] < 0.7 for r in toxicity.tag_toxicity(odd, tagger).collect())
    nothing = toxicity.train_tagger(docs, labels.limit(0))
    assert toxicity.tag_toxicity(docs, nothing).where("toxicity.score >= 0.7").count() == 0


def test_toxicity_learns_from_short_texts(spark):
    # insults made up for the test
    rows = [(i, f"you are {'such a zorkness' if i % 4 == 0 else 'my good friend'} {chr(97 + i % 26) * 3}", int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    tagger = toxicity.train_tagger(docs, docs.where("doc_id < 120"))
    found = toxicity.tag_toxicity(docs, tagger).where("doc_id >= 120").collect()
    assert all((r["toxicity"]["score"] >= 0.7) == bool(r["toxic"]) and r["toxicity"]["score"] <= 1 for r in found)


def test_marginals_equal_sums_over_all_taggings():
    tagger = toxicity.Tagger({}, -1.0, np.array([[0.2, -0.5], [0.1, 0.7]]))
    scores, total, toxic = [0.3, -2.0, 1.5, 0.1], 0.0, [0.0] * 4
    for states in np.ndindex(2, 2, 2, 2):
        weight = math.exp(sum(s * y for s, y in zip(scores, states)) + sum(tagger.transitions[a, b] for a, b in zip(states, states[1:])))
        total += weight
        toxic = [t + weight * y for t, y in zip(toxic, states)]
    assert tagger.marginals(scores) == pytest.approx([t / total for t in toxic])


def test_language_model(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["The", "the", "cat", "sat", "é", "on"], k=rng.randrange(30))) for _ in range(40)]
    texts += [None, "", "cat", "hapax legomenon", "rare bird", "a rare bird", "a rare cat"]
    words = [re.findall(r"\w+", (t or "").lower()) for t in texts]
    one, two = Counter(w for t in words for w in t), Counter(p for t in words for p in zip(t, t[1:]))
    total = sum(one.values())

    def score(a: str, b: str) -> float:  # a rare word has its own count, like any other
        n = two[a, b]
        return math.log(n / one[a]) if n > 1 else math.log(0.4 * one[b] / total)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    for common in (1e-6, 0.02, 0.2):  # no choice of it changes a score
        found = {r["doc_id"]: r for r in language_model.score_documents(docs, common=common).collect()}
        assert len(found) == len(texts)
        for i, t in enumerate(words):
            assert found[i]["n_words"] == len(t) and found[i]["n_pairs"] == max(0, len(t) - 1)
            assert found[i]["log_score"] == pytest.approx(sum(score(a, b) for a, b in zip(t, t[1:])))
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_language_model_stores_no_table_of_pairs(spark, monkeypatch):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcdefgh", k=9))) for i in range(60)], "doc_id bigint, text string")
    whole = {r["doc_id"]: r["log_score"] for r in language_model.score_documents(docs).collect()}
    monkeypatch.setattr(language_model, "GROUP_BYTES", 700)  # many groups, which must count as one
    stored = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    before = set(stored.iterdir())
    found = {r["doc_id"]: r["log_score"] for r in language_model.score_documents(docs).collect()}
    assert found == pytest.approx(whole) and len(found) == 60
    assert set(stored.iterdir()) == before


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    rng = random.Random(7)
    for _ in range(50):
        claims, seats = [rng.randrange(0, 1000) + 0.5 for _ in range(rng.randrange(1, 12))], rng.randrange(0, 60)
        held = [0] * len(claims)
        for _ in range(seats):
            i = max(range(len(claims)), key=lambda k: (claims[k] / (2 * held[k] + 1), -k))
            held[i] += 1
        assert mixing.apportion(claims, seats) == held


def test_mix(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), "big" if i % 3 else rng.choice(["a", "b", None])) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "a"), (902, "w " * 5_000, "b"), (902, "w " * 5_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    planned = mixing.plan_mix(docs).cache()
    assert sorted(map(str, planned.collect())) == sorted(map(str, mixing.plan_mix(docs.repartition(3)).collect()))
    assert planned.where("taken > 2 * size or taken < 0").count() == 0
    for r in planned.groupBy("source").agg(F.max("target").alias("t"), F.sum("taken").alias("n"), F.sum("size").alias("s")).collect():
        assert r["t"] <= 2 * r["s"] and abs(r["n"] - r["t"]) <= 0.02 * r["t"] + 64
    mixed = mixing.take_mix(planned).select(F.regexp_count("text", F.lit(r"\S+")).alias("n")).agg(F.sum("n")).first()[0]
    assert mixed == planned.agg(F.sum("taken")).first()[0]
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_small_sources_of_a_large_mix_reach_their_targets(spark):
    rows = [(i, 300, "big" if i < 4_000 else f"s{i % 40}") for i in range(4_400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, n int, source string").selectExpr("doc_id", "repeat('w ', n) text", "source")
    planned = mixing.plan_mix(docs, weights=(1,)).groupBy("source").agg(F.max("target").alias("t"), F.sum("taken").alias("n")).collect()
    assert len(planned) == 41 and all(abs(r["n"] - r["t"]) <= 1 for r in planned)


def test_hilbert_neighbours_differ_by_one_step():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.indices((1 << bits,) * dims).reshape(dims, -1)
        index = sharding.hilbert_index(list(cells), bits)
        assert sorted(index) == list(range(cells.shape[1]))
        assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_shards(spark):
    rows = [(i, "src" if i % 3 else f"s{i % 7}", None if i % 11 == 0 else i % 40, "clash") for i in range(997)] + [(5, None, None, "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size int, shard string")
    found = sharding.shard_by_hilbert(docs, ["source", "size"], ["doc_id"], 40, partitions=6).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == len(rows) and len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    spread = [len({r["source"] for r in found if r["shard"] == s}) for s in sizes]
    assert sum(spread) / len(spread) < 4  # a shard holds few of the eight sources
    assert sharding.shard_by_hilbert(docs.limit(0), ["source"], ["doc_id"]).count() == 0


def test_transcripts(spark):
    # chat turns made up for the test
    turns = [(c, t, r, x) for c in range(30) for t, (r, x) in enumerate(
        [("system", "Answer briefly and kindly in one sentence."), ("user", f"What is {c} plus one?"),
         ("assistant", f"It is {c + 1}.\nThat is all there is to it."), ("user", "Thanks, and two more?"), ("assistant", "Sure.")])]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    model = transcripts.train_line_model(table)
    texts = ["User: What is 3 plus one?\nAssistant: It is 4.\nThat is all there is to it.\nUser: Thanks, and two more?",
             "### Human: What is 3 plus one?\n### AI: It is 4.", None, "", " \n "]
    found = {r["id"]: r for r in transcripts.parse_transcripts(
        spark.createDataFrame(list(enumerate(texts)), "id int, transcript string"), model).withColumn(
        "chat", transcripts.render_turns(F.col("turns"))).collect()}
    assert [tuple(t) for t in found[0]["turns"]] == [
        ("user", "What is 3 plus one?"), ("assistant", "It is 4.\nThat is all there is to it."), ("user", "Thanks, and two more?")]
    assert found[1]["chat"] == "<|user|>\nWhat is 3 plus one?<|end|>\n<|assistant|>\nIt is 4.<|end|>"
    assert [found[i]["turns"] for i in (2, 3, 4)] == [[], [], []]
