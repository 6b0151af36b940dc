"""Held-out accuracy of the secret scan on made-up findings, and odd inputs."""

from __future__ import annotations

import hashlib
import time

from liftlens.llm.secrets import candidates, corpus_words, scan_secrets


def hexes(k):
    return hashlib.sha1(f"made up {k}".encode()).hexdigest()


def findings(spark):
    # Invented values: tokens assigned to a name are real, digests and placeholders are not.
    rows = [(hexes(k), 'token = "', "src/app.py", 1) for k in range(80)] + [(hexes(k), "password=", "", 1) for k in range(80, 160)]
    rows += [(hexes(k), "commit ", "src/app.py", 0) for k in range(160, 240)] + [(f"plain-words-here-{k}", "token = ", "", 0) for k in range(80)]
    return spark.createDataFrame(rows + [(None, None, None, None)], "secret string, before string, path string, label int")


def test_false_positives_are_removed(spark):
    texts = [f'set token = "{hexes(1000 + k)}" then' for k in range(40)] + [f"see commit {hexes(2000 + k)} for" for k in range(40)] + ["plain words here and more"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = scan_secrets(docs, findings(spark)).collect()
    assert len(found) == 80
    assert sum(r.is_secret == (r.doc_id < 40) for r in found) >= 78
    assert all(texts[r.doc_id][r.start:].startswith(r.secret) for r in found)


def test_every_place_is_judged(spark):
    # Made-up values: each stands first in a harmless place, then in a telling one.
    gap = " and then é some more plain words follow until the next place comes "
    texts = [f'see commit {hexes(3000 + k)}{gap}token = "{hexes(3000 + k)}" then' for k in range(20)]
    texts += [f"see commit {hexes(4000 + k)}{gap}commit {hexes(4000 + k)}" for k in range(20)] + [f"inabc123in{gap}password=abc123"]
    found = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), findings(spark)).collect()
    places = {(r.doc_id, r.start) for r in found}
    assert len(found) == 81 and places == {(d, i) for d, t in enumerate(texts[:40]) for i in (11, t.rindex(hexes(3000 + d if d < 20 else 3980 + d)))} | {(40, texts[40].rindex("abc123"))}
    assert all(r.is_secret == (r.doc_id < 20) for r in found if r.doc_id < 40)


def test_places_and_contexts_of_many_candidates(spark):
    # Made-up values in one text, some with hardly anything between them.
    text = "".join(f'{"é " * (k % 40)}{"token=" if k % 3 else "x "}{hexes(k)} ' for k in range(30_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    rows = candidates(docs, "doc_id", "text", None).collect()
    assert time.monotonic() - started < 60
    assert len(rows) == 30_000 == len({r.start for r in rows})
    assert all(text.startswith(r.secret, r.start) and r.before == text[max(0, r.start - 48):r.start] for r in rows)


def test_corpus_words_stand_in_several_texts(spark):
    found = spark.createDataFrame([("often-thrice-copied-common",)], "secret string")
    texts = ["thrice thrice thrice"] + ["copied row"] * 5 + [f"often {k}" for k in range(3)] + [f"common {k}" for k in range(5)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word for r in corpus_words(docs, "text", found).collect()} == {"often", "common"}
    many = docs.unionByName(spark.range(40_000).selectExpr("concat('text ', id) as text"))
    assert {r.word for r in corpus_words(many, "text", found).collect()} == {"common"}


def test_odd_rows(spark):
    token = f'key: "{hexes(1)}"'
    rows = [(1, None, None), (2, "", "a"), (3, token, "a"), (3, token, "a"), (None, token + " " + token, None), (4, "x" * 300_000 + " " + token, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret string")
    found = scan_secrets(docs, findings(spark), path_column="secret").collect()
    assert sorted(str(r.doc_id) for r in found) == ["3", "3", "4", "None", "None"]
    assert scan_secrets(docs.limit(0), findings(spark)).count() == 0
