"""Rules against plain regular expressions, and what the random field adds."""

from __future__ import annotations

import re

import numpy as np

from liftlens.llm import pii, pii_examples

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def expected(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    spans += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in re.finditer(CARD, text) if 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 9 <= len(digits(m)) <= 15]


def test_rules_equal_plain_patterns(spark, sf001):
    # The addresses and numbers here are made up.
    odd = ["a@b.c_d@e.f", "@x.y a@@b.c", "x%a@b..c a@b.c.", "4111 1111-1111 1111", "41111111111111111111 1", "1.2.3.4.5.6.7.8", "0001.2.3.4 256.1.1.1", "+1 (017) 555-7713.", "++12345678--9", "é 4111111111111111 a@b.co", "+1.2.3.4567890 12", None, ""]
    for text in odd + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]:
        assert pii.base_spans(text or "") == expected(text)


def test_long_runs_stay_fast():
    for text in ("9" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "@" * 50_000, "a." * 50_000 + "1"):
        pii.base_spans(text)
    assert pii.base_spans("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]


def test_viterbi_equals_brute_force():
    from itertools import product

    rng = np.random.default_rng(0)
    tagger = pii.Tagger(rng.normal(size=(pii.FEATURES, pii.STATES)), rng.normal(size=(pii.STATES, pii.STATES)))
    batch = rng.integers(0, pii.FEATURES, (5, 3, 4))
    scores = tagger.scores(batch)
    for row, got in zip(scores, tagger.decode(batch), strict=True):
        value = lambda p: sum(row[t, s] for t, s in enumerate(p)) + sum(tagger.move[a, b] for a, b in zip(p, p[1:], strict=False))
        assert tuple(got) == max(product(range(pii.STATES), repeat=3), key=value)


def test_tagger_adds_spans_and_keeps_those_of_the_rules(spark):
    # A made-up labelled table: phone numbers and addresses among plain numbers.
    texts = [f"call me at +1 ({100 + k}) 555-{1000 + k} or {k}.{k}.1.2 in 20{10 + k % 60} for {k} days" for k in range(1, 200)]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    tagger = pii.train_tagger(pii.rule_labels(table))
    docs = spark.createDataFrame([(1, "call me at +1 (333) 555-2222 or 9.9.1.2 in 2031", "x"), (2, None, "x"), (3, "order 4 of them", None), (4, "7 " * 20_000, None)], "doc_id long, text string, base string")
    rows = {r.doc_id: r for r in pii.find_personal_data(docs, tagger).collect()}
    assert [s.kind for s in rows[1].base] == ["ip", "phone"] and set(rows[1].base) <= set(rows[1].spans)
    assert not rows[2].spans and not rows[3].spans
    assert pii.find_personal_data(docs.limit(0), pii.train_tagger(pii.rule_labels(docs.limit(0)))).count() == 0
    assert [s[0] for s in pii.added_spans("call me at +1 (333) 555-2222 or", tagger, [])] == ["phone"]


def test_forms_and_contexts_kept_out_of_training(spark):
    # All numbers and addresses here are made up.
    personal = ["(0212) 555 0142", "0171-5550142", "212 555 0142", "06 55 50 14 20", "(0171) 5550142", "555.0142"]
    other = ["06/11/2023", "11:45", "ISBN 978-3-16-148410-0", "14 of 17", "$1,250.00", "9876 5432 1098 7654", "10 20 30 40", "v3.11.2", "0.25", "#98765", "3,141,592"]
    contexts = ["ring {} now", "text me on {} tonight", "Fax {}", "you find them at {}, she said", "{} is where they live"]
    tagger = pii.train_tagger(pii_examples.example_table(spark))
    assert not set(personal) & set(pii_examples.FORMS["phone"]) and not set(contexts) & set(pii_examples.PERSONAL_CONTEXTS)
    right = found = 0
    for form in personal + other:
        for context in contexts:
            start = context.index("{}")
            spans = pii.added_spans(context.format(form), tagger, [])
            found += len(spans)
            right += form in personal and ("phone", start, start + len(form)) in spans
    assert right / (len(personal) * len(contexts)) >= 0.8 and right / found >= 0.9


def test_numbers_that_fail_their_check_are_never_added():
    assert pii.plausible("card", "4111.1111.1111.1111") and not pii.plausible("card", "4111.1111.1111.1112")
    assert pii.plausible("ip", "2001:db8::1") and not pii.plausible("ip", "12:30:45")
    assert not pii.plausible("phone", "555") and not pii.plausible("email", "@handle")
