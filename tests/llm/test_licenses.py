"""Licence places against a regular expression over the whole text."""

from __future__ import annotations

import re

from liftlens.llm.licenses import scan_licences

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def expected(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def compare(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = scan_licences(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    return {r.doc_id: r for r in rows}


def test_landed_documents(spark, data_root):
    found = compare(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    assert any("cc-by-nc-4.0" in r.labels for r in found.values())


def test_odd_texts(spark):
    texts = [None, "", "MIT License", "MIT-license mit LICENSE; the Apache\nLicense", "mit licenses", "Émit license", "general public license version 3 general public license",
             "mit license " * 20_000, "Licensed under CC BY-NC 4.0.", "Licensed under the Apache License, Version 2.0.", "version 2 0 of it"]
    found = compare(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string"))
    assert found[8].labels == "cc-by-nc-4.0" and found[9].labels == "apache,apache-2.0"
    assert found[10].labels == "" and found[10].score == 0
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_standard_notices_get_the_most_specific_label(spark):
    notices = {
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "gpl,gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl,gpl-2.0",
        "GNU Lesser General Public License version 3": "gpl,lgpl-3.0",
        "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "gpl,lgpl-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007": "agpl-3.0,gpl",
        "GNU General Public License, Version 3": "gpl,gpl-3.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee": "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": "cc-by-nc-sa-3.0",
        "see http://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd-4.0",
        "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
        "version 3 of a general plan for public license plates": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licences(docs).collect()} == dict(enumerate(notices.values()))
