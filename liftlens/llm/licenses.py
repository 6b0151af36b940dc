"""Licence scans through a positional index of rare words.

Every licence template (a short phrase or a notice) is filed under its rarest words, each
with its position in the template. A file's rare licence words look up those postings; two
words of one template that agree on where the template would start make a candidate, and
the candidate counts only if the template's mandatory key phrases stand in the file at that
place, with at most a few words missing or added between them. Of notices that cover each
other the longest counts. Rarity is measured over all documents.

Words are runs of digits, a-z and characters beyond ASCII after A-Z are lower-cased. Work
on UTF-8 bytes gives exactly these words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import map_texts, utf8

#: Lower-cases A-Z and turns every ASCII character that is not part of a word into a space.
WORD_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
INDEX_WORDS = 3
#: Words that may be missing or added between two key phrases of a notice.
GAP = 3


@dataclass(frozen=True)
class Template:
    """``text`` identifies ``label`` if its key phrases are found. Base templates are plain
    phrases: every place where their words stand consecutively counts."""

    label: str
    text: str
    keys: tuple[str, ...] = ()
    base: bool = False


BASE_TEMPLATES = (
    Template("mit", "mit license", base=True),
    Template("apache", "apache license", base=True),
    Template("gpl", "general public license", base=True),
)


def _gnu_notices() -> Iterator[Template]:
    """The short name and the standard file header of each GNU licence version."""
    for label, name, versions in (("gpl", "general public license", ("1", "2", "3")), ("lgpl", "lesser general public license", ("2.1", "3")),
                                  ("lgpl", "library general public license", ("2",)), ("agpl", "affero general public license", ("3",))):
        for version in versions:
            full = f"{label}-{version if '.' in version else version + '.0'}"
            yield Template(full, f"{name} version {version}", (name, f"version {version}"))
            yield Template(full, f"{name} v{version}")
            yield Template(full, f"{name} as published by the free software foundation either version {version} of the license",
                           (f"{name} as published by the free software foundation", f"version {version} of the license"))


def _creative_commons_notices() -> Iterator[Template]:
    """The short name, the full name and the address of each Creative Commons licence."""
    names = {"by": "attribution", "sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}
    for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
        for version in ("2.0", "3.0", "4.0"):
            for text in (f"cc {kind} {version}", f"creativecommons org licenses {kind} {version}",
                         f"creative commons {' '.join(names[part] for part in kind.split('-'))} {version}",
                         f"creative commons {' '.join(names[part] for part in kind.split('-'))} license {version}"):
                yield Template(f"cc-{kind}-{version}", text)


NOTICE_TEMPLATES = (
    *_gnu_notices(),
    *_creative_commons_notices(),
    Template("apache-2.0", "apache license version 2 0", ("apache license", "version 2 0")),
    Template("cc0-1.0", "cc0 1 0"),
    Template("all-rights-reserved", "all rights reserved"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             ("permission is hereby granted free of charge", "any person obtaining a copy")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use in source and binary forms",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             ("permission to use copy modify", "distribute this software for any purpose")),
    Template("mpl-2.0", "mozilla public license v 2 0", ("mozilla public license", "2 0")),
    Template("epl-2.0", "eclipse public license v 2 0", ("eclipse public license", "2 0")),
    Template("bsl-1.0", "boost software license version 1 0", ("boost software license", "1 0")),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
)


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_TABLE).split()


@dataclass(frozen=True)
class Match:
    """A template's key phrases stand in words ``start`` to ``end`` (exclusive); ``share`` of
    the template's words stand there too."""

    template: Template
    start: int
    end: int
    share: float


@dataclass
class LicenceIndex:
    """Postings of each template's rarest words: word -> [(template, position)]."""

    templates: tuple[Template, ...]
    idf: dict[bytes, float]
    postings: dict[bytes, list[tuple[int, int]]] = field(default_factory=dict)
    texts: list[list[bytes]] = field(default_factory=list)
    keys: list[list[tuple[int, list[bytes]]]] = field(default_factory=list)
    least: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        for number, template in enumerate(self.templates):
            text = words(template.text.encode())
            self.texts.append(text)
            phrases = [words(k.encode()) for k in template.keys] or [text]
            self.keys.append([(next(i for i in range(len(text)) if text[i:i + len(p)] == p), p) for p in phrases])
            rare = sorted(set(text), key=lambda w: (-self.idf.get(w, math.inf), w))[:1 if template.base else INDEX_WORDS]
            self.least.append(min(2, len(rare)))
            for position, word in enumerate(text):
                if word in rare:
                    self.postings.setdefault(word, []).append((number, position))

    def find(self, text: list[bytes]) -> list[Match]:
        """Every base phrase, and the notices that no longer notice covers."""
        held = self.postings.keys() & set(text)
        met = Counter(number for word in held for number in {n for n, _ in self.postings[word]})
        wanted = {number for number, n in met.items() if n >= self.least[number]}
        starts: dict[int, list[int]] = {}
        for place, word in enumerate(text) if wanted else ():
            if word in held:
                for number, position in self.postings[word]:
                    if number in wanted:
                        starts.setdefault(number, []).append(place - position)
        found = {}
        for number, own in starts.items():
            if self.least[number] > 1:  # two rare words must agree on the start
                own = sorted(own)
                own = {a for a, b in zip(own, own[1:], strict=False) if b - a <= GAP}
            for start in own:
                match = self._verified(number, text, start)
                if match:
                    found[number, match.start] = match
        return _most_specific(list(found.values()))

    def _verified(self, number: int, text: list[bytes], start: int) -> Match | None:
        """The template at ``start`` if all its key phrases stand there in order, each at most
        ``GAP`` words from its place after the one before."""
        gap = GAP if len(self.keys[number]) > 1 else 0
        places = []
        for at, phrase in self.keys[number]:
            near = sorted(range(start + at - gap, start + at + gap + 1), key=lambda p: abs(p - start - at))
            place = next((p for p in near if p >= 0 and text[p:p + len(phrase)] == phrase), None)
            if place is None:
                return None
            start = place - at
            places += [place, place + len(phrase)]
        own = self.texts[number]
        first = places[0] - self.keys[number][0][0]
        common = Counter(own) & Counter(text[max(first, 0):max(first + len(own), places[-1])])
        return Match(self.templates[number], places[0], places[-1], common.total() / len(own))


def _most_specific(found: list[Match]) -> list[Match]:
    """Without the notices that lie within a longer one: "lesser general public license
    version 3" is no "general public license version 3"."""
    kept, reach = [m for m in found if m.template.base], -1
    for match in sorted((m for m in found if not m.template.base), key=lambda m: (m.start, -m.end)):
        if match.end > reach:
            kept.append(match)
            reach = match.end
    return kept


def document_frequencies(docs: DataFrame, text_column: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many rows hold each word of ``vocabulary``. Counts are summed in the tasks, and
    at most one row for each vocabulary word reaches the Spark driver."""
    order = sorted(vocabulary)

    def present(texts: list[bytes]) -> dict[str, list]:
        return {"words": [[w.decode() for w in vocabulary.intersection(words(t))] for t in texts]}

    found = map_texts(docs.select(utf8(text_column).alias("text")), "text", present, "words array<string>")
    rows = found.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    counts = {r["word"].encode(): r["count"] for r in rows}
    return {w: counts.get(w, 0) for w in order}


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: tuple[Template, ...] = BASE_TEMPLATES + NOTICE_TEMPLATES) -> DataFrame:
    """For each row: ``doc_id``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of those, else null),
    ``base_labels``, ``labels`` (distinct, sorted, comma-joined; empty if none), ``score``
    (largest share of a template found, 0 if none) and ``matches`` (every label with its
    first word and share).

    A null text counts as empty; repeated rows are scanned one by one.
    """
    vocabulary = {w for t in templates for w in words(t.text.encode())}
    frequencies = document_frequencies(docs, text_column, vocabulary)
    total = 1 + max(frequencies.values(), default=0)
    index = LicenceIndex(templates, {w: math.log(total / (1 + n)) for w, n in frequencies.items()})

    def scan(texts: list[bytes]) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches")}
        for text in texts:
            own = words(text)
            found = index.find(own)
            base = [(m.template.label, m.start) for m in found if m.template.base]
            starts = [start for _, start in base]
            out["n_words"].append(len(own))
            out["n_base"].append(len(base))
            out["first_word"].append(min(starts, default=None))
            out["last_word"].append(max(starts, default=None))
            out["base_labels"].append(",".join(sorted({label for label, _ in base})))
            out["labels"].append(",".join(sorted({m.template.label for m in found})))
            out["score"].append(max((m.share for m in found), default=0.0))
            out["matches"].append([{"label": m.template.label, "first_word": m.start, "share": m.share} for m in sorted(found, key=lambda m: (m.start, m.template.label))])
        return out

    return map_texts(docs.select(F.col(id_column).alias("doc_id"), utf8(text_column).alias("text")), "text", scan,
                     "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, matches array<struct<label: string, first_word: long, share: double>>")
