"""Licence texts and licence names in documents, by a positional index of rare words.

Every template, a short licence name or the wording of a notice, has its words
in an index: word, template, position. The inverse document frequency of these
words comes from the corpus. For each template the rarest words are looked up
in a document, and each place found proposes where the template would start.
Places on which enough words agree are kept, and a label is given if the
template's mandatory phrases stand there. Notices are often copied with a few
words more or less, so their words need only keep their order.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

# Names whose every place is counted, with their labels.
NAMES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Wording of licences and notices: label, text, phrases that must stand in it. Variants of a licence have other phrases,
# so that none is taken for another.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        ("except in compliance with the license",),
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        ("free software", "gnu general public license"),
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use in source and binary forms", "following conditions are met"),
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        ("mozilla public license",),
    ),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
        ("free software", "gnu lesser general public license"),
    ),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
        ("free software", "gnu affero general public license"),
    ),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee is hereby granted",)),
)

# Creative Commons licences: label, and the conditions that the name has after "Attribution". No other may stand there.
CONDITIONS = (
    ("cc-by", ()),
    ("cc-by-sa", ("ShareAlike",)),
    ("cc-by-nd", ("NoDerivatives",)),
    ("cc-by-nc", ("NonCommercial",)),
    ("cc-by-nc-sa", ("NonCommercial", "ShareAlike")),
    ("cc-by-nc-nd", ("NonCommercial", "NoDerivatives")),
)
# Other ways to write these.
SPELLINGS = {"ShareAlike": ("share alike",), "NoDerivatives": ("noderivs", "no derivatives", "no derivs"), "NonCommercial": ("non commercial",)}

# So many words may be added to a notice, or left out, before its other words count as standing elsewhere.
ROOM = 5


def words_of(text: str | None) -> list[str]:
    """Words of a text after A-Z are lower-cased: runs of digits, letters and all that isn't ASCII."""
    return WORD.findall((text or "").translate(ASCII_LOWER))


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    # Of each group of phrases one has to stand there, and of the others none.
    mandatory: tuple[tuple[tuple[str, ...], ...], ...]
    name: bool
    forbidden: tuple[tuple[str, ...], ...] = ()


def _phrases(*texts: str) -> tuple[tuple[str, ...], ...]:
    return tuple(tuple(words_of(text)) for text in texts)


def _creative_commons(label: str, conditions: tuple[str, ...]) -> Template:
    text = f"This work is licensed under a Creative Commons Attribution {' '.join(conditions)} International License"
    others = [name for name in SPELLINGS if name not in conditions]
    return Template(
        label, tuple(words_of(text)), (_phrases("creative commons attribution"), *(_phrases(c, *SPELLINGS[c]) for c in conditions)), False,
        _phrases(*others, *(spelling for name in others for spelling in SPELLINGS[name])),
    )


TEMPLATES = (
    *(Template(label, tuple(words_of(name)), (_phrases(name),), True) for name, label in NAMES),
    *(Template(label, tuple(words_of(text)), tuple(_phrases(p) for p in phrases), False) for label, text, phrases in NOTICES),
    *(_creative_commons(*licence) for licence in CONDITIONS),
)


@dataclass(frozen=True)
class Match:
    """A template at a place of a document, counted in words, with the share of its words found there in order."""

    template: Template
    start: int
    share: float


class LicenceIndex:
    """Postings of the rarest words of each template."""

    def __init__(self, frequency: dict[str, int], documents: int, templates: tuple[Template, ...] = TEMPLATES, rare: int = 6, least: float = 0.7):
        self.templates, self.least = templates, least
        self.idf = {w: math.log((documents + 1) / (frequency.get(w, 0) + 1)) for t in templates for w in t.words}
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, template in enumerate(templates):
            # A name needs all its words, so one of them finds every place; wording may have gaps.
            rarest = sorted(set(template.words), key=lambda w: (-self.idf[w], w))[: 1 if template.name else rare]
            self.needed.append(1 if template.name else max(2, len(rarest) // 2))
            for position, word in enumerate(template.words):
                if word in rarest:
                    self.postings[word].append((number, position))

    def matches(self, words: list[str]) -> list[Match]:
        """All places of all templates, in order of their start."""
        votes: Counter[tuple[int, int]] = Counter()
        for place, word in enumerate(words):
            if word in self.postings:
                for number, position in self.postings[word]:
                    votes[number, place - position] += 1
        found = []
        for number, start in sorted(votes):
            template = self.templates[number]
            # Words behind an added or missing one vote for a start close by.
            room = 0 if template.name else ROOM
            if start < -room or sum(votes.get((number, start + d), 0) for d in range(-room, room + 1)) < self.needed[number]:
                continue
            there = words[max(0, start - room) : start + len(template.words) + room]
            if not all(any(_stands_in(p, there) for p in phrases) for phrases in template.mandatory) or any(_stands_in(p, there) for p in template.forbidden):
                continue
            share = _in_order(template.words, there) / len(template.words)
            if share < (1 if template.name else self.least):
                continue
            match, last = Match(template, max(0, start), share), found[-1] if found else None
            if template.name or last is None or last[0].template is not template or start - last[0].start >= len(template.words):
                found.append((match, votes[number, start]))
            elif (share, votes[number, start]) > (last[0].share, last[1]):
                # The same notice, seen from a better start.
                found[-1] = (match, votes[number, start])
        return sorted((m for m, _ in found), key=lambda m: (m.start, m.template.label))


def _stands_in(phrase: tuple[str, ...], words: list[str]) -> bool:
    return any(tuple(words[i : i + len(phrase)]) == phrase for i in range(len(words) - len(phrase) + 1))


def _in_order(wanted: tuple[str, ...], words: list[str]) -> int:
    """How many of the wanted words stand in ``words`` in their order, with others between them or not."""
    best = [0] * (len(words) + 1)
    for word in wanted:
        before = 0
        for i, other in enumerate(words, 1):
            before, best[i] = best[i], before + 1 if word == other else max(best[i], best[i - 1])
    return best[-1]


def build_index(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> LicenceIndex:
    """Index with document frequencies counted over all rows of ``docs``; only those of template words are kept."""
    vocabulary = frozenset(w for t in templates for w in t.words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        rows = 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                found.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": ["", *found], "documents": [rows, *found.values()]})

    counted = docs.select("text").mapInPandas(count, "word string, documents long").groupBy("word").agg(F.sum("documents").alias("n"))
    frequency = {r.word: r.n for r in counted.collect()}
    return LicenceIndex(frequency, frequency.pop("", 0), templates)


def scan(docs: DataFrame, index: LicenceIndex) -> DataFrame:
    """Licences of each row's whole text.

    Returns doc_id, n_words, n_base (places of licence names), first_word and
    last_word (smallest and largest start of these, null without any),
    base_labels, labels (those of wording too), score (largest share of a
    template's words found in place, 0 without any) and places, an array of
    (label, start, share). Null counts as empty. Rows that repeat give rows
    that repeat.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                found = index.matches(words)
                names = [m for m in found if m.template.name]
                rows.append(
                    (
                        doc,
                        len(words),
                        len(names),
                        names[0].start if names else None,
                        names[-1].start if names else None,
                        ",".join(sorted({m.template.label for m in names})),
                        ",".join(sorted({m.template.label for m in found})),
                        max((m.share for m in found), default=0.0),
                        [{"label": m.template.label, "start": m.start, "share": m.share} for m in found],
                    )
                )
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "places"])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    schema = (
        "doc_id string, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, places array<struct<label: string, start: long, share: double>>"
    )
    # Ids travel as text: beside a null, pandas would round whole numbers.
    found = docs.select(docs["doc_id"].cast("string").alias("doc_id"), "text").mapInPandas(find, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in all documents; see ``scan``."""
    docs = read_table(spark, folder, "documents")
    return scan(docs, build_index(docs)).drop("places")
