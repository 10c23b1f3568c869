"""Licence labels of documents from a positional index of rare words.

The words of some licence notices are indexed by template and position, and
weighted by how few documents of the corpus hold them.  A document is looked up
by the rarest licence words it holds: template postings that agree on one
relative position say where the notice would start, and it counts if its
mandatory key phrases stand there.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.sources.tables import read_table

# Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Licence notices: label, text, and the key phrases that must be there.  Licences borrow
# each other's sentences, so a key phrase names the licence wherever the notice does.
NOTICES = (
    ("agpl-3", "gnu affero general public license as published by the free software foundation either version 3 of the license", ("gnu affero general public license", "version 3")),
    ("apache-2", "licensed under the apache license version 2 0", ("apache license",)),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at", ("apache license",)),
    ("apache-2", "you may obtain a copy of the license at http www apache org licenses license 2 0", ("www apache org licenses",)),
    ("boost-1", "distributed under the boost software license version 1 0", ("boost software license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms", "following conditions are met")),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", ("creative commons attribution noncommercial",)),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ("creative commons attribution sharealike",)),
    ("cc0", "has waived all copyright and related or neighboring rights to", ("waived all copyright and related or neighboring rights",)),
    ("cddl", "the contents of this file are subject to the terms of the common development and distribution license", ("common development and distribution license",)),
    ("ecl-2", "licensed under the educational community license version 2 0", ("educational community license",)),
    ("epl-2", "made available under the terms of the eclipse public license 2 0", ("eclipse public license",)),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2 of the license", ("gnu general public license", "version 2")),
    ("gpl-2", "gnu general public license version 2 as published by the free software foundation", ("gnu general public license version 2",)),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3 of the license", ("gnu general public license", "version 3")),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee is hereby granted",)),
    ("lgpl-2", "gnu lesser general public license as published by the free software foundation either version 2 1 of the license", ("gnu lesser general public license", "version 2 1")),
    ("lgpl-3", "gnu lesser general public license as published by the free software foundation either version 3 of the license", ("gnu lesser general public license", "version 3")),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("free of charge", "associated documentation files")),
    ("mit", "released under the mit license", ("mit license",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", ("in no event will the authors be held liable",)),
)
ANCHORS = 4
LEAST_SCORE = 0.7

# Letters and digits stay (A-Z as a-z), as does everything beyond ASCII; the rest separates words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


@dataclass
class LicenceIndex:
    """Weights of licence words and, for the rarest words of each template, where they stand."""

    weight: dict[bytes, float]
    templates: list[tuple[str, list[bytes], list[list[bytes]]]]
    postings: dict[bytes, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self):
        for k, (_, words, _) in enumerate(self.templates):
            rarest = sorted(dict.fromkeys(words), key=lambda w: (-self.weight[w], w))[:ANCHORS]
            for at, word in enumerate(words):
                if word in rarest:
                    self.postings[word].append((k, at))


def templates() -> list[tuple[str, list[bytes], list[list[bytes]]]]:
    """Phrases (which are their own key phrase) and notices as lists of words."""
    phrases = [(label, words_of(p), [words_of(p)]) for p, label in PHRASES.items()]
    return phrases + [(label, words_of(text), [words_of(k) for k in keys]) for label, text, keys in NOTICES]


def licence_index(docs: DataFrame, text: str = "text") -> LicenceIndex:
    """Weight the licence words by the documents of the whole corpus that hold them."""
    found = templates()
    vocabulary = {w for _, words, _ in found for w in words}

    def count(batches):
        totals = dict.fromkeys(vocabulary, 0)
        rows = 0
        for batch in batches:
            for words in map(words_of, batch["text"]):
                for word in vocabulary.intersection(words):
                    totals[word] += 1
                rows += 1
        yield pd.DataFrame({"word": [*(w.decode() for w in totals), ""], "n": [*totals.values(), rows]})

    counts = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = {row["word"]: row["n"] for row in counts.collect()}
    rows = totals.pop("", 0)
    return LicenceIndex({w: log((rows + 1) / (totals.get(w.decode(), 0) + 1)) + 1.0 for w in vocabulary}, found)


def _stands(words: list[bytes], at: int, phrase: list[bytes]) -> bool:
    return at >= 0 and words[at : at + len(phrase)] == phrase


def scan(index: LicenceIndex, text: str | None) -> dict:
    """Licences of one text: word count, places of the phrases, labels and a score."""
    words = words_of(text)
    starts = defaultdict(int)
    postings = index.postings
    for at, word in enumerate(words):
        if word in postings:
            for template, place in postings[word]:
                starts[template, at - place] += 1
    places, phrase_labels, labels, best = [], set(), set(), 0.0
    for (template, start), hits in starts.items():
        label, expected, keys = index.templates[template]
        if template < len(PHRASES):
            if _stands(words, start, expected):
                places.append(start)
                phrase_labels.add(label)
                best = 1.0
            continue
        # A notice may be cut short, but most of its rare words must agree on the place.
        if 2 * hits < min(ANCHORS, len(expected)):
            continue
        total = sum(index.weight[w] for w in expected)
        matched = sum(index.weight[w] for k, w in enumerate(expected) if 0 <= start + k < len(words) and words[start + k] == w)
        window = range(max(start, 0), start + len(expected))
        if matched >= LEAST_SCORE * total and all(any(_stands(words, at, key) for at in window) for key in keys):
            labels.add(label)
            best = max(best, matched / total)
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(phrase_labels)), "labels": ",".join(sorted(labels | phrase_labels)), "score": min(best, 1.0),
    }


def licence_labels(index: LicenceIndex, text: Column) -> Column:
    """A struct for each text: ``n_words``, the places of the plain phrases (``n_base``,
    ``first_word``, ``last_word``), ``base_labels``, ``labels`` and ``score``.

    A null text counts as empty: no words, no labels, score 0.
    """

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(index, t) for t in texts], columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return label(text)


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licences that each document names or quotes."""
    docs = read_table(spark, base, "documents")
    return docs.select("doc_id", licence_labels(licence_index(docs), F.col("text")).alias("found")).select("doc_id", "found.*")
