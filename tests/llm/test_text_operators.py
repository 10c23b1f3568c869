"""Language shares, quality rules, quality, licences and token files on small invented rows."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, WORDS, odd_rows, prose
from workledger.llm import language, licences, quality, token_files
from workledger.llm.tokens import PieceEncoder, tokenizer_path


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(k, prose(name, 60, k), name, "a", 0) for k, name in enumerate(list(WORDS) * 20)]
    return spark.createDataFrame(rows, SCHEMA)


def test_language_of_unseen_and_mixed_texts(spark, labelled):
    profiles = language.learn_profiles(labelled)
    texts = [prose(name, 40, 999) for name in WORDS] + [prose("en", 60, 5) + " " + prose("fr", 60, 6)]
    shares = language.mixtures(profiles, texts)
    assert [profiles.languages[k] for k in shares[:3].argmax(axis=1)] == list(WORDS)
    assert (shares[:3].max(axis=1) == 1).all()
    mixed = dict(zip(profiles.languages, shares[3]))
    assert 0.35 < mixed["en"] < 0.65 and 0.35 < mixed["fr"] < 0.65 and mixed["de"] == 0


def test_language_of_odd_rows(spark, labelled):
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    for model in (language.learn_profiles(labelled), language.learn_profiles(labelled.limit(0))):
        found = odd.select("doc_id", language.language_mixture(model, F.col("text")).alias("m")).select("doc_id", "m.*").collect()
        assert len(found) == len(odd_rows()) and all(0 <= r.score <= 1 for r in found)
        assert all(r.language == "und" for r in found if r.doc_id in (1, 2, 3, 4))
        assert [r.language for r in found if r.doc_id == 5] == ["en" if model.languages else "und"]


def brute_statistics(text):
    words = text.split()
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.strip()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_learned_from_document_labels(spark):
    good = [(k, prose("en", 200, k), 1) for k in range(60)]
    # Bad documents are made up: half prose, half symbols.
    bad = [(k, prose("en", 100, k) + " ### $$ %% ||" * 60, 0) for k in range(100, 160)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.learn_quality(rows.where("doc_id % 3 > 0"))
    scored = rows.where("doc_id % 3 = 0").select("quality", quality.quality_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in scored]) > 0.95
    odd = spark.createDataFrame(odd_rows(), SCHEMA).select(quality.quality_score(model, F.col("text")).alias("score")).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.score <= 1 for r in odd)
    assert quality.learn_quality(rows.where("quality = 1")) is None


def test_quality_learned_from_words_alone(spark):
    # Made up for the test: both kinds have the same letters in the same words' order, but other words.
    turned = lambda text: " ".join(word[::-1] for word in text.split())
    rows = [(k, prose("en", 150, k) if k % 2 else turned(prose("en", 150, k)), k % 2) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(docs.where("doc_id % 3 > 0"))
    scored = docs.where("doc_id % 3 = 0").select("quality", quality.quality_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in scored]) > 0.95


def test_words_are_hashed_within_their_text():
    places = lambda text, starts=(0,): [x.tolist() for x in quality.hashed_words(text, np.array(starts))]
    begins, hashed = places("The cat, the CAT 4 été")
    assert begins == [0, 4, 9, 13, 19] and hashed[:2] == hashed[2:4]
    assert places("thecat", (0, 3))[1] == hashed[:2] and places("") == places("4 !") == [[], []]


def test_licence_phrases_and_notices(spark):
    texts = {
        1: "Released UNDER the MIT-License. and again under the mit license", 2: "Licensed under the Apache License, Version 2.0.",
        3: "x " * 5000 + "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any",
        4: "the license of this house is under review", 5: "cc by nc cc by nc", 6: "mit license", **{r[0]: r[1] for r in odd_rows() if r[0] == 7},
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    index = licences.licence_index(docs)
    found = {r.doc_id: r for r in docs.select("doc_id", licences.licence_labels(index, F.col("text")).alias("f")).select("doc_id", "f.*").collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 7, "mit")
    assert found[2].labels == "apache-2" and found[5].n_base == 2 and found[5].base_labels == "cc-by-nc"
    assert found[3].labels == "gpl-3" and found[3].base_labels == "" and found[3].first_word is None
    assert found[4].labels == found[7].labels == "" and found[4].score == 0


def test_licences_with_shared_sentences_are_told_apart(spark):
    compliance = 'You may not use this file except in compliance with the License. You may obtain a copy of the License at'
    texts = [
        ("cddl", f'The contents of this file are subject to the terms of the Common Development and Distribution License (the "License"). {compliance}'),
        ("ecl-2", f'Licensed under the Educational Community License, Version 2.0 (the "License"); {compliance}'),
        ("apache-2", f'Licensed under the Apache License, Version 2.0 (the "License"); {compliance}'), ("", compliance),
        *((label, f"{prose('en', 30, k)}. {notice}; {prose('en', 30, k + 99)}") for k, (label, notice, _) in enumerate(licences.NOTICES)),
    ]
    docs = spark.createDataFrame([(k, label, text) for k, (label, text) in enumerate(texts)], "doc_id long, expected string, text string")
    # Weights from these notices, and equal ones as in a corpus without any.
    for index in (licences.licence_index(docs), licences.licence_index(docs.limit(0))):
        found = docs.select("expected", licences.licence_labels(index, F.col("text")).alias("f")).select("expected", "f.labels").collect()
        assert [r.labels for r in found] == [r.expected for r in found]


ODD_TEXTS = ["", " ", "  a", "a  b", "a\n b", "a \nb", "a\n \n b  \n", "x<|endoftext|> y", "é　 z\x1c q", "don't  'll", "日本 語", "a   b    c\n\n\n d"]


def test_pieces_encode_like_whole_texts():
    encoder = PieceEncoder(tokenizer_path())
    texts = ODD_TEXTS + [prose(name, 80, 3) for name in WORDS]
    for _ in range(2):
        ids, sizes = encoder.encode(texts)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert encoder.count(texts).tolist() == sizes.tolist()


def test_grammar_round_trip():
    ids = np.random.default_rng(1).choice([5, 6, 7, 900], 20_000, p=[0.5, 0.3, 0.1, 0.1]).astype(np.uint32)
    ids[500:900] = 5
    ends = np.array([0, 1, 2, 500, 900, 900, 20_000])
    for first_rule in (1000, 70_000):
        grammar, borders = token_files.compress(ids, ends, first_rule)
        assert len(grammar.symbols) < len(ids) / 2 and (grammar.expand(grammar.symbols) == ids).all()
        begin = 0
        for border, start, end in zip(borders, [0, *ends], ends):
            assert (grammar.expand(grammar.symbols[begin:border]) == ids[start:end]).all()
            begin = border
        last = grammar.symbols[borders[-2] :]
        assert (grammar.slice(last, 333, 4321) == ids[900 + 333 : 900 + 4321]).all()


def test_token_table_round_trip(spark, tmp_path):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    token_files.write_token_table(docs, str(tmp_path / "tokens"))
    found = token_files.read_token_table(spark, str(tmp_path / "tokens"), lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "crc long").collect()
    tokenizer, start, expected = PieceEncoder(tokenizer_path()).tokenizer, 0, []
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((row[0], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
