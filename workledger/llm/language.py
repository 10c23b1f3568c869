"""Language shares of multilingual documents.

A document is a mixture of languages.  Every word has a likelihood under each
language, from smoothed letter-trigram frequencies; expectation-maximisation
finds the shares that explain the document's words best.  A larger set of
languages always fits a little better, so the set is chosen by penalised
likelihood (Bayesian information criterion): another language must earn its
parameter.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.letters import chunks_of, code_points, letter_table
from workledger.sources.tables import read_table

UNDETERMINED = "und"
BUCKET_BITS = 17
EM_STEPS = 8


@dataclass
class LanguageProfiles:
    """Log-likelihood of each hashed trigram under each language.

    ``log_likelihood`` has 2**17 rows and a column per language, so the model
    takes half a megabyte for each language whatever the corpus holds.
    """

    languages: list[str]
    log_likelihood: np.ndarray


def word_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all letters (with word borders), the position where each
    word starts among them, and the number of words in each text."""
    # A line break between texts keeps the words of neighbours apart.
    lowered = [t.lower() for t in texts]
    points = code_points("\n" + "\n".join(lowered) + "\n")
    is_letter = letter_table()[points]
    points = np.where(is_letter, points, 0).astype(np.uint32)
    mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    letters = is_letter[1:-1]
    starts = letters & ~is_letter[:-2]
    trigrams = (mixed[letters] >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
    word_starts = np.flatnonzero(starts[letters])
    ends = np.cumsum([len(t) + 1 for t in lowered])
    words_before = np.concatenate([[0], np.cumsum(starts)])
    return trigrams, word_starts, np.diff(words_before[np.concatenate([[0], np.minimum(ends, len(starts))])])


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageProfiles:
    """Count trigrams per language over all ``labelled`` rows with a text and a language."""

    def count(batches):
        totals = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            for name, rows in batch.groupby("language")["text"]:
                for texts in chunks_of(rows):
                    totals[name] += np.bincount(word_trigrams(texts)[0], minlength=1 << BUCKET_BITS)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"language": name, "trigram": used, "n": counts[used]})

    counts = (
        labelled.select(F.col(text).alias("text"), F.col(language).alias("language"))
        .dropna()
        .mapInPandas(count, "language string, trigram int, n long")
        .groupBy("language", "trigram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["language"].unique())
    table = np.full((1 << BUCKET_BITS, len(languages)), 0.1)
    for k, name in enumerate(languages):
        rows = counts[counts["language"] == name]
        table[rows["trigram"].to_numpy(), k] += rows["n"].to_numpy()
    return LanguageProfiles(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _shares(likelihood, words, doc_starts, shares, steps):
    """Expectation-maximisation of the language shares of several documents at once."""
    n = words[:, None]
    for _ in range(steps):
        weighted = np.repeat(shares, words, axis=0) * likelihood
        weighted /= weighted.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(weighted, doc_starts, axis=0) / n
    mixed = np.einsum("ij,ij->i", np.repeat(shares, words, axis=0), likelihood)
    return shares, np.add.reduceat(np.log(mixed), doc_starts)


def mixtures(profiles: LanguageProfiles, texts: list[str]) -> np.ndarray:
    """Language shares (one row per text); all zero where a text has no letter."""
    out = np.zeros((len(texts), len(profiles.languages)))
    if not profiles.languages:
        return out
    trigrams, word_starts, words = word_trigrams(texts)
    known = np.flatnonzero(words)
    if not len(known):
        return out
    words = words[known]
    scores = np.add.reduceat(profiles.log_likelihood[trigrams], word_starts, axis=0)
    # Only ratios between languages matter; a floor keeps every word explainable.
    likelihood = np.maximum(np.exp(scores - scores.max(axis=1, keepdims=True)), 1e-9).astype(np.float64)
    doc_starts = np.concatenate([[0], np.cumsum(words)[:-1]])
    count = len(profiles.languages)
    full, best_fit = _shares(likelihood, words, doc_starts, np.full((len(known), count), 1 / count), EM_STEPS)

    penalty = 0.5 * np.log(words + 1.0)
    alone = np.add.reduceat(np.log(likelihood), doc_starts, axis=0)
    order = np.argsort(-alone, axis=1, kind="stable")[:, :1]
    chosen = np.zeros_like(full)
    np.put_along_axis(chosen, order, 1.0, axis=1)
    score = np.take_along_axis(alone, order, axis=1)[:, 0]
    # No set fits better than all languages together, which bounds what another
    # language can gain; only documents below that bound try larger sets.
    open_docs = np.flatnonzero(best_fit - penalty > score)
    ranked = np.argsort(-full, axis=1, kind="stable")
    for size in range(2, count + 1):
        if not len(open_docs):
            break
        rows = np.repeat(np.isin(np.arange(len(known)), open_docs), words)
        allowed = np.zeros((len(open_docs), count))
        np.put_along_axis(allowed, ranked[open_docs, :size], 1.0, axis=1)
        n = words[open_docs]
        start = allowed * (full[open_docs] + 1e-6)
        shares, fit = _shares(likelihood[rows], n, np.concatenate([[0], np.cumsum(n)[:-1]]), start / start.sum(axis=1, keepdims=True), EM_STEPS)
        better = fit - (size - 1) * penalty[open_docs] > score[open_docs]
        chosen[open_docs[better]], score[open_docs[better]] = shares[better], (fit - (size - 1) * penalty[open_docs])[better]
        open_docs = open_docs[best_fit[open_docs] - size * penalty[open_docs] > score[open_docs]]
    out[known] = chosen
    return out


def language_mixture(profiles: LanguageProfiles, text: Column) -> Column:
    """A struct for each text: ``language`` (largest share), ``score`` (that share)
    and ``shares`` (every language of the chosen set with its share).

    A text that is null or has no letter, and any text under a model without
    languages, is ``und`` with score 0 and no shares.  Equal shares go to the
    language whose name comes first.
    """
    model = SparkSession.active().sparkContext.broadcast(profiles)

    @F.pandas_udf("language string, score double, shares map<string, double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        profiles = model.value
        names = profiles.languages
        shares = np.concatenate([mixtures(profiles, run) for run in chunks_of(texts)] or [np.zeros((0, len(names)))])
        top = shares.max(axis=1, initial=0.0)
        return pd.DataFrame({
            "language": [names[k] if s > 0 else UNDETERMINED for k, s in zip(shares.argmax(axis=1) if names else [0] * len(top), top)],
            "score": np.minimum(top, 1.0),
            "shares": [{names[k]: float(row[k]) for k in np.flatnonzero(row > 0)} for row in shares],
        })

    return predict(text)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from profiles of the rows that aren't held out.

    Held out are the documents whose CRC-32 of the id leaves 1 on division by 3.
    """
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_mixture(profiles, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.shares").alias("shares")
    )
