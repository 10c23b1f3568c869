"""Document quality by attention over passages.

A document is a bag of passages with one label (multiple-instance learning).
Every passage is encoded by how its kinds of characters follow each other, by how
much it repeats itself and by its words, hashed into a fixed number of places.  A gated attention layer, learned from the document
labels alone, weighs the passages, and a logistic layer scores the weighted sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.letters import DIGIT, OTHER_LETTER, PUNCTUATION, SPACE, SYMBOL, UPPER, chunks_of, code_points, letter_table, symbol_table
from workledger.session import cut_lineage
from workledger.sources.tables import read_table

PASSAGE = 512
SAMPLE_PER_LABEL = 1500
HIDDEN = 16
STEPS = 150

# Six kinds of characters: small letters, capitals, digits, white space, punctuation, symbols.
_KIND = np.zeros(32, np.int64)
_KIND[[UPPER, OTHER_LETTER, DIGIT, SPACE, PUNCTUATION, SYMBOL]] = [1, 0, 2, 3, 4, 5]
KINDS = 6
WORD_PLACES = 128
FEATURES = KINDS * KINDS + 3 + WORD_PLACES


def hashed_words(text: str, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word (a run of letters within a text) begins, and its place among ``WORD_PLACES``."""
    codes = code_points(text)
    letter = letter_table()[codes]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    inside = text_starts[text_starts < len(codes)]
    begins[inside] = letter[inside]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, starts
    # Each letter counts by its distance from the word's start; all else counts nothing.
    since = np.arange(len(codes)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    power = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))[since & 63]
    mixed = np.where(letter, (codes | 32).astype(np.uint64) * power, np.uint64(0))
    return starts, (np.add.reduceat(mixed, starts) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(57)).astype(np.int64)


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode all passages of the texts; also returns the number of passages of each.

    A text has a passage for each ``PASSAGE`` characters begun, and at least one.
    """
    text = "".join(texts)
    symbols = symbol_table()[code_points(text)].astype(np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    count = np.maximum(-(-sizes // PASSAGE), 1)
    first = np.cumsum(count) - count
    begins = np.cumsum(sizes) - sizes
    passage = np.repeat(first, sizes) + (np.arange(len(symbols)) - np.repeat(begins, sizes)) // PASSAGE
    total = int(count.sum())
    pair = np.zeros(len(symbols), np.int64)
    kinds = _KIND[symbols]
    pair[1:] = kinds[:-1] * KINDS + kinds[1:]
    length = np.maximum(np.bincount(passage, minlength=total), 1)[:, None]
    follow = np.bincount(passage * KINDS**2 + pair, minlength=total * KINDS**2).reshape(total, -1) / length
    # How concentrated the (folded) pairs of symbols are: repetition shows in few, frequent pairs.
    exact = np.zeros(len(symbols), np.int64)
    exact[1:] = (symbols[:-1] * 8 + symbols[1:]) & 255
    share = np.bincount(passage * 256 + exact, minlength=total * 256).reshape(total, -1) / length
    repeats = np.stack([np.sqrt((share**2).sum(axis=1)), share.max(axis=1, initial=0.0), (share > 0).sum(axis=1) / length[:, 0]], axis=1)
    starts, places = hashed_words(text, begins)
    words = np.bincount(passage[starts] * WORD_PLACES + places, minlength=total * WORD_PLACES).reshape(total, -1)
    words = np.sqrt(words / np.maximum(words.sum(axis=1, keepdims=True), 1))
    return np.concatenate([np.sqrt(follow), repeats, words], axis=1), count


@dataclass
class AttentionModel:
    """Gated attention pooling and a logistic score over encoded passages."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, passages: np.ndarray, count: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (passages - self.mean) / self.scale, count)["p"]


def _forward(w: dict, x: np.ndarray, count: np.ndarray) -> dict:
    starts = np.cumsum(count) - count
    hidden, gate, code = np.tanh(x @ w["v"]), 1 / (1 + np.exp(-(x @ w["u"]))), np.tanh(x @ w["e"] + w["eb"])
    raw = (hidden * gate) @ w["a"]
    top = np.maximum.reduceat(raw, starts)
    mass = np.exp(raw - np.repeat(top, count))
    attention = mass / np.repeat(np.add.reduceat(mass, starts), count)
    pooled = np.add.reduceat(attention[:, None] * code, starts, axis=0)
    z = pooled @ w["c"] + w["b"]
    return {"hidden": hidden, "gate": gate, "code": code, "attention": attention, "pooled": pooled, "p": 1 / (1 + np.exp(-np.clip(z, -30, 30)))}


def fit(passages: np.ndarray, count: np.ndarray, label: np.ndarray, steps: int = STEPS, hidden: int = HIDDEN) -> AttentionModel:
    """Fit the attention model to document labels by gradient descent (Adam).

    Both labels weigh the same, however many documents carry them.
    """
    mean, scale = passages.mean(axis=0), passages.std(axis=0) + 0.01
    x, d = (passages - mean) / scale, passages.shape[1]
    random = np.random.default_rng(7)
    w = {k: random.normal(0, 1 / np.sqrt(d), (d, hidden)) for k in "vue"}
    w |= {"eb": np.zeros(hidden), "a": random.normal(0, 0.1, hidden), "c": random.normal(0, 0.3, hidden), "b": np.zeros(1)}
    starts = np.cumsum(count) - count
    weight = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = _forward(w, x, count)
        error = (f["p"] - label) * weight
        d_pooled = np.repeat(error[:, None] * w["c"], count, axis=0)
        d_code = f["attention"][:, None] * d_pooled * (1 - f["code"] ** 2)
        pull = (d_pooled * f["code"]).sum(axis=1)
        d_raw = f["attention"] * (pull - np.repeat(np.add.reduceat(f["attention"] * pull, starts), count))
        d_mix = d_raw[:, None] * w["a"]
        grad = {
            "c": f["pooled"].T @ error, "b": error.sum(keepdims=True), "e": x.T @ d_code, "eb": d_code.sum(axis=0),
            "a": (f["hidden"] * f["gate"]).T @ d_raw,
            "v": x.T @ (d_mix * f["gate"] * (1 - f["hidden"] ** 2)), "u": x.T @ (d_mix * f["hidden"] * f["gate"] * (1 - f["gate"])),
        }
        for k, g in grad.items():
            g = g + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            w[k] = w[k] - 0.03 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return AttentionModel(mean, scale, w)


def learn_quality(docs: DataFrame, labels: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> AttentionModel | None:
    """Fit on at most ``per_label`` documents of each label, chosen by a hash of the id.

    ``labels`` holds ids and labels (default: ``docs`` itself).  The sample is chosen
    among ids alone, so no text is shuffled.  Passages are encoded by the tasks, and
    the features of all passages of the chosen documents reach the driver, which
    takes about as much memory as their texts.  Returns None if a label is missing.
    """

    @F.pandas_udf("struct<features: binary, passages: int>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for run in chunks_of(texts):
            features, count = encode_passages(run)
            for k, end in zip(count, np.cumsum(count)):
                rows.append((features[end - k : end].astype(np.float32).tobytes(), int(k)))
        return pd.DataFrame(rows, columns=["features", "passages"])

    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rated = (docs if labels is None else labels).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    known = cut_lineage(rated.dropna().distinct().join(texts.select("id"), "id", "left_semi"))
    good, bad = (known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_label) for value in (1, 0))
    # At most twice per_label ids, so the table may be broadcast.
    chosen = F.broadcast(cut_lineage(good.union(bad)))
    rows = texts.join(chosen, "id").select("id", "label", encode("text").alias("code")).dropDuplicates(["id", "label"]).select("label", "code.*").toPandas()
    if rows["label"].nunique() < 2:
        return None
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, FEATURES).astype(float)
    return fit(features, rows["passages"].to_numpy(), rows["label"].to_numpy(float))


def quality_score(model: AttentionModel | None, text: Column) -> Column:
    """Probability that a text is of good quality; null texts count as empty, and
    without a model every text gets 0.5."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.full(len(texts), 0.5))
        # Short runs keep the tables of pairs in the processor's cache.
        return pd.Series(np.concatenate([model.score(*encode_passages(run)) for run in chunks_of(texts, 200_000)] or [np.zeros(0)]))

    return score(text)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from the labels that aren't held out.

    Held out are the documents whose CRC-32 of the id leaves 2 on division by 4.
    A score of 0.7 or more predicts good quality.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    model = learn_quality(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
