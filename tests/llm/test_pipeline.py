"""The corpus pipeline over invented documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import SCHEMA, odd_rows, prose
from workledger.llm.tokens import PieceEncoder, tokenizer_path


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_columns_and_clean_documents(spark, tmp_path, empty):
    clean = [(k, prose("en", 80, k), "en", "ab"[k % 2], 0) for k in range(100, 140)]
    copies = [(k, clean[0][1] + " again", "en", "a", 0) for k in range(200, 220)]
    docs = spark.createDataFrame([] if empty else clean + copies + odd_rows(), SCHEMA)
    for name in ("_id", "_gone", "mix", "_plan", "dropped_lines", "a.b"):
        docs = docs.withColumn(name, F.lit(1))
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = docs
        assert name == "packing" or docs.columns == columns
    if not empty:
        kept = {r.doc_id: r.text for r in seen["near-duplicates"].collect()}
        assert {k for k, *_ in clean} <= set(kept)
        # One copy differs from the original by a word; the others repeat it and lost their line.
        assert sum(bool(kept.get(k)) for k, *_ in copies) <= 1 and list(kept.values()).count("") <= 1
        assert not {1, 2, 3, 4} & {r.doc_id for r in seen["language"].collect()}
        assert seen["packing"].count() >= seen["source mix"].count() > 0


def test_texts_can_be_rebuilt_from_the_batches(spark, tmp_path):
    clean = {k: prose("en", 80 + 50 * (k % 60), k) for k in range(100, 160)}
    docs = spark.createDataFrame([(k, text, "en", "ab"[k % 2], 0) for k, text in clean.items()] + odd_rows(), SCHEMA)
    docs.withColumns({name: F.lit(1) for name in ("_id", "mix", "a.b")}).write.parquet(str(tmp_path / "documents.parquet"))
    pieces, slots = {}, set()
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert len(r.token_ids) == r.length and (r.length == 0 or r.length <= r.padded_length)
        assert r.length == 0 or (r.padded_length, r.batch, r.slot) not in slots
        slots.add((r.padded_length, r.batch, r.slot))
        assert pieces.setdefault(r.doc_id, {}).setdefault(r.start, r.token_ids) == r.token_ids
    tokenizer = PieceEncoder(tokenizer_path()).tokenizer
    rebuilt = {k: tokenizer.decode(sum((parts[at] for at in sorted(parts)), []), skip_special_tokens=False) for k, parts in pieces.items()}
    # The mix may leave documents out, but those it takes are whole.
    assert len(clean.keys() & rebuilt.keys()) > 30 and all(rebuilt[k] == clean[k] for k in clean.keys() & rebuilt.keys())
