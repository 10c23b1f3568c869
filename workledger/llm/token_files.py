"""Token-id files compressed with a grammar.

Each shard holds the ids of a range of documents.  Pairs of neighbouring ids
that occur often are replaced by new symbols, again and again (Re-Pair); the
shard keeps the rules, how many ids every symbol stands for, and the remaining
symbols.  Pairs never cross the end of a document, so a document, or a part of
one, is decoded without the rest of the shard.

A token table is a folder of Parquet files with a row for each block of a shard:

========== ======================================================================
shard      number of the shard; shards follow each other in ascending doc_id
block      number of the block in its shard
doc_ids    the documents' ids, little-endian signed 64 bits; null ids come first
known      a byte for each document: 1 if its id isn't null
sizes      symbols of each document, unsigned 32 bits
symbols    all symbols, unsigned 16 or 32 bits
left,right the two symbols of each rule, as ``symbols``; rule k defines symbol first_rule + k
lengths    ids that each rule stands for, unsigned 32 bits
first_rule the first symbol that isn't an id
width      bytes of a symbol
n_tokens   ids in the block
========== ======================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.llm.letters import chunks_of
from workledger.llm.tokens import piece_encoder, tokenizer_path
from workledger.session import new_work_path
from workledger.sources.tables import read_table

END_ID = 2
MIN_PAIR_COUNT = 16
BLOCK_CHARACTERS = 3_000_000
BLOCK_SCHEMA = (
    "shard int, block int, doc_ids binary, known binary, sizes binary, symbols binary, left binary, right binary, "
    "lengths binary, first_rule int, width int, n_tokens long"
)


@dataclass
class Grammar:
    """Symbols with the rules that expand them."""

    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    first_rule: int

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        symbols = symbols.astype(np.uint32)
        while len(rules := np.flatnonzero(symbols >= self.first_rule)):
            width = np.ones(len(symbols), np.int64)
            width[rules] = 2
            at = np.cumsum(width) - width
            wider = np.empty(len(symbols) + len(rules), np.uint32)
            wider[at] = symbols
            rule = symbols[rules] - self.first_rule
            wider[at[rules]], wider[at[rules] + 1] = self.left[rule], self.right[rule]
            symbols = wider
        return symbols

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        size = np.ones(len(symbols), np.int64)
        rules = symbols >= self.first_rule
        size[rules] = self.lengths[symbols[rules].astype(np.int64) - self.first_rule]
        return size

    def slice(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of what ``symbols`` stand for, expanding only the symbols that hold them."""
        ends = np.cumsum(self.sizes(symbols))
        first = int(np.searchsorted(ends, start, "right"))
        last = int(np.searchsorted(ends, stop, "left")) + 1
        before = int(ends[first - 1]) if first else 0
        return self.expand(symbols[first:last])[start - before : stop - before]


def compress(ids: np.ndarray, doc_ends: np.ndarray, first_rule: int, min_count: int = MIN_PAIR_COUNT) -> tuple[Grammar, np.ndarray]:
    """Build the grammar of ``ids``; also returns the symbols' document ends.

    Each round replaces the pairs that occur at least ``min_count`` times, until none
    is left or all symbols of 16 bits (32 with a large vocabulary) are taken; a round
    takes up to half of the free ones, for the most frequent pairs.  Where chosen pairs
    overlap, the leftmost goes first.  ``doc_ends`` are ascending positions behind each
    document's last id.
    """
    symbols, ends = ids.astype(np.uint32), doc_ends.astype(np.int64)
    limit = 1 << 16 if first_rule < 1 << 16 else 1 << 31
    left = right = np.zeros(0, np.uint32)
    lengths = np.zeros(0, np.uint32)
    # Pairs are counted by a hash first: most are rare, and only the others need exact counts.
    mix = lambda x: (x * x.dtype.type(0x9E3779B1)).astype(np.uint32) >> np.uint32(12)
    while len(symbols) > 1 and (free := limit - first_rule - len(left)):
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:] if limit > 1 << 16 else symbols[:-1] << np.uint32(16) | symbols[1:]
        hashes = mix(pairs)
        maybe = np.bincount(hashes, minlength=1 << 20) >= min_count
        inside = maybe[hashes]
        inside[ends[(ends > 0) & (ends < len(symbols))] - 1] = False
        places = np.flatnonzero(inside)
        ordered = np.sort(pairs[places])
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        counts = np.diff(np.concatenate([starts, [len(ordered)]]))
        often = np.flatnonzero(counts >= min_count)
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[: -(-free // 2)]]
        chosen = np.sort(ordered[starts[often]])
        maybe = np.zeros(1 << 20, bool)
        maybe[mix(chosen)] = True
        places = places[maybe[hashes[places]]]
        rule = np.minimum(np.searchsorted(chosen, pairs[places]), len(chosen) - 1)
        exact = chosen[rule] == pairs[places]
        places, rule = places[exact], rule[exact]
        # In a run of places that follow each other, every second one is free.
        new_run = np.concatenate([[True], np.diff(places) > 1])
        since = np.arange(len(places)) - np.maximum.accumulate(np.where(new_run, np.arange(len(places)), 0))
        places, rule = places[since % 2 == 0], rule[since % 2 == 0]
        shift = np.uint64(32) if limit > 1 << 16 else np.uint32(16)
        a, b = (chosen >> shift).astype(np.uint32), (chosen & chosen.dtype.type((1 << int(shift)) - 1)).astype(np.uint32)
        size = lambda s: np.where(s >= first_rule, np.append(lengths, 1)[np.where(s >= first_rule, s.astype(np.int64) - first_rule, -1)], 1)
        symbols[places] = first_rule + len(left) + rule
        lengths = np.concatenate([lengths, size(a) + size(b)]).astype(np.uint32)
        left, right = np.concatenate([left, a]), np.concatenate([right, b])
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        ends = ends - np.searchsorted(places + 1, ends, "left")
        symbols = symbols[keep]
    return Grammar(symbols, left, right, lengths, first_rule), ends


def write_token_table(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts (null as empty), end each with ``end_id``, and write them as a
    token table in ascending ``doc_id`` order, nulls first; repeated ids stay apart."""
    from pyspark import TaskContext

    tokenizer = tokenizer_path(tokenizer)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, block = piece_encoder(tokenizer), 0
        first_rule = max(len(encoder.byte_length), end_id + 1)
        dtype = np.uint16 if first_rule < 1 << 16 else np.uint32
        for batch in batches:
            at = 0
            for texts in chunks_of(batch["text"], BLOCK_CHARACTERS):
                ids, sizes = encoder.encode(texts)
                ends = np.cumsum(sizes + 1)
                with_ends = np.empty(int(ends[-1]), np.uint32)
                is_end = np.zeros(len(with_ends), bool)
                is_end[ends - 1] = True
                with_ends[is_end], with_ends[~is_end] = end_id, ids
                grammar, borders = compress(with_ends, ends, first_rule)
                rows = slice(at, at + len(texts))
                yield pd.DataFrame([{
                    "shard": TaskContext.get().partitionId(), "block": block,
                    "doc_ids": batch["doc_id"].to_numpy("<i8")[rows].tobytes(), "known": batch["known"].to_numpy(np.uint8)[rows].tobytes(),
                    "sizes": np.diff(borders, prepend=0).astype("<u4").tobytes(),
                    **{k: getattr(grammar, k).astype(dtype).tobytes() for k in ("symbols", "left", "right")},
                    "lengths": grammar.lengths.astype("<u4").tobytes(), "first_rule": first_rule,
                    "width": np.dtype(dtype).itemsize, "n_tokens": len(with_ends),
                }])
                at, block = at + len(texts), block + 1

    ranged = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ranged.repartitionByRange(partitions, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    # Pandas would turn an integer column with nulls into floats.
    known = ordered.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("known"), "text")
    known.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def stored_block(row) -> tuple[Grammar, np.ndarray]:
    """The grammar of a stored block, with its symbols, and where each document's symbols end."""
    dtype = np.uint16 if row["width"] == 2 else np.uint32
    symbols, left, right = (np.frombuffer(row[k], dtype) for k in ("symbols", "left", "right"))
    grammar = Grammar(symbols, left, right, np.frombuffer(row["lengths"], "<u4"), int(row["first_rule"]))
    return grammar, np.cumsum(np.frombuffer(row["sizes"], "<u4").astype(np.int64))


def document_range(row, number: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block's document ``number`` (from 0), without decoding the rest."""
    grammar, ends = stored_block(row)
    return grammar.slice(grammar.symbols[ends[number - 1] if number else 0 : ends[number]], start, stop)


def block_documents(row) -> Iterator[tuple[int | None, np.ndarray]]:
    """Every document of a stored block: its id and its ids of tokens."""
    grammar, ends = stored_block(row)
    ids = grammar.expand(grammar.symbols)
    token_ends = np.concatenate([[0], np.cumsum(grammar.sizes(grammar.symbols))])[ends]
    begin = 0
    for doc, known, end in zip(np.frombuffer(row["doc_ids"], "<i8").tolist(), row["known"], token_ends.tolist()):
        yield (doc if known else None), ids[begin:end]
        begin = end


def read_token_table(spark: SparkSession, path: str, describe, schema: str) -> DataFrame:
    """Decode a token table and return ``describe(ids)``, a tuple, for each document.

    The result has ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and the columns that ``schema`` gives to ``describe``'s values.
    """
    blocks = spark.read.parquet(path)
    names = [c.strip().split()[0] for c in schema.split(",")]
    # One small row for each shard, then for each block within its shard.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("shard")) - F.col("n"))
    order = Window.partitionBy("shard").orderBy("block")
    starts = blocks.select("shard", "block", (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("inside")).join(shards, "shard")

    def decode(batches):
        for batch in batches:
            for _, row in batch.iterrows():
                found, start = [], int(row["start"])
                for doc, ids in block_documents(row):
                    found.append((doc, start, len(ids), *describe(ids)))
                    start += len(ids)
                yield pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", *names]).astype({"doc_id": "Int64"})

    placed = blocks.join(starts.select("shard", "block", (F.col("before") + F.col("inside")).alias("start")), ["shard", "block"])
    return placed.mapInPandas(decode, f"doc_id long, start long, n_tokens long, {schema}")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as a token table and describe each from the files read back."""
    path = new_work_path(spark, "tokens")
    write_token_table(read_table(spark, base, "documents"), path)
    return read_token_table(spark, path, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")
