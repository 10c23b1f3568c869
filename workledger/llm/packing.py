"""Packing documents into training batches with little padding.

Sequences are padded to the upper bound of their length bucket.  Dynamic
programming over the histogram of all lengths finds the bucket bounds with the
least padding, and every bucket's batches hold as many sequences as the token
budget allows at its padded length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.llm.letters import chunks_of
from workledger.llm.tokens import piece_encoder, tokenizer_path
from workledger.session import cut_lineage, new_work_path
from workledger.sources.tables import read_table

MAX_LENGTH = 2048
BUCKETS = 12
BATCH_TOKENS = 65_536
# A slice is sorted in one task; at the longest pieces it holds some 80 MB of token ids.
ROWS_PER_SLICE = 10_000


def token_pieces(docs: DataFrame, tokenizer: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Encode each document's whole text and cut it into pieces of ``max_length`` tokens and a rest.

    Returns ``doc_id``, ``start`` (the piece's first token in the document), ``length``
    and ``token_ids``.  A text that is null or empty has one piece without tokens.
    """

    def encode(batches):
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            at, doc_ids = 0, batch.column("doc_id")
            for texts in chunks_of(batch.column("text").to_pylist()):
                ids, sizes = encoder.encode(texts)
                pieces = np.maximum(-(-sizes // max_length), 1)
                doc = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * max_length
                length = np.minimum(sizes[doc] - start, max_length)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns = [doc_ids.take(pa.array(at + doc)), pa.array(start), pa.array(length.astype(np.int32)), pa.ListArray.from_arrays(ends, ids.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "token_ids"])
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, start long, length int, token_ids array<int>")


def best_bounds(histogram: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets that minimise the total padding.

    ``histogram[n]`` counts the sequences of length ``n``.  The last bound is the
    longest length that occurs; there are no bounds if nothing occurs.
    """
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    count = np.concatenate([[0], np.cumsum(histogram[lengths])]).astype(float)
    # Padded tokens of a bucket over lengths i..j-1 are (count[j] - count[i]) * lengths[j-1];
    # minimising them minimises padding, as the real tokens are fixed.
    cost = np.full(len(lengths) + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, len(lengths))):
        options = cost[None, :-1] + (count[1:, None] - count[None, :-1]) * lengths[:, None]
        options[np.triu_indices(len(lengths), 1)] = np.inf
        choices.append(options.argmin(axis=1))
        cost = np.concatenate([[np.inf], options.min(axis=1)])
    bounds, end = [], len(lengths)
    for choice in reversed(choices):
        bounds.append(int(lengths[end - 1]))
        end = int(choice[end - 1])
    return bounds[::-1]


def lay_out(pieces: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Give each piece its place in a batch.

    ``pieces`` is a stored table with ``doc_id``, ``start``, ``length`` and any other
    columns.  Adds ``padded_length``, ``batch`` (number within the padded length) and
    ``slot`` (place in the batch), all null for a piece without tokens.  Repeated rows
    are packed as often as they occur.
    """
    lengths = {length: n for length, n in pieces.where("length > 0").groupBy("length").count().collect()}
    histogram = np.zeros(max(lengths, default=0) + 1, np.int64)
    histogram[list(lengths)] = list(lengths.values())
    bounds = best_bounds(histogram, buckets)
    empty = pieces.where("length <= 0 or length is null").withColumns({"length": F.lit(0), "padded_length": F.lit(None).cast("int"), "batch": F.lit(None).cast("long"), "slot": F.lit(None).cast("int")})
    if not bounds:
        return empty
    padded = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("length")), 1)
    # Rows are numbered in slices of each bucket, and a slice's first number is the
    # size of the slices before it, so no task numbers a whole bucket.
    slices = int(histogram.sum()) // ROWS_PER_SLICE + 1
    dealt = lambda table: table.where("length > 0").withColumn("_order", F.xxhash64("doc_id", "start")).withColumn("padded_length", padded).withColumn(
        "_slice", F.pmod("_order", F.lit(slices)).cast("int")
    )
    before = Window.partitionBy("padded_length").orderBy("_slice")
    counted = dealt(pieces.select("doc_id", "start", "length")).groupBy("padded_length", "_slice").agg(F.count("*").alias("_n"))
    offsets = counted.withColumn("_before", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    within = Window.partitionBy("padded_length", "_slice").orderBy("_order", "doc_id", "start")
    numbered = dealt(pieces).withColumn("_row", F.row_number().over(within) - 1).join(offsets, ["padded_length", "_slice"])
    row, room = F.col("_before") + F.col("_row"), F.floor(F.greatest(F.lit(batch_tokens) / F.col("padded_length"), F.lit(1.0)))
    placed = numbered.withColumn("batch", F.floor(row / room)).withColumn("slot", (row % room).cast("int"))
    return placed.select(*empty.columns).unionByName(empty)


def pack(sequences: DataFrame, max_length: int = MAX_LENGTH, **layout) -> DataFrame:
    """Lay out documents of which only the sizes are known (``doc_id``, ``n_tokens``).

    Documents over ``max_length`` tokens are cut into pieces of that length and a
    rest.  Returns ``doc_id``, ``start``, ``length`` and the columns of :func:`lay_out`.
    """
    pieces = sequences.select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0), F.greatest((F.col("n_tokens") - 1), F.lit(0)), F.lit(max_length))).alias("start"))
    length = F.least(F.col("n_tokens") - F.col("start"), F.lit(max_length)).cast("int")
    return lay_out(cut_lineage(pieces.select("doc_id", F.col("start").cast("long").alias("start"), length.alias("length"))), **layout)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_length: int = MAX_LENGTH, **layout) -> DataFrame:
    """Lay all documents (``doc_id``, ``text``) out in batches, with their token ids.

    Returns a row for each piece of a document: ``doc_id``, ``start``, ``length``,
    ``token_ids`` and the columns of :func:`lay_out`.  A document without tokens has
    one row with length 0 and no batch; further columns of ``docs`` are ignored.  The
    encoded pieces are stored once, so texts are neither encoded nor moved again.
    """
    path = new_work_path(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer_path(tokenizer), max_length).write.parquet(path)
    return lay_out(docs.sparkSession.read.parquet(path), **layout)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in training batches."""
    return pack_documents(read_table(spark, base, "documents"))
