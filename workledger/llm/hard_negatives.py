"""Hard negatives for training an encoder, from exact scores of all pairs.

An anchor's hard negatives are rows of other labels that score almost as high as
one of its positives.  Vectors hold whole numbers, and scores are inner products.

Scoring follows the method of the Four Russians.  Candidates are stored as bit
planes: the bits of one place value, eight dimensions to a byte.  For an anchor, a
table holds the sum of each of the 256 subsets of eight of its components, so a
byte of a plane looks up what eight dimensions add at that place value.  Doubling
and adding plane after plane gives the full score.
"""

from __future__ import annotations

import pickle
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.llm.vectors import is_finite, matrix, whole_steps
from workledger.session import cut_lineage
from workledger.sources.tables import read_table

SHARD_ROWS = 16_384
BLOCK_ANCHORS = 4_096
# So many scores are held at a time: of these anchors, for these candidates.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 128, 2_048
LONG = np.iinfo(np.int64)


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes by place value (the sign's last), group of eight dimensions and row."""
    sign = max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length()
    return np.stack([np.packbits((vectors >> place & 1).astype(bool), axis=1, bitorder="little").T for place in range(sign + 1)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each subset of them (as a byte), the sum of each anchor's components."""
    grouped = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(grouped), 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + grouped[:, k, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products: a row for each anchor, a column for each candidate."""
    added = lambda plane: reduce(np.add, (table[members] for table, members in zip(sums, plane)))
    total = -added(planes[-1])
    for plane in planes[-2::-1]:
        total += total
        total += added(plane)
    return np.ascontiguousarray(total.T)


def exact_type(width: int, largest: int, other: int) -> type:
    """The narrowest type that holds every score exactly; beyond 64 bits, Python's own integers."""
    bound = width * largest * other
    return np.int32 if bound < 1 << 31 else np.int64 if bound < 1 << 63 else object


def best_columns(found: np.ndarray, allowed: np.ndarray, k: int):
    """Yield rows and columns of the ``k`` highest allowed scores of each row; the first column wins a tie."""
    lowest = -(1 << 200) if found.dtype == object else np.iinfo(found.dtype).min
    left = np.where(allowed, found, lowest)
    every = np.arange(len(found))
    for _ in range(min(k, found.shape[1])):
        at = left.argmax(axis=1)
        rows = every[(left[every, at] > lowest).astype(bool)]
        if not len(rows):
            return
        yield rows, at[rows]
        left[rows, at[rows]] = lowest


def in_blocks(rows: DataFrame, size: int, pack) -> DataFrame:
    """Pack rows (``vec_id``, ``label``, ``vector`` and more) into blocks of at most ``size``
    rows of neighbouring labels.  ``pack`` turns each block into the bytes of its ``content``."""

    def blocks(batches):
        held, n = [], 0

        def full():
            block = pd.concat(held).sort_values("vec_id")
            return pd.DataFrame([{"first_label": block["label"].min(), "last_label": block["label"].max(), "content": pickle.dumps(pack(block))}])

        for batch in batches:
            while len(batch):
                held.append(batch.iloc[: size - n])
                batch, n = batch.iloc[size - n :], n + len(held[-1])
                if n == size:
                    yield full()
                    held, n = [], 0
        if held:
            yield full()

    parts = -(-rows.count() // size) or 1
    dealt = rows.repartitionByRange(parts, "label", "vec_id").sortWithinPartitions("label", "vec_id")
    return cut_lineage(dealt.mapInPandas(blocks, "first_label long, last_label long, content binary"))


def _widest(column: pd.Series) -> int:
    return max(map(len, column), default=0)


def _candidates(block: pd.DataFrame) -> tuple:
    return block["vec_id"].to_numpy(), block["label"].to_numpy(), bit_planes(matrix(block["vector"], _widest(block["vector"])))


def _anchors(block: pd.DataFrame) -> tuple:
    known = list(block["positives"]) if "positives" in block else [[]] * len(block)
    return block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"], _widest(block["vector"])), known


def scored_blocks(pairs):
    """Score pairs of blocks piece by piece: the anchors' ids, labels and positives, the candidates' ids and labels, the scores."""
    for batch in pairs:
        for anchor_block, shard in zip(batch["anchors"], batch["shard"]):
            anchor_ids, anchor_labels, vectors, known = pickle.loads(anchor_block)
            ids, labels, planes = pickle.loads(shard)
            largest = max(abs(int(vectors.min(initial=0))), abs(int(vectors.max(initial=0))))
            kind = exact_type(vectors.shape[1], largest, 1 << len(planes) - 1)
            for a in range(0, len(anchor_ids), ANCHORS_AT_ONCE):
                some = slice(a, a + ANCHORS_AT_ONCE)
                sums = subset_sums(vectors[some].astype(kind))
                for c in range(0, len(ids), ROWS_AT_ONCE):
                    rows = slice(c, c + ROWS_AT_ONCE)
                    found = scores(planes[:, :, rows], sums)
                    yield anchor_ids[some], anchor_labels[some], known[some], ids[rows], labels[rows], np.clip(found, LONG.min, LONG.max) if kind is object else found


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, nearness: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels whose score lies between the two percentages
    of the positive's score.

    Both tables have ``vec_id``, ``label`` (both long) and ``vector`` (array of long);
    further columns are ignored.  Higher scores come first and ties go to the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without such rows has none.

    Rows with a null id, label, vector or component take no part.  A repeated id counts
    once, with its smallest label and vector.  Vectors of different length count as
    ending in zeros, and a score beyond the range of a long as that range's end.
    """
    whole = lambda table: (
        table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("r")).select("vec_id", "r.label", "r.vector")
    )
    low, high = nearness
    shards = in_blocks(whole(rows), SHARD_ROWS, _candidates).withColumnRenamed("content", "shard")
    asked = cut_lineage(whole(anchors))

    def same_label(pairs):
        for anchor_ids, anchor_labels, _, ids, labels, found in scored_blocks(pairs):
            allowed = (anchor_labels[:, None] == labels) & (anchor_ids[:, None] != ids)
            for anchor, at in best_columns(found, allowed, positives):
                yield pd.DataFrame({"anchor_id": anchor_ids[anchor], "vec_id": ids[at], "score": found[anchor, at].astype(np.int64)})

    def other_label(pairs):
        for anchor_ids, anchor_labels, known, ids, labels, found in scored_blocks(pairs):
            differs = anchor_labels[:, None] != labels
            for place in range(positives):
                with_one = np.array([a for a, k in enumerate(known) if len(k) > place], np.int64)
                ones = [known[a][place] for a in with_one]
                least, most = (np.array(x, found.dtype)[:, None] for x in ([-(-p["score"] * low // 100) for p in ones], [p["score"] * high // 100 for p in ones]))
                near = found[with_one]
                for anchor, at in best_columns(near, differs[with_one] & (near >= least) & (near <= most), negatives):
                    yield pd.DataFrame({
                        "anchor_id": anchor_ids[with_one[anchor]], "positive_id": [ones[a]["vec_id"] for a in anchor], "negative_id": ids[at],
                        "positive_score": [ones[a]["score"] for a in anchor], "negative_score": near[anchor, at].astype(np.int64),
                    })

    def against(blocks: DataFrame, meets) -> DataFrame:
        """Pairs of an anchor block and a shard; the anchors are a stated part of the rows."""
        left = blocks.select(F.col("first_label").alias("low"), F.col("last_label").alias("high"), F.col("content").alias("anchors"))
        return left.join(shards, meets).select("anchors", "shard")

    found = against(in_blocks(asked, BLOCK_ANCHORS, _anchors), F.expr("low <= last_label and high >= first_label")).mapInPandas(same_label, "anchor_id long, vec_id long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    known = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))), lambda p: F.struct(p["vec_id"].alias("vec_id"), p["score"].alias("score"))).alias("positives")
    )
    ready = cut_lineage(asked.join(known.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    near = against(in_blocks(ready, BLOCK_ANCHORS, _anchors), F.expr("not (low = high and first_label = last_label and low = first_label)")).mapInPandas(
        other_label, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    nearest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding among all others.

    Components count as floor(256 * x).  Every seventh label is shifted by one, as
    labels that were assigned wrongly would be.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, base, "embeddings").where(is_finite("embedding")).select("vec_id", label.alias("label"), whole_steps("embedding", 256).alias("vector"))
    return hard_negatives(rows, rows.where("vec_id % 50 = 0"))
