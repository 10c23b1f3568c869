"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in a few bits are found through a popcount embedding:
each fingerprint is cut into 2-bit segments, and the number of ones in every
segment gives a point of a small integer grid.  The Manhattan distance of two
points never exceeds the bit distance of the fingerprints.  If the whole distance
is at most three, one half of the segments lies within distance one, so a range
join over neighbouring grid cells of either half meets every pair; the exact bit
distance then decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.columns import set_aside
from workledger.llm.components import spanning_edges
from workledger.operators.components import connected_components
from workledger.session import cut_lineage
from workledger.sources.tables import read_table

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SEED = 42
PAIRS_AT_ONCE = 2_000_000
PRINTS_PER_TASK = 200_000


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of one text: a bit is one if it is set in over half the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), SEED)
    shingles = zip(*(words[k:] for k in range(shingle_words)))
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in shingles), np.uint64, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text as a signed 64-bit number; zero for null or wordless texts.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return simhash(text)


def grid_cells(prints: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grid cells of one half of the segments: each print's own cell, and (as row
    index and cell) the cells one step up, in which prints at distance one lie.

    The counts of 16 segments, 0 to 2 each, are packed into two bits apiece.
    """
    part = (prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
    low, high = part & np.uint64(0x55555555), (part >> np.uint64(1)) & np.uint64(0x55555555)
    own = (low + high) | np.uint64(half << 32)
    rows, cells = [], []
    for k in range(16):
        room = np.flatnonzero((own >> np.uint64(2 * k)) & np.uint64(3) < 2)
        rows.append(room)
        cells.append(own[room] + np.uint64(1 << (2 * k)))
    return own, np.concatenate(rows), np.concatenate(cells)


def _meet(batches):
    """Rows that stand in the cells where they may meet others: a print's own cells
    (``home``) and the neighbouring ones it visits."""
    for batch in batches:
        prints, nodes = batch["print"].to_numpy().view(np.uint64), batch["node"].to_numpy()
        for half in (0, 1):
            own, rows, cells = grid_cells(prints, half)
            where = np.concatenate([np.arange(len(prints)), rows])
            yield pd.DataFrame({
                "cell": np.concatenate([own, cells]).view(np.int64),
                "home": np.arange(len(where)) < len(prints),
                "print": prints[where].view(np.int64),
                "node": nodes[where],
            })


def close_pairs(cells, homes, prints, max_bits: int):
    """Index pairs of rows that share a cell, at least one of them at home there,
    whose prints differ in at most ``max_bits`` bits.  Pairs are compared a few
    million at a time, so memory doesn't depend on how full a cell is."""
    order = np.lexsort((~homes, cells))
    cells, homes, prints = cells[order], homes[order], prints[order]
    first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    last_home = first + np.add.reduceat(homes.astype(np.int64), first)
    group = np.cumsum(np.concatenate([[False], cells[1:] != cells[:-1]]))
    # Every row meets the residents that stand before it in its cell.
    partners = np.minimum(np.arange(len(cells)), last_home[group]) - first[group]
    done = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < len(cells):
        to = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, "right")) - 1)
        right = np.repeat(np.arange(at, to), partners[at:to])
        left = np.arange(len(right)) - np.repeat(done[at:to] - done[at], partners[at:to]) + first[group[right]]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        if near.any():
            yield order[left[near]], order[right[near]]
        at = to


def linked_prints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges (``src``, ``dst``) that connect all distinct prints at most ``max_bits`` apart.

    ``prints`` has a row for each distinct ``print`` with its ``node`` id.  Each
    partition of the grid returns a spanning forest of the links it finds, so
    dense groups cost a row per member and lose no connection.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid covers bit distances up to 3")

    def link(batches):
        rows = list(batches)
        if not rows:
            return
        rows = pd.concat(rows, ignore_index=True)
        nodes = rows["node"].to_numpy()
        forest = np.zeros((2, 0), np.int64)
        for left, right in close_pairs(rows["cell"].to_numpy(), rows["home"].to_numpy(), rows["print"].to_numpy().view(np.uint64), max_bits):
            forest = spanning_edges(np.concatenate([forest, [nodes[left], nodes[right]]], axis=1))
        yield pd.DataFrame({"src": forest[0], "dst": forest[1]})

    met = prints.mapInPandas(_meet, "cell long, home boolean, print long, node long")
    # A task holds its cells in memory, so their number follows the number of prints.
    partitions = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), prints.count() // PRINTS_PER_TASK + 1)
    return met.repartition(partitions, "cell").mapInPandas(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``print``, ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; a group is everything reachable over links and is named by its smallest
    id.  Documents without words share the fingerprint zero.  Repeated ids give
    repeated rows; a row without an id belongs to the group of its fingerprint
    and gives no name to it (null if no other member has an id).
    """
    marked = cut_lineage(docs.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("print")))
    prints = cut_lineage(marked.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")))
    groups = connected_components(linked_prints(prints, max_bits))
    named = prints.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "print", "left").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Repeated rows of one id count as one document.  Rows without an id are kept.
    Other columns may have any name.
    """
    docs, named = set_aside(docs, "doc_id", "text")
    found = near_duplicates(docs, shingle_words, max_bits)
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    kept = docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
    identified = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named(identified.unionByName(kept.where("doc_id is null")))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
