"""One-to-one matching by shared items, best over all pairs together.

Seekers want items and holders have them; a pair's fit is the number of wanted items
that the holder has.  A task matches a group of seekers with a group of holders so
that the sum of fits is the greatest possible.  Only holders that are matched in their
own group can be matched among all, so groups of holders are reduced to those, put
together and matched again, until one group is left: the result is exact for up to
``GROUP_SEEKERS`` seekers and any number of holders.

More seekers are dealt into blocks, each with its share of the holders.  Pairs then move
to new blocks together and are matched anew, which never lowers the sum, until a round
adds less than a thousandth.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.session import cut_lineage

GROUP_SEEKERS = 1_024
GROUP_HOLDERS = 8_192
LEAST_GAIN = 0.001


def best_columns(gain: np.ndarray) -> np.ndarray:
    """The column of each row in the matching with the greatest sum; there must be as many columns as rows.

    Rows are added one by one along the cheapest path of changes to those before.  Only
    matched columns have a price, so a path passes through those, and of all free ones
    each row needs only its best: a step costs as much as there are matched rows.
    """
    rows, columns = gain.shape
    gain = gain.astype(np.int32)
    # The gains of the free columns; a taken one falls below all others.
    open_gain = gain.copy()
    row_price, column_price = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    column_of = np.full(rows, -1)
    far = np.iinfo(np.int64).max // 4
    for added in range(rows):
        # Matched columns go by their rows.
        matched, price = column_of[:added], column_price[:added]
        distance, source = np.full(added, far), np.full(added, -1)
        open_distance = distance.copy()
        row, reached, passed = added, 0, []
        nearest_free, free_source = (far, columns), added
        while True:
            base = reached - row_price[row]
            free = int(open_gain[row].argmax())
            if (base - open_gain[row, free], free) < nearest_free:
                nearest_free, free_source = (base - open_gain[row, free], free), row
            through = base - gain[row, matched] - price
            nearer = through < open_distance
            nearer[passed] = False
            distance[nearer], open_distance[nearer], source[nearer] = through[nearer], through[nearer], row
            reached = open_distance.min(initial=far)
            # Of equally near columns, a free one ends the path.
            if nearest_free[0] <= reached:
                break
            nearest = np.flatnonzero(open_distance == reached)
            row = nearest[matched[nearest].argmin()]
            open_distance[row] = far
            passed.append(row)
        reached, column = nearest_free
        row_price[added] += reached
        row_price[passed] += reached - distance[passed]
        column_price[passed] -= reached - distance[passed]
        open_gain[:, column] = np.iinfo(np.int32).min
        # Each row on the path takes the column of the next; prices stay with their columns.
        row, cost = free_source, 0
        while True:
            column_of[row], column = column, column_of[row]
            column_price[row], cost = cost, column_price[row]
            if row == added:
                break
            row = source[row]
    return column_of


def _match_group(key, seekers: pd.DataFrame, holders: pd.DataFrame) -> pd.DataFrame:
    """The best pairs of one group: ``seeker``, ``holder``, ``fit``."""
    place = {item: k for k, item in enumerate(sorted({i for items in seekers["items"] for i in items}))}
    table = lambda column: np.array([np.bincount([place[i] for i in items if i in place], minlength=len(place)) for items in column], np.float32).reshape(len(column), len(place))
    fit = table(seekers["items"]) @ table(holders["items"]).T
    at = {holder: k for k, holder in enumerate(holders["id"])}
    for k, barred in enumerate(seekers["barred"]):
        fit[k, [at[b] for b in barred if b in at]] = 0
    chosen = best_columns(np.pad(fit, ((0, 0), (0, max(len(seekers) - len(holders), 0)))))
    pairs = np.flatnonzero(chosen < len(holders))
    found = pd.DataFrame({"seeker": seekers["id"].to_numpy()[pairs], "holder": holders["id"].to_numpy()[chosen[pairs]], "fit": fit[pairs, chosen[pairs]].astype(int)})
    return found[found["fit"] > 0]


def match_by_items(seekers: DataFrame, holders: DataFrame) -> DataFrame:
    """Pairs of a seeker and a holder with the greatest, or nearly greatest, sum of fits.

    ``seekers`` has ``id``, ``items`` (array of distinct strings) and ``barred`` (array of
    holder ids it can't be matched with); ``holders`` has ``id`` and ``items``.  Ids are
    long and unique.  Returns ``seeker``, ``holder`` and ``fit`` (at least 1); nobody is in
    two pairs, and who would add nothing is in none.
    """
    wanted = seekers.select(F.explode("items").alias("item")).distinct()
    useful = holders.select("id", F.explode("items").alias("item")).join(wanted, "item", "left_semi").groupBy("id").agg(F.collect_set("item").alias("items"))
    seekers, useful = cut_lineage(seekers.select("id", "items", "barred")), cut_lineage(useful)
    blocks, people = -(-seekers.count() // GROUP_SEEKERS) or 1, useful.count()
    pairs, total, turn = None, 0, 0
    while True:
        deal = lambda name, parts: F.pmod(F.xxhash64(name, F.lit(turn)), F.lit(parts)).cast("int")
        asked = cut_lineage(seekers.withColumn("block", deal("id", blocks)))
        left = useful.withColumn("block", deal("id", blocks))
        if pairs is not None:
            # A matched holder goes where its seeker goes.
            moved = pairs.join(asked.select(F.col("id").alias("seeker"), F.col("block").alias("with_seeker")), "seeker").select(F.col("holder").alias("id"), "with_seeker")
            left = left.join(moved, "id", "left").withColumn("block", F.coalesce("with_seeker", "block")).drop("with_seeker")
        remaining = people
        while True:
            # Each group keeps one holder a seeker at most, so their number falls to a quarter or less.
            parts = -(-remaining // (GROUP_HOLDERS * blocks)) or 1
            # A group is small but takes long to match, so groups get tasks by number and not by size.
            apart = lambda side: side.repartition(blocks * parts, "block", "part").groupBy("block", "part")
            copies = apart(asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
            groups = apart(left.withColumn("part", deal("id", parts)))
            found = cut_lineage(copies.cogroup(groups).applyInPandas(_match_group, "seeker long, holder long, fit int"))
            if parts == 1:
                break
            left, remaining = left.join(found.select(F.col("holder").alias("id")), "id", "left_semi"), found.count()
        gained = (found.agg(F.sum("fit")).first()[0] or 0) - total
        if blocks == 1 or pairs is not None and gained <= total * LEAST_GAIN:
            return found
        pairs, total, turn = found, total + gained, turn + 1
