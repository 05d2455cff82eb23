"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target number of words and so a mean number of copies for each of its
documents, mostly not a whole number. The fractions are rounded in pairs: a random amount of
words moves between two documents until one of them is settled at a whole number of copies, and
the other meets the next document. So each document keeps its mean number of copies, while the
words that a source gives stay put. Blocks of documents are rounded in parallel; each leaves at
most one unsettled document, and these are rounded in turn, up a tree of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import sequential_ids
from ..session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a block, and blocks whose unsettled documents form a block of the next level.
BLOCK, FAN_IN = 2_000, 1_000


def word_count(text: str) -> F.Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """One row per source: source, source_size, documents, target.

    Sources in code point order, NULL last, take the weights in turn and share the size of the
    whole table by them. A target stops at ``most_copies`` times its source's size; what that
    leaves over goes to the other sources by weight, until no target is above its limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("documents")).checkpoint()
    named = sequential_ids(sources.where("source IS NOT NULL"), ["source"], "place", start=0)
    unnamed = sources.where("source IS NULL").withColumn(
        "place", F.lit(sources.where("source IS NOT NULL").count()))
    turn = F.get(F.array(*map(F.lit, weights)), F.pmod("place", F.lit(len(weights))).cast("int"))
    weighed = named.unionByName(unnamed).withColumn("weight", turn.cast("double")).checkpoint()

    limit = F.col("source_size") * float(most_copies)
    level = 0.0  # words for each unit of weight
    while True:
        # Sources that reach their limit at this level keep it; the others share the rest.
        full = F.col("weight") * level >= limit
        total, taken, open_weight = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = ((total or 0) - (taken or 0)) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return weighed.select("source", "source_size", "documents", "place", F.least(
        limit, F.col("weight") * level).alias("target"))


def settle(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Round the fractional copies of one block until at most one document is unsettled.

    Large documents go first, so that a small one tends to remain. In a source's only block
    (``blocks`` is 1) the one that remains is rounded to the nearer whole number, and while the source is
    further from its target than a document would take it, that document is rounded the other way.
    """
    rows = rows.sort_values(["mass", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
    part, mass = rows["part"].to_numpy(copy=True), rows["mass"].to_numpy()
    key = [seed, int(rows["place"].iloc[0]), int(rows["block"].iloc[0]), len(rows)]
    chance = np.random.default_rng(key).random(len(rows))
    fractional = np.flatnonzero((part > 0) & (part < 1))
    free = None
    for i in fractional:
        if mass[i] == 0:
            part[i] = float(chance[i] < part[i])
        elif free is None:
            free = i
        else:
            a, b = free, i
            up = min((1 - part[a]) * mass[a], part[b] * mass[b])  # words that can move from b to a
            down = min(part[a] * mass[a], (1 - part[b]) * mass[b])
            gain = up if chance[i] * (up + down) < down else -down
            part[a], part[b] = part[a] + gain / mass[a], part[b] - gain / mass[b]
            for x in (a, b):
                if min(part[x], 1 - part[x]) < 1e-9:
                    part[x] = round(part[x])
            free = next((x for x in (a, b) if 0 < part[x] < 1), None)
    if free is not None and rows["blocks"].iloc[0] == 1:
        missing = part[free] * mass[free]
        part[free] = float(part[free] >= 0.5)
        missing -= part[free] * mass[free]
        for i in fractional:
            step = mass[i] if part[i] == 0 else -mass[i]
            if abs(missing - step) < abs(missing):
                part[i], missing = 1 - part[i], missing - step
    return rows.assign(part=part)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3,
                seed: int = 1) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    ``size`` counts words (NULL text: 0), ``target`` is the source's share of the mix in words and
    ``taken`` = copies × size. A source's taken words differ from its target by at most half
    of one document; none is taken more than ``most_copies`` times. The same table gives the same
    mix. Rows alike in doc_id, source and size are settled together and stay separate rows.
    """
    checkpoint_dir(documents.sparkSession)
    sized = documents.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    targets = source_targets(sized, weights, most_copies).checkpoint()
    copies = F.when(F.col("source_size") > 0, F.least(
        F.col("target") / F.col("source_size"), F.lit(float(most_copies)))).otherwise(0.0)
    blocks = F.ceil(F.col("documents") / BLOCK)
    rows = (sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
            .join(targets.withColumnRenamed("source", "__source"),
                  F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
            .withColumns({"whole": F.floor(copies), "part": copies - F.floor(copies),
                          "mass": (F.col("size") * F.col("rows")).cast("double"),
                          "block": F.pmod(F.xxhash64("doc_id"), blocks), "blocks": blocks}))
    left = targets.agg(F.max(blocks)).first()[0] or 1
    kind = rows.schema
    settled = []
    while True:
        done = rows.groupBy("place", "block").applyInPandas(lambda block: settle(block, seed), kind).checkpoint()
        if left == 1:
            break
        settled.append(done.where("part IN (0, 1)"))
        rows = done.where("part NOT IN (0, 1)").withColumns({
            "block": F.floor(F.col("block") / FAN_IN), "blocks": F.ceil(F.col("blocks") / FAN_IN)})
        left = -(-left // FAN_IN)
    for level in settled:
        done = done.unionByName(level)
    taken = (F.col("whole") + F.col("part")).cast("int")
    return (done.withColumn("copies", taken).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))


def apply_mix(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every row as many times as ``mix_sources`` takes it, columns unchanged."""
    keys = ["doc_id", "source", "size"]
    copies = mix_sources(documents, **options).where("copies > 0").groupBy(*keys).agg(
        F.first("copies").alias("copies")).select(*(F.col(k).alias(f"__{k}") for k in keys), "copies")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"__own_{k}" if k == "size" else k).eqNullSafe(F.col(f"__{k}"))
    return (documents.withColumn("__own_size", word_count("text")).join(copies.withColumnRenamed("copies", "__copies"), same)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*documents.columns))
