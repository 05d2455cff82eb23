"""Near-duplicate documents by consistent weighted sampling.

Documents are weighted sets of word shingles: a shingle counts as often as it occurs, and less if
a large share of all documents has it. Improved consistent weighted sampling draws samples
from such a set so that two sets draw the same one with a chance equal to their weighted Jaccard
similarity. Documents that agree in a band of samples are candidates, and each candidate pair is
verified on the whole sets. Two documents are also alike when they are similar with all shingles weighing
the same: where a text has many edited copies, what the copies share is common and their edits are rare.

Copies are never expanded into pairs. Texts with the same words are one text from the start. In a
bucket of candidates every text is first compared with two of them only; then, where a bucket
still holds texts of different groups, with one in their middle, and at last a join on the rarest
shingles finds the links that are missing.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpoint_dir
from .batches import in_small_batches

SHINGLE_WORDS, THRESHOLD = 5, 0.8
#: Pairs as similar as the threshold agree in at least one band with a chance of 0.9998.
BANDS, BAND_SAMPLES = 12, 3
#: Shingles in more than this share of all documents weigh less, down to half.
COMMON_SHARE = 0.01
#: Cells in each of the two rows of the table that counts documents, and slices in which tables are added up. Documents of
#: 10,000 shingles on average still fill a cell by chance with only half of the share above.
CELL_BITS, SLICE_BITS = 21, 4
CELL_MULTIPLIERS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Sums of weights may differ by this share, depending on their order.
ROUNDING = 1e-9
#: A hash is soon found anew, and workers keep the remembered ones for all that they do later.
REMEMBERED_WORDS = 50_000
#: Numbers of 64 bits that sketch a text's common shingles, and as many for its other ones.
SKETCH = 4
#: Hashes that a task holds while it counts or weighs shingles, and cells it holds while it draws samples.
COUNTED_AT_ONCE, WEIGHED_AT_ONCE, DRAWN_AT_ONCE = 1 << 22, 1 << 18, 1 << 14

words_of = re.compile(r"\w+").findall


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = zlib.crc32(word.encode("utf-8", "replace"))
        return value


word_hashes = WordHashes()


def shingles(words: list[str]) -> np.ndarray:
    """64-bit hashes of all runs of five words; a shorter text is one run."""
    hashes = np.fromiter(map(word_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - width + 1 if words else 0, dtype=np.uint64)
    for i in range(width):
        total = (total ^ hashes[i:i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def sketch(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A bit for each cell of shingles, set where their number is odd; common shingles have cells of their own.

    What two sets share cancels out, so they differ in at least as many shingles as their sketches in bits.
    """
    places = (own % np.uint64(64 * SKETCH)).astype(np.int64) + 64 * SKETCH * common
    return np.packbits(np.bincount(places, minlength=128 * SKETCH) % 2 == 1).view(np.int64)


def cells(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of shingles in the two rows of the count table."""
    return tuple(((own * np.uint64(odd)) >> np.uint64(64 - CELL_BITS)).view(np.int64) for odd in CELL_MULTIPLIERS)


def common_shingles(documents: DataFrame) -> tuple[dict[int, float], dict[int, float]]:
    """Weights of the cells that more than ``COMMON_SHARE`` of all documents meet, for each row of the count table.

    Every task counts its documents in one table of fixed size: a shingle has a cell in each of two rows, and the smaller
    count is its own, give or take the few shingles that share both cells. The tables add up whatever the partitioning.
    Only cells of common shingles come to the driver, at most 100 for each shingle of an average document.
    """
    total = documents.count()
    size = 1 << (CELL_BITS - SLICE_BITS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((2, 1 << CELL_BITS), dtype=np.int32)
        waiting: list[np.ndarray] = []

        def add() -> None:
            for row, places in zip(table, cells(np.concatenate([np.zeros(0, dtype=np.uint64), *waiting]))):
                row += np.bincount(places, minlength=len(row)).astype(np.int32)

        held = 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(np.unique(shingles(words_of(text.lower()))))
                held += len(waiting[-1])
                if held >= COUNTED_AT_ONCE:
                    add()
                    waiting, held = [], 0
        add()
        slices = table.reshape(-1, size)
        used = np.flatnonzero(slices.any(axis=1))
        yield pd.DataFrame({"slice": used, "counts": [zlib.compress(slices[i].tobytes(), 1) for i in used]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in batch.itertuples(index=False):
                sums[i] = sums.get(i, 0) + np.frombuffer(zlib.decompress(counts), dtype=np.int32).astype(np.int64)
        for i, counts in sums.items():
            places = np.flatnonzero(counts > total * COMMON_SHARE)
            yield pd.DataFrame({"cell": i * size + places, "n": counts[places]})

    found = (documents.where("text IS NOT NULL").select("text").mapInPandas(count, "slice int, counts binary")
             .repartition("slice").mapInPandas(add_up, "cell bigint, n bigint").toArrow().to_pydict())
    full = np.log(1 + 1 / COMMON_SHARE)
    weights = ({}, {})
    for cell, n in zip(found["cell"], found["n"]):
        weights[cell >> CELL_BITS][cell % (1 << CELL_BITS)] = max(0.5, min(1.0, np.log(1 + total / n) / full))
    return weights


class Weigher:
    """Turns the words of a text into its set of shingles, how often each occurs, and what each weighs."""

    def __init__(self, common: tuple[dict[int, float], dict[int, float]]):
        self.common = [np.array(sorted(row), dtype=np.int64) for row in common]
        self.weights = [np.array([row[cell] for cell in sorted(row)]) for row in common]

    def weigh(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own, times = np.unique(shingles(words), return_counts=True)
        times = times.astype(float)
        if not all(map(len, self.common)):
            return own, times, times
        weights = np.zeros(len(own))
        for common, row, places in zip(self.common, self.weights, cells(own)):
            place = np.minimum(np.searchsorted(common, places), len(common) - 1)
            weights = np.maximum(weights, np.where(common[place] == places, row[place], 1.0))
        return own, times, times * weights


@lru_cache(maxsize=1)
def draws() -> tuple[np.ndarray, ...]:
    """Random r, log c and β of the sampling scheme, and a multiplier for each sample.

    A shingle's multiplied hash picks its row, so all documents see the same random numbers.
    """
    random = np.random.default_rng(5)
    r, c = random.gamma(2, 1, 1 << 16), random.gamma(2, 1, 1 << 16)
    odd = random.integers(1 << 62, size=BANDS * BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return r, np.log(c), random.random(1 << 16), odd


@lru_cache(maxsize=1)
def first_draws() -> np.ndarray:
    """What a shingle of weight 1 draws, by row; most shingles have that weight."""
    r, log_c, beta, _ = draws()
    return log_c - r * (1 - beta)


def bands(own: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One hash for each band of samples of a weighted set."""
    r, log_c, beta, odd = draws()
    at_one = first_draws()
    samples = np.zeros(len(odd), dtype=np.uint64)
    log_weights = np.log(weights)
    others = np.flatnonzero(log_weights)
    step = max(1, DRAWN_AT_ONCE // len(own))
    for k in range(0, len(odd), step):
        row = ((own * odd[k:k + step, None]) >> np.uint64(48)).view(np.int64)
        drawn = at_one.take(row)
        if len(others):
            rest = row[:, others]
            times = np.floor(log_weights[others] / r[rest] + beta[rest])
            drawn[:, others] = log_c[rest] - r[rest] * (times - beta[rest] + 1)
        first = np.argmin(drawn, axis=1)
        row = row[np.arange(len(first)), first]
        level = np.floor(log_weights[first] / r[row] + beta[row]).astype(np.int64).astype(np.uint64)
        samples[k:k + step] = own[first] * np.uint64(31) + level
    out = np.arange(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, BAND_SAMPLES).T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.astype(np.int64)


def all_bands(own: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The bands of a set by weight and, where that differs, by mere occurrence."""
    drawn = bands(own, weights)
    return drawn if np.array_equal(times, weights) else np.union1d(drawn, bands(own, times))


def similar_pairs(pairs: DataFrame, documents: DataFrame, weigher) -> DataFrame:
    """Of the pairs (a, b) of document ids those whose Jaccard similarity, weighted or not, is high enough."""
    texts = documents.select("doc_id", "text")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weigh = weigher.value.weigh
        last: tuple[int | None, tuple] = (None, ())
        for batch in batches:
            kept = []
            for a, b, text_a, text_b in batch.itertuples(index=False):
                if last[0] != b:
                    last = b, weigh(words_of(text_b.lower()))
                (own, *measures), (others, *other_measures) = weigh(words_of(text_a.lower())), last[1]
                _, i, j = np.intersect1d(own, others, assume_unique=True, return_indices=True)
                for one, other in zip(measures, other_measures):
                    shared = np.minimum(one[i], other[j]).sum()
                    if shared >= THRESHOLD * (one.sum() + other.sum() - shared):
                        kept.append((a, b))
                        break
            yield pd.DataFrame(kept, columns=["a", "b"])

    return (pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
            .select("a", "b", "text_a", "text_b").mapInPandas(verify, "a bigint, b bigint"))


def possible_links(crowd: DataFrame, documents: DataFrame, weigher) -> DataFrame:
    """All pairs (a, b) from different groups of ``crowd`` (doc_id, group) that can be similar enough.

    The shingles of a text are put in order, the rarest of the crowd first. What two similar texts share
    begins with one shingle, and from there on both must hold enough weight for the threshold. So only
    the first shingles of a text are joined, and a passage that many texts share comes late in all of them.
    Both are asked for by weight and by mere occurrence, and one is enough. Sketches of both texts then tell how
    much they differ at least, which rules out most texts that share only a passage. No pair above the threshold is lost.
    """
    sketches = [f"sketch_{i}" for i in range(2 * SKETCH)]
    columns = ["doc_id", "shingle", "times", "all_times", "weight", "all_weight", *sketches]

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, held = [], 0
            for doc_id, text in batch.itertuples(index=False):
                own, times, weights = weigher.value.weigh(words_of(text.lower()))
                parts.append((np.full(len(own), doc_id), own.astype(np.int64), times, np.full(len(own), times.sum()),
                              weights, np.full(len(own), weights.sum()),
                              *(np.full(len(own), bits) for bits in sketch(own, weights < times))))
                held += len(own)
                if held >= WEIGHED_AT_ONCE:
                    yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))
                    parts, held = [], 0
            if parts:
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))

    spark = documents.sparkSession
    folder = f"{checkpoint_dir(spark)}/shingles-{uuid.uuid4()}"
    (documents.select("doc_id", "text").join(crowd.select("doc_id"), "doc_id")
     .mapInPandas(weigh, "doc_id bigint, shingle bigint, times double, all_times double, weight double, all_weight double, "
                  + ", ".join(f"{c} bigint" for c in sketches)).write.parquet(folder))
    weighed = spark.read.parquet(folder)
    # A shingle that one text alone has links nothing; it only adds to the text's total.
    shared = weighed.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select(
        F.col("shingle").alias("of"), F.xxhash64("shingle").alias("again"), "texts")
    from_here = Window.partitionBy("doc_id").orderBy(F.desc("texts"), F.desc("shingle")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Ids may be repeated; the sums tell their texts apart, or else each row meets the sketches of both.
    text = ["doc_id", "all_times", "all_weight"]
    sketched = weighed.select(*text, *sketches).distinct().join(crowd, "doc_id")
    first = (weighed.drop(*sketches).join(shared, (F.col("shingle") == F.col("of")) & (F.xxhash64("shingle") == F.col("again")))
             .withColumn("times_left", F.sum("times").over(from_here)).withColumn("weight_left", F.sum("weight").over(from_here))
             .where((F.col("times_left") > F.col("all_times") * (THRESHOLD - ROUNDING))
                    | (F.col("weight_left") > F.col("all_weight") * (THRESHOLD - ROUNDING)))
             .select("doc_id", "shingle", "times_left", "all_times", "weight_left", "all_weight").join(sketched, text).checkpoint())
    # Rows of a shingle's largest group meet those of other groups only, so copies in one group make no pairs.
    largest = (first.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("rows")).groupBy("shingle")
               .agg(F.max_by("group", "rows").alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
               .select(F.col("shingle").alias("of"), F.xxhash64("shingle").alias("again"), "largest"))
    first = first.join(largest, (F.col("shingle") == F.col("of")) & (F.xxhash64("shingle") == F.col("again"))).withColumn(
        "main", F.col("group") == F.col("largest"))
    columns = ["doc_id", "group", "times_left", "all_times", "weight_left", "all_weight", *sketches]
    one = first.select("shingle", "main", *(F.col(c).alias(f"{c}_a") for c in columns))
    other = first.where("NOT main").select("shingle", F.explode(F.array(F.lit(True), F.lit(False))).alias("main"),
                                           *(F.col(c).alias(f"{c}_b") for c in columns))

    differing = [F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in sketches]

    def enough(measure: str, least_of_common: float) -> Column:
        both = F.col(f"all_{measure}_a") + F.col(f"all_{measure}_b")
        apart = sum(differing[:SKETCH], F.lit(0.0)) + sum(differing[SKETCH:], F.lit(0.0)) * least_of_common
        return ((F.least(f"{measure}_left_a", f"{measure}_left_b") > both * (THRESHOLD / (1 + THRESHOLD) - ROUNDING))
                & (apart < both * ((1 - THRESHOLD) / (1 + THRESHOLD) + ROUNDING)))

    return (one.join(other, ["shingle", "main"])
            .where((F.col("main") | (F.col("doc_id_a") > F.col("doc_id_b"))) & (F.col("group_a") != F.col("group_b"))
                   & (enough("times", 1.0) | enough("weight", 0.5)))
            .select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")).distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, class_id, one row per distinct doc_id.

    ``class_id`` is the smallest doc_id of the group, so a document without near duplicates has its own.
    Documents are linked when their texts have a Jaccard similarity of 0.8 or more over shingles of
    five words, with common shingles weighing less or all weighing the same, and groups are what links
    connect. Case and signs don't count. NULL texts and texts without words are alike with nothing.
    """
    spark = in_small_batches(documents).sparkSession
    checkpoint_dir(spark)
    weigher = spark.sparkContext.broadcast(Weigher(common_shingles(documents)))

    @F.pandas_udf("content binary, bands array<bigint>")
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = words_of((text or "").lower())
                rows.append((hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest(),
                             all_bands(*weigher.value.weigh(words))) if words else (None, None))
            yield pd.DataFrame(rows, columns=["content", "bands"])

    signed = documents.select("doc_id", sign("text").alias("signed")).select("doc_id", "signed.*").checkpoint()
    # Texts with the same words: the smallest id stands for all.
    texts = signed.where("content IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")).checkpoint()
    members = texts.select("first_id", F.explode("bands").alias("value"))
    buckets = members.groupBy("value").agg(
        F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low < high")
    # The extra key gives the buckets a shuffle of their own, so that a hot bucket can be split.
    buckets = buckets.withColumn("deal", F.xxhash64("value")).checkpoint()
    members = (members.withColumn("deal", F.xxhash64("value")).join(buckets, ["value", "deal"])
               .select("first_id", "deal", "low", "high").checkpoint())
    # Texts are by far the widest rows, and those alone in all their buckets are compared with nothing.
    compared = documents.select("doc_id", "text").join(
        members.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi").checkpoint()
    pairs = (members.select(F.col("first_id").alias("a"), F.explode(F.array("low", "high")).alias("b"))
             .where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = similar_pairs(pairs, compared, weigher).checkpoint()
    groups = connected_components(links).checkpoint()

    # Buckets that still hold several groups may have links that the comparisons above missed.
    grouped = members.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "first_id", "deal", F.coalesce("component", "first_id").alias("group")).checkpoint()
    mixed = (grouped.groupBy("deal").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count(F.lit(1)).alias("texts"))
             .where("least < most").select(F.col("deal").alias("of"), F.xxhash64("deal").alias("again"), "texts"))
    left = grouped.join(mixed, (F.col("deal") == F.col("of")) & (F.xxhash64("deal") == F.col("again"))).select(
        "first_id", "deal", "group", "texts").checkpoint()

    # The two texts may be at the edge of their bucket. One that meets many texts in its buckets is in the middle of them.
    met = left.groupBy("first_id").agg(F.sum("texts").alias("met")).withColumnRenamed("first_id", "one")
    middle = (left.join(met, F.col("first_id") == F.col("one")).groupBy("deal")
              .agg(F.max_by(F.struct("first_id", "group"), F.struct("met", "first_id")).alias("middle"))
              .select(F.col("deal").alias("of"), F.xxhash64("deal").alias("again"), "middle"))
    central = (left.join(middle, (F.col("deal") == F.col("of")) & (F.xxhash64("deal") == F.col("again"))).where("group <> middle.group")
               .select(F.greatest("first_id", "middle.first_id").alias("a"), F.least("first_id", "middle.first_id").alias("b"))
               .distinct().join(pairs, ["a", "b"], "left_anti").checkpoint())
    more = similar_pairs(central, compared, weigher).checkpoint()
    if more.limit(1).count():
        links = links.unionByName(more)
        groups = connected_components(links).checkpoint()

    crowd = left.select("first_id").distinct().join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("first_id").alias("doc_id"), F.coalesce("component", "first_id").alias("group")).checkpoint()
    rest = possible_links(crowd, compared, weigher).join(pairs.unionByName(central), ["a", "b"], "left_anti")
    more = similar_pairs(rest, compared, weigher).checkpoint()
    if more.limit(1).count():
        groups = connected_components(links.unionByName(more)).checkpoint()

    classes = (texts.select("content", "first_id").join(groups, F.col("first_id") == F.col("node"), "left")
               .select(F.col("content").alias("key"), F.xxhash64("content").alias("deal"),
                       F.coalesce("component", "first_id").alias("class_id")))
    return (signed.join(classes, (F.col("content") == F.col("key")) & (F.xxhash64("content") == F.col("deal")), "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates, and of each group the one with the smallest id.

    Ids may be missing or repeated: rows are told apart by a key of their own, and a missing id comes last.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.withColumn("row_key", F.monotonically_increasing_id()).checkpoint()
    classes = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key"))
    kept = rows.select("row_key", "doc_id").join(classes, "row_key").groupBy("class_id").agg(first.alias("first"))
    return rows.join(kept.select("first.row_key"), "row_key", "left_semi").drop("row_key")
