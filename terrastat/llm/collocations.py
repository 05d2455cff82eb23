"""Phrases whose words occur together far more often than apart.

Phrases of frequent words are counted in quotient filters. A phrase is a number, packed from the ids of its words.
An invertible mix of that number's bits spreads all phrases evenly; its upper part, the quotient, is a place in the
filter, and the rest, the remainder, is stored there in full with its count. So nothing is lost, and a phrase takes a few
bytes. Filters are sorted, and those of many shards merge place by place, some hundreds at a time, until one is left.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from math import ceil, log, log2
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import sequential_ids
from ..session import checkpoint_dir
from .batches import in_small_batches, rows_per_batch

UNKNOWN_LANGUAGE = "und"
#: Words that share a dictionary, and words that one filter counts, about.
SHARD_WORDS, FILTER_WORDS = 1 << 20, 1 << 20
#: Words of a dictionary that are sent at once.
SENT_WORDS = 1 << 15
#: Phrases in one piece of a filter, about, and filters that merge at a time, at most.
PIECE_PHRASES, MERGED_AT_ONCE = 1 << 13, 256

#: Between pieces of text stands a byte that no UTF-8 text has.
BORDER = b"\xff"
PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + BORDER * 10)


def words_of(text: str) -> list[bytes]:
    """Words of a text with A-Z in lower case, and ``BORDER`` wherever punctuation or a line break stands."""
    return text.encode().translate(PREPARED).replace(BORDER, b" " + BORDER + b" ").split()


class Packing(NamedTuple):
    """Phrases of up to three words as numbers, for word ids from 1 to below 2 ** ``bits``."""

    bits: int

    @property
    def half(self) -> int:
        return (3 * self.bits + 1) // 2

    def mixed(self, left: np.ndarray, right: np.ndarray, rounds: range) -> tuple[np.ndarray, np.ndarray]:
        """Changes one half by a function of the other, in turns; the same rounds backwards undo it."""
        mask, down = np.uint64((1 << self.half) - 1), np.uint64(29)
        for k in rounds:
            other = (right if k % 2 else left) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
            other = (other ^ (other >> down)) * np.uint64(0xBF58476D1CE4E5B9)
            change = (other ^ (other >> np.uint64(32))) & mask
            left, right = (left ^ change, right) if k % 2 else (left, right ^ change)
        return left, right

    def pack(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        over = np.uint64(self.half - self.bits)
        left = (a << (np.uint64(self.bits) - over)) | (b >> over)
        right = ((b & ((np.uint64(1) << over) - np.uint64(1))) << np.uint64(self.bits)) | c
        return self.mixed(left, right, range(4))

    def unpack(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right = self.mixed(left, right, range(3, -1, -1))
        bits, over, one = np.uint64(self.bits), np.uint64(self.half - self.bits), np.uint64(1)
        b = ((left & ((one << (bits - over)) - one)) << over) | (right >> bits)
        return left >> (bits - over), b, right & ((one << bits) - one)


def counted(left: np.ndarray, right: np.ndarray, times: np.ndarray | None, half: int) -> tuple[np.ndarray, ...]:
    """Equal phrases as one, sorted, with the sum of their counts."""
    if 2 * half <= 64:  # both halves fit into one number, which sorts much faster than two
        keys = (left << np.uint64(half)) | right
        if times is None:
            keys.sort()
        else:
            order = np.argsort(keys, kind="stable")
            keys, times = keys[order], times[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        left, right = keys[first] >> np.uint64(half), keys[first] & np.uint64((1 << half) - 1)
        size = len(keys)
    else:
        order = np.lexsort((right, left))
        left, right, size = left[order], right[order], len(order)
        times = None if times is None else times[order]
        first = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][:size])
        left, right = left[first], right[first]
    if times is None:
        return left, right, np.diff(np.r_[first, size])
    return left, right, np.add.reduceat(times, first) if size else times


def small_numbers(values: np.ndarray) -> bytes:
    """One byte for a number below 255; for others a mark there and eight bytes at the end."""
    large = values[values >= 255]
    return np.minimum(values, 255).astype(np.uint8).tobytes() + large.astype("<i8").tobytes()


def read_small_numbers(data: memoryview, count: int) -> tuple[np.ndarray, int]:
    """The numbers, and how many bytes they took."""
    values = np.frombuffer(data, np.uint8, count).astype(np.int64)
    large = np.flatnonzero(values == 255)
    values[large] = np.frombuffer(data, "<i8", len(large), count)
    return values, count + 8 * len(large)


def write_filter(left: np.ndarray, right: np.ndarray, times: np.ndarray, half: int, depth: int) -> bytes:
    """A piece of a sorted filter whose phrases agree in the upper ``depth`` bits.

    Stored are the number of phrases at each quotient, their remainders (of as many bytes as they need) and their counts.
    """
    places = max(0, min(int(len(left)).bit_length() - 1, half - depth))
    rest = half - depth - places
    quotients = (left >> np.uint64(rest)) & np.uint64((1 << places) - 1)
    remainders = b"".join(part.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :ceil(size / 8)].tobytes()
                          for part, size in ((left & np.uint64((1 << rest) - 1), rest), (right, half)))
    return (bytes([places]) + small_numbers(np.bincount(quotients.astype(np.int64), minlength=1 << places))
            + remainders + small_numbers(times))


def read_filter(data: bytes, half: int, depth: int, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``write_filter`` was given; ``block`` is the number that the upper ``depth`` bits make."""
    view, places = memoryview(data)[1:], data[0]
    rest = half - depth - places
    here, used = read_small_numbers(view, 1 << places)
    halves, size = [], int(here.sum())
    for width in (ceil(rest / 8), ceil(half / 8)):
        whole = np.zeros((size, 8), np.uint8)
        whole[:, :width] = np.frombuffer(view, np.uint8, size * width, used).reshape(size, width)
        halves.append(whole.view("<u8").reshape(size).astype(np.uint64))
        used += size * width
    quotients = np.repeat(np.arange(1 << places, dtype=np.uint64), here)
    upper = (np.uint64(block << places) | quotients) << np.uint64(rest)
    return upper | halves[0], halves[1], read_small_numbers(view[used:], size)[0]


def pieces(left: np.ndarray, right: np.ndarray, times: np.ndarray, half: int, depth: int) -> Iterator[tuple[int, bytes]]:
    """A sorted filter cut where its upper ``depth`` bits change: (block, piece)."""
    blocks = left >> np.uint64(half - depth)
    starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]][:len(blocks)])
    for start, end in zip(starts, [*starts[1:], len(blocks)]):
        yield int(blocks[start]), write_filter(left[start:end], right[start:end], times[start:end], half, depth)


def shards(documents: DataFrame) -> DataFrame:
    """Texts as numbers: rows (shard, part, tokens) and, for each shard and language, (shard, lang, words, ids, times).

    ``tokens`` are compressed 32-bit ids that hold within the shard, 0 for a border. Parts are numbered through all shards.
    """
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own: dict[str, dict[bytes, int]] = {}
        parts: list[np.ndarray] = []
        known = held = 0
        free = TaskContext.get().partitionId() << 32
        names = ["shard", "part", "tokens", "lang", "words", "ids", "times"]

        def shard() -> Iterator[pd.DataFrame]:
            row = lambda *values: pd.DataFrame([(free, *values)], columns=names).astype({"part": "Int64"})
            tokens = np.concatenate(parts)
            parts.clear()
            times = np.bincount(tokens, minlength=known + 1)
            # Parts end at a border, so no phrase is cut.
            borders = np.flatnonzero(tokens == 0)
            ends = borders[np.searchsorted(borders, np.arange(FILTER_WORDS, len(tokens) - FILTER_WORDS // 2, FILTER_WORDS))] + 1
            for i, part in enumerate(np.split(tokens, np.unique(ends))):
                yield row(free + i, zlib.compress(part, 1), None, None, None, None)
            for lang, words in own.items():
                del words[BORDER]
                some = iter(words.items())
                # A language without words has one empty row.
                while (sent := [*islice(some, SENT_WORDS)]) or not words:
                    ids = np.fromiter((i for _, i in sent), np.int32, len(sent))
                    yield row(None, None, lang, [w.decode() for w, _ in sent], ids, times[ids])
                    if not words:
                        break

        for batch in batches:
            for lang, text in batch.itertuples(index=False):
                words = own.setdefault(lang, {BORDER: 0})
                found = words_of(text)
                for word in set(found).difference(words):
                    known += 1
                    words[word] = known
                parts.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
                parts.append(np.zeros(1, np.int32))
                held += len(found) + 1
                if held >= SHARD_WORDS:
                    yield from shard()
                    # There are no more parts than words.
                    own, known, held, free = {}, 0, 0, free + held
        if parts:
            yield from shard()

    return (in_small_batches(documents)
            .select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(number, "shard bigint, part bigint, tokens binary, lang string, words array<string>, ids array<int>, times array<bigint>"))


def count_phrases(texts: DataFrame, ids: DataFrame, words: int, least: int) -> DataFrame:
    """Pairs and triples of neighbouring words that occur ``least`` times or more: (a, b, c, times), c 0 for a pair.

    ``texts`` holds (shard, part, tokens), ``ids`` the id of each word that counts (shard, own_ids, word_ids), ``words`` is
    the largest id.
    """
    packing = Packing(max(2, int(words).bit_length()))
    half = packing.half
    totals = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("tokens"))).first()
    # A word takes about two bytes and begins up to two phrases.
    filters, phrases = totals[0], totals[1] or 0
    depth = min(half, max(0, round(log2(max(1, phrases / max(1, filters) / PIECE_PHRASES)))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows are large: Arrow lets them be read where they are.
        for batch in batches:
            for number, tokens, own, word_ids in zip(*batch.columns):
                tokens = np.frombuffer(zlib.decompress(tokens.as_buffer()), np.int32)
                own, word_ids = own.values.to_numpy(), word_ids.values.to_numpy()
                table = np.zeros(1 + max(tokens.max(initial=0), own.max(initial=0)), np.uint64)
                table[own] = word_ids
                known = table[tokens]
                two = np.flatnonzero((known[:-1] > 0) & (known[1:] > 0))
                three = two[:-1][np.diff(two) == 1]
                found = [*map(np.concatenate, zip(packing.pack(known[two], known[two + 1], np.zeros(len(two), np.uint64)),
                                                  packing.pack(known[three], known[three + 1], known[three + 2])))]
                found = [*pieces(*counted(*found, None, half), half, depth)]
                yield pa.record_batch({"block": pa.array([block for block, _ in found], pa.int64()),
                                       "number": pa.array([number.as_py()] * len(found), pa.int64()),
                                       "piece": pa.array([piece for _, piece in found], pa.binary())})

    def merge(together: int, depth: int, deeper: int):
        def merge_pieces(group: pd.DataFrame) -> pd.DataFrame:
            block, number = int(group["block"].iloc[0]), int(group["number"].iloc[0]) // together
            parts = [read_filter(piece, half, depth, block) for piece in group["piece"]]
            whole = counted(*map(np.concatenate, zip(*parts)), half)
            return pd.DataFrame([(b, number, piece) for b, piece in pieces(*whole, half, deeper)],
                                columns=["block", "number", "piece"])
        return merge_pieces

    kind = "block bigint, number bigint, piece binary"
    numbered = sequential_ids(texts.select("part"), ["part"], "number", start=0)
    found = (texts.join(numbered, "part").join(ids, "shard").select("number", "tokens", "own_ids", "word_ids")
             .mapInArrow(build, kind))
    rounds = max(1, ceil(log(max(2, filters), MERGED_AT_ONCE)))
    together = max(2, ceil(filters ** (1 / rounds)))
    while filters > 1:
        filters = ceil(filters / together)
        # What has grown together is cut again, but for the last time.
        deeper = min(half, depth + round(log2(together))) if filters > 1 else depth
        found = found.groupBy("block", F.floor(F.col("number") / together).alias("together")).applyInPandas(
            merge(together, depth, deeper), kind)
        depth = deeper

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, piece in batch.itertuples(index=False):
                left, right, times = read_filter(piece, half, depth, block)
                often = times >= least
                a, b, c = packing.unpack(left[often], right[often])
                yield pd.DataFrame({"a": a, "b": b, "c": c, "times": times[often]}).astype("int64")

    return found.select("block", "piece").mapInPandas(unpack, "a bigint, b bigint, c bigint, times bigint")


def score(a: str, left: str, right: str) -> Column:
    """1,000,000 a² / (l r), rounded down; exact for counts of up to 13 digits."""
    a, left, right = (F.col(c).cast("decimal(13,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def mine_collocations(documents: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The best phrases of two and three words of every language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line breaks; words stand between spaces and tabs. A phrase
    that occurs ``a`` times, at least ``least``, is cut in two where that scores lowest: ``l`` and ``r`` are how often
    its parts occur, and ``score`` is 1,000,000 a² / (l r). A phrase is left out if a longer one around it has at least
    ``inside_percent`` of its occurrences. ``n`` is the number of words of the language. NULL texts are empty, and a NULL language
    is ``und``. Counts cover all documents; only the ranking ends at ``top`` phrases of a language.
    """
    spark = documents.sparkSession
    folder = f"{checkpoint_dir(spark)}/collocations-{uuid.uuid4()}"
    shards(documents).write.parquet(f"{folder}/shards")
    rows = spark.read.parquet(f"{folder}/shards")
    seen = rows.where("lang IS NOT NULL").select("shard", "lang", F.explode(F.arrays_zip("words", "ids", "times")).alias("w"))
    seen = seen.select("shard", "lang", F.col("w.words").alias("word"), F.col("w.ids").alias("id"), F.col("w.times").alias("times"))
    # A phrase is never more frequent than its words, so rare words take no part.
    frequent = seen.groupBy("lang", "word").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    sequential_ids(frequent, ["lang", "word"], "word_id").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    ids = seen.join(words.select("lang", "word", "word_id"), ["lang", "word"]).groupBy("shard").agg(
        F.collect_list(F.struct("id", "word_id")).alias("w")).select("shard", F.col("w.id").alias("own_ids"), F.col("w.word_id").alias("word_ids"))
    last = words.agg(F.coalesce(F.max("word_id"), F.lit(0))).first()[0]
    with rows_per_batch(spark, 8):
        count_phrases(rows.where("tokens IS NOT NULL").select("shard", "part", "tokens"), ids, last, least).write.parquet(
            f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    pairs, triples = phrases.where("c = 0").drop("c"), phrases.where("c > 0")
    # How often the most frequent triple around a pair occurs.
    around = (triples.select("a", "b", "times").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "times"))
              .groupBy("a", "b").agg(F.max("times").alias("around")))
    kept = (pairs.join(around, ["a", "b"], "left").where(F.expr(f"around IS NULL OR 100 * around < {int(inside_percent)} * times"))
            .select("a", F.lit(None).cast("bigint").alias("b"), F.col("b").alias("c"), "times",
                    F.lit(None).cast("bigint").alias("first_two"), F.lit(None).cast("bigint").alias("last_two")))
    pair = lambda a, b, name: pairs.select(F.col("a").alias(a), F.col("b").alias(b), F.col("times").alias(name))
    candidates = kept.unionByName(triples.join(pair("a", "b", "first_two"), ["a", "b"]).join(pair("b", "c", "last_two"), ["b", "c"]))
    word = lambda place: words.select(F.col("word_id").alias(place), F.col("word").alias(f"word_{place}"), F.col("times").alias(f"times_{place}"),
                                      *[F.col("lang")] * (place == "a"))
    scored = (candidates.join(word("a"), "a").join(word("c"), "c").join(word("b"), "b", "left")
              .withColumn("r", F.coalesce("last_two", "times_c")).withColumn("early", score("times", "times_a", "r"))
              .withColumn("late", score("times", "first_two", "times_c")))
    late = F.coalesce(F.col("late") < F.col("early"), F.lit(False))
    best = scored.select(
        "lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("times").alias("a"),
        F.when(late, F.col("first_two")).otherwise(F.col("times_a")).alias("l"),
        F.when(late, F.col("times_c")).otherwise(F.col("r")).alias("r"), F.least("early", "late").alias("score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = (rows.where("lang IS NOT NULL").groupBy("lang")
              .agg(F.sum(F.aggregate("times", F.lit(0).cast("bigint"), lambda x, y: x + y)).alias("n")))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
