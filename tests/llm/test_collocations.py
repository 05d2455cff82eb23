"""Collocations against a plain count of all phrases, and the filters that count them."""

import re
from collections import Counter

import numpy as np
import pytest

from terrastat.llm import collocations


def by_hand(rows, least, top):
    """The same result from counters of whole phrases."""
    found = []
    for lang in {lang or "und" for lang, _ in rows}:
        times = Counter()
        for text in (text for own, text in rows if (own or "und") == lang):
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                times.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        candidates = []
        for phrase, a in times.items():
            if len(phrase) == 1 or a < least or any(
                    len(longer) == 3 and phrase in (longer[:2], longer[1:]) and 100 * b >= 50 * a
                    for longer, b in times.items() if len(phrase) == 2 and b >= least):
                continue
            cuts = [(1_000_000 * a * a // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            candidates.append((-score, -a, " ".join(phrase).encode(), times[phrase[:k]], times[phrase[k:]]))
        n = sum(c for phrase, c in times.items() if len(phrase) == 1)
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(candidates)[:top], 1)]
    return sorted(found)


def texts(seed, count):
    """Made-up texts of few words, so that phrases repeat; with odd signs, spaces and languages."""
    random = np.random.default_rng(seed)
    words = ["the", "The", "red", "fox", "ÉTÉ", "été", "a b", "x\x00", "ran", "home", "(so)", "word's"]
    signs = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "!? "]
    return [(random.choice(["en", "fr", None]), "".join(w + s for w, s in zip(
        random.choice(words, 40, p=np.r_[0.3, np.full(11, 0.7 / 11)]), random.choice(signs, 40)))) for _ in range(count)]


@pytest.mark.parametrize("shard_words", [collocations.SHARD_WORDS, 60])
def test_equals_a_plain_count(spark, monkeypatch, shard_words):
    # Small shards and pieces make several rounds of merging.
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    if shard_words == 60:
        monkeypatch.setattr(collocations, "FILTER_WORDS", 25)
        monkeypatch.setattr(collocations, "PIECE_PHRASES", 8)
        monkeypatch.setattr(collocations, "MERGED_AT_ONCE", 4)
    rows = [(None if lang is None else str(lang), text) for lang, text in texts(3, 150)] + [("en", None), ("de", ""), (None, ".")]
    documents = spark.createDataFrame([(*row, "other") for row in rows], "lang string, text string, word string")
    found = collocations.mine_collocations(documents, least=4, top=30)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 4, 30)


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("bits", [2, 17, 21, 22, 40])
def test_filters_lose_nothing(bits):
    random = np.random.default_rng(bits)
    a, b, c = random.integers(0, min(1 << bits, 1 << 62), (3, 5000), dtype=np.uint64)
    packing = collocations.Packing(bits)
    left, right = packing.pack(a, b, c)
    assert all((x == y).all() for x, y in zip(packing.unpack(left, right), (a, b, c)))
    own = collocations.counted(left, right, random.integers(1, 400, 5000), packing.half)
    distinct = len(set(zip(a.tolist(), b.tolist(), c.tolist())))
    assert len(own[0]) == distinct
    for depth in (0, 1, 3):
        parts = [collocations.read_filter(piece, packing.half, depth, block)
                 for block, piece in collocations.pieces(*own, packing.half, depth)]
        assert all((np.concatenate(x) == y).all() for x, y in zip(zip(*parts), own))
    assert sum(map(len, (piece for _, piece in collocations.pieces(*own, packing.half, 0)))) < (10 + bits * 3 / 8) * 5000
