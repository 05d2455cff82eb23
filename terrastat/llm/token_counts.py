"""Token counts of texts under a byte-level BPE vocabulary.

A text is cut into words by the vocabulary's split pattern. Within a word the adjacent pair of
lowest merge rank is merged again and again, taken from a heap over a linked list of symbols;
the count is the number of bytes minus the number of merges, so no token ids are ever produced.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import in_small_batches

#: Words whose count a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


beyond_table = re.compile("[\U00010000-\U0010ffff]").search


def category_class(first_letter: str, highest: int) -> str:
    """Inside of a character class with all code points of one Unicode major category.

    Spelt out for the standard ``re`` module, which matches several times faster than ``regex``.
    """
    runs, start = [], None
    for code in range(highest + 2):
        inside = code <= highest and unicodedata.category(chr(code))[0] == first_letter
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            runs.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(runs)


@lru_cache(maxsize=2)
def word_pattern(highest: int) -> re.Pattern:
    """Contractions, then letters, digits or other signs with one leading space, then spaces.

    The pattern is for texts without code points above ``highest``: up to U+FFFF the ``re`` module looks
    a character up in a table, beyond that it walks through all ranges of a class.
    """
    letter, digit = category_class("L", highest), category_class("N", highest)
    # Unicode white space; the standard module would add the separators U+001C to U+001F.
    space = r"\t-\r \x85\xa0  -     　"
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{digit}]+"
                      rf"| ?[^{space}{letter}{digit}]+|[{space}]+(?![^{space}])|[{space}]+")


def printable_bytes() -> dict[str, str]:
    """Character that stands for a byte in the vocabulary file -> the byte as a Latin-1 character.

    Visible bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): chr(b) for b in visible} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


def merged_length(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Number of tokens left after all merges of ``symbols``, one character per byte."""
    n = len(symbols)
    parts: list[str | None] = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        # An entry is out of date when either of its symbols has been merged meanwhile.
        if parts[i] is None or j == n or ranks.get((parts[i], parts[j])) != rank:
            continue
        parts[i] += parts[j]
        parts[j] = None
        after[i] = k = after[j]
        merges += 1
        if k < n:
            before[k] = i
            if (right := ranks.get((parts[i], parts[k]))) is not None:
                heapq.heappush(heap, (right, i))
        if (h := before[i]) >= 0 and (left := ranks.get((parts[h], parts[i]))) is not None:
            heapq.heappush(heap, (left, h))
    return n - merges


class TokenCounter(dict):
    """Maps words to their number of tokens, computing each word when it is first asked for."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if (model["type"], splitter["type"]) != ("BPE", "ByteLevel") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        if splitter["add_prefix_space"] or not splitter.get("use_regex", True):
            raise ValueError("the vocabulary must split words without adding a leading space")
        added = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that absorb neighbouring characters are not supported")
        to_byte = str.maketrans(printable_bytes())
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a.translate(to_byte), b.translate(to_byte)): r
                      for r, (a, b) in enumerate(pairs)}
        # Longest first, so that of two added tokens at one place the longer one counts.
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, contents))) if contents else None

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = merged_length(word.encode().decode("latin-1"), self.ranks)
        if len(word) <= 64:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; every added token that occurs in it is one token."""
        parts = self.added.split(text) if self.added else [text]
        words = word_pattern(sys.maxunicode if beyond_table(text) else 0xFFFF).findall
        return len(parts) - 1 + sum(sum(map(self.__getitem__, words(p))) for p in parts)


@lru_cache(maxsize=1)
def token_counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_count(documents: DataFrame, text: str, vocabulary_path: str) -> Column:
    """Number of tokens of a text column (NULL and empty texts: 0).

    ``vocabulary_path`` is a ``tokenizers`` JSON file that the driver can read; its content
    (a few MB, fixed by the vocabulary) travels to the executors as a broadcast.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("bigint")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(vocabulary.value)
        for batch in texts:
            yield pd.Series([counter.count(t) if t else 0 for t in batch], dtype="int64")

    return count(in_small_batches(documents)[text])


def count_tokens(documents: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    Works on whole texts without begin or end tokens. NULL texts count as empty; repeated rows
    stay repeated; other columns are ignored.
    """
    n_tokens = token_count(documents, "text", vocabulary_path)
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
                             .alias("n_bytes"), n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
