"""Encoding texts with a BPE vocabulary of lower-case words, and decoding them again.

Merging looks like a matter of the whole word, but it isn't: whether two neighbours are joined depends only
on a bounded stretch to their right. The bound follows from the merge list (``sufficient_lookahead``). So a
word is read through a window, which a token leaves once that many symbols after it are known.
Memory stays constant, however long a word or text is. Decoding is a state machine over the tokens' bytes,
which gives out characters once they are complete.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import in_small_batches
from .token_counts import beyond_table, category_class, printable_bytes

WORD_END = "</w>"
#: Characters of a text that are looked at together, at least; the next white space ends them.
SLICE_CHARS = 1 << 16
#: Words, and decoded words, that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

before_space = re.compile(r"(?=\s)")


@lru_cache(maxsize=2)
def word_pattern(highest: int) -> re.Pattern:
    """Endings after an apostrophe, runs of letters, single digits, runs of other signs.

    For texts without code points above ``highest``, see ``token_counts.word_pattern``.
    """
    letter, digit = category_class("L", highest), category_class("N", highest)
    space = r"\t-\r \x85\xa0  -     　"
    return re.compile(rf"'(?:[stmd]|re|ve|ll)|[{letter}]+|[{digit}]|[^{space}{letter}{digit}]+")


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols to the right of a border that can decide whether a merge removes it, at most.

    Whether ``u`` and ``v`` merge depends on ``v`` being there: on the merges that build it, and on earlier merges
    that take its right end away. Both are further up the list, so one pass from the top adds up the distances.
    """
    built: dict[str, tuple[str, str, int]] = {}
    #: Token -> how far the merges that have it on their left look.
    taken: dict[str, int] = {}
    farthest = 0
    for u, v in merges:
        reach, end = len(v), v
        while True:
            reach = max(reach, len(v) + taken.get(end, 0))
            if end not in built:
                break
            end = built[end][1]
        inside = [(v, 0)]
        while inside:
            token, offset = inside.pop()
            if token in built:
                a, b, looks = built[token]
                reach = max(reach, offset + len(a) + looks)
                inside += [(a, offset), (b, offset + len(a))]
        built[u + v] = u, v, reach
        taken[u] = max(taken.get(u, 0), reach)
        farthest = max(farthest, reach)
    return farthest


class Transducer:
    """Reads symbols through a window and gives out the tokens of their BPE encoding once they are stable."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        longest = max((len(u + v) for u, v in merges), default=1)
        #: With twice the lookahead each window gives out at least half of its symbols, less one token.
        self.window = 2 * self.lookahead + longest

    def merged(self, symbols: str) -> list[str]:
        """Tokens of a whole word or window: the pair of lowest rank merges first, of equal ones the leftmost."""
        ranks, parts = self.ranks, list(symbols)
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        queue = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if j == len(parts) or ranks.get((parts[i], parts[j])) != rank:
                continue  # one of the two has merged with another neighbour
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < len(parts) and (new := ranks.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(queue, (new, left))
        return [part for part in parts if part]

    def tokens(self, symbols: str) -> Iterator[str]:
        start = 0
        while len(symbols) - start > self.window:
            stable = start + self.window - self.lookahead
            for token in self.merged(symbols[start:start + self.window]):
                if start + len(token) > stable:
                    break
                start += len(token)
                yield token
        yield from self.merged(symbols[start:])


class StreamingDecoder:
    """Turns ids into text one after the other; bytes of an incomplete character wait for the next id."""

    def __init__(self, spelling: list[bytes]):
        self.spelling = spelling
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        text = "".join([self.machine.decode(self.spelling[i]) for i in ids])
        return text + self.machine.decode(b"", True) if last else text


class Remembered(dict):
    """A function's results by argument, for as many short arguments as a worker may remember."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> str:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self.function(key)
        if len(key) <= 64:
            self[key] = value
        return value


class WordVocabulary:
    """A ``tokenizers`` file of lower-case words: texts to ids, and ids to texts."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model, steps = spec["model"], [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if (model["type"], model.get("end_of_word_suffix"), steps) != ("BPE", WORD_END, ["NFC", "Replace", "Lowercase"]):
            raise ValueError("only BPE vocabularies of lower-case words with word ends are supported")
        if spec["decoder"] or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("decoders, subword prefixes and dropout are not supported")
        added = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("added tokens must stand for exactly their own text")
        to_byte = str.maketrans(printable_bytes())

        def symbols(token: str) -> str:
            """One character per byte, from U+0100 on for the last byte of a word."""
            own = token.removesuffix(WORD_END).translate(to_byte)
            return own[:-1] + chr(256 + ord(own[-1])) if token.endswith(WORD_END) else own

        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.transducer = Transducer([(symbols(a), symbols(b)) for a, b in pairs])
        self.ids = {symbols(token): str(i) for token, i in model["vocab"].items()}
        self.added = {t["content"]: str(t["id"]) for t in added}
        # Longest first, so that of two added tokens at one place the longer one counts.
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")").split
        size = 1 + max([*model["vocab"].values(), *(t["id"] for t in added)])
        #: The library spells ids as in the file, one space between them; readers want the bytes they stand for.
        self.spelt, self.meant = [b""] * size, [b""] * size
        for token, i in model["vocab"].items():
            self.spelt[i] = token.encode()
            own = token.removesuffix(WORD_END)
            self.meant[i] = own.translate(to_byte).encode("latin-1") + b" " * (own != token)
        for token in added:
            self.spelt[token["id"]] = self.meant[token["id"]] = token["content"].encode()
        self.speller = StreamingDecoder(self.spelt)
        self.shown, self.decoded = Remembered(self.encode_word), Remembered(self.decode_shown)

    def encode_word(self, word: str) -> str:
        """Decimal ids of a word of the normalized text, one space between them."""
        own = word.encode().decode("latin-1")
        tokens = self.transducer.tokens(own[:-1] + chr(256 + ord(own[-1])))
        return " ".join([self.ids[token] for token in tokens])

    def decode_shown(self, ids: str) -> str:
        """Text of decimal ids as the library decodes them."""
        return " ".join([self.speller.feed([int(i)]) for i in ids.split(" ")])

    def encode(self, text: str) -> Iterator[list[str]]:
        """Decimal ids of the words of a text, slice by slice."""
        for part in self.split(text) if self.added else [text]:
            if part in self.added:
                yield [self.added[part]]
                continue
            start = 0
            while start < len(part):
                # Neither words nor composed characters reach over white space.
                cut = before_space.search(part, start + SLICE_CHARS)
                end = cut.start() if cut else len(part)
                own = unicodedata.normalize("NFC", part[start:end])
                # Letter by letter there is one small sigma, also at a word's end.
                own = own.replace("Σ", "σ").lower()
                words = word_pattern(sys.maxunicode if beyond_table(own) else 0xFFFF).findall(own)
                if words:
                    yield [*map(self.shown.__getitem__, words)]
                start = end


@lru_cache(maxsize=1)
def word_vocabulary(specification: str) -> WordVocabulary:
    return WordVocabulary(specification)


def encode_words(documents: DataFrame, vocabulary_path: str, keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds to the columns of ``documents`` (replacing columns of the same names): ``n_tokens``, ``ids`` (array; left
    out without ``keep_ids``), ``ids_sha256`` of the decimal ids joined by one space and ``decoded_sha256`` of the
    text that the library decodes from them. NULL texts count as empty and have no ids. Added tokens are found in the
    text, none are put around it. ``vocabulary_path`` is a JSON file that the driver can read; its content (a few
    MB, fixed by the vocabulary) travels to the executors as a broadcast.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    kind = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    names = [c.split()[0] for c in kind.split(", ")]

    @F.pandas_udf(kind)
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = word_vocabulary(vocabulary.value)
        for batch in texts:
            rows = []
            for text in batch:
                count, ids, ids_hash, text_hash = 0, [], hashlib.sha256(), hashlib.sha256()
                for words in own.encode(text or ""):
                    shown, between = " ".join(words), " " * (count > 0)
                    ids_hash.update((between + shown).encode())
                    text_hash.update((between + " ".join(map(own.decoded.__getitem__, words))).encode())
                    count += shown.count(" ") + 1
                    if keep_ids:
                        ids += map(int, shown.split(" "))
                row = count, ids_hash.hexdigest(), text_hash.hexdigest()
                rows.append((*row, ids) if keep_ids else row)
            yield pd.DataFrame(rows, columns=names)

    coded = in_small_batches(documents).withColumn("__coded", encode("text"))
    return coded.withColumns({n: F.col("__coded")[n] for n in names}).drop("__coded")


def decode_words(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``decoded``: the lower-case text that the column ``ids`` stands for, with a space after every word.

    NULL stays NULL; bytes that make no character become U+FFFD.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        meant = word_vocabulary(vocabulary.value).meant
        for batch in column:
            yield pd.Series([None if ids is None else StreamingDecoder(meant).feed(ids, last=True) for ids in batch],
                            dtype=object)

    return in_small_batches(encoded).withColumn("decoded", decode("ids"))
