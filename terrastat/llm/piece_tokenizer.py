"""Encoding texts with a SentencePiece BPE model, and decoding them again.

Byte-pair merging has a property that makes it computable from left to right: the encoding of a
text's prefix ends in one certain token, and a row of tokens is the encoding of its text exactly
if each pair of neighbours would stay apart when merged by itself. So a table is filled with the
last token of every prefix: an Aho-Corasick automaton names the tokens that end at a position,
and the one that is compatible with the table's entry before it is stored. The ids are then
read off backwards from the end. The time is linear in the text, whatever it looks like.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from math import inf

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import in_small_batches

SPACE = "▁"

#: Words, and pairs of tokens, that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
REMEMBERED_PAIRS = 400_000

Growth = list[tuple[str, float]]


class Compatibility(dict):
    """Maps (a, b) to whether token ``b`` can follow ``a`` in an encoding."""

    def __init__(self, rank: dict[str, float], right: dict[str, Growth], left: dict[str, Growth]):
        super().__init__()
        self.rank, self.right, self.left = rank, right, left

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        self[pair] = fits = self.stay_apart(*pair)
        return fits

    def stay_apart(self, a: str, b: str) -> bool:
        """Merge both tokens anew, side by side: no merge across their border may come first."""
        right = self.right.get(a) or [(a, inf)]
        left = self.left.get(b) or [(b, inf)]
        i = j = 0
        while True:
            (x, x_grows), (y, y_grows) = right[i], left[j]
            across = self.rank.get(x + y, inf)
            # Of equal ranks the leftmost pair is merged first.
            if across < x_grows and across <= y_grows and across < inf:
                return False
            if x_grows <= y_grows:
                if x_grows == inf:
                    return True
                i += 1
            else:
                j += 1


class PieceEncoder(dict):
    """Maps words to their ids, encoding each word when it is first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(sp.get_piece_size())
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        if any(sp.is_unused(i) for i in usable):
            raise ValueError("models with unused pieces are not supported")
        self.ids = {sp.id_to_piece(i): i for i in usable}
        # The better a piece's score, the earlier it is merged.
        self.rank = {p: -sp.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        self.unknown = sp.unk_id()
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not sp.is_byte(self.bytes[0]):
            raise ValueError("only models with byte fallback are supported")
        #: Per token: the part at its right (left) edge, and the rank at which that part grows.
        self.right: dict[str, Growth] = {}
        self.left: dict[str, Growth] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.learn_edges(piece):
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible = Compatibility(self.rank, self.right, self.left)
        # A word starts at a space sign after another sign, unless some piece spans that place.
        spans = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.words = (lambda t: [t]) if spans else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def learn_edges(self, piece: str) -> bool:
        """Note how the edges of a piece grow while it is merged; False if it never comes about."""
        parts, right, left = list(piece), [], []
        while len(parts) > 1:
            rank, i = min((self.rank.get(a + b, inf), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == inf:
                return False
            if i == 0:
                left.append((parts[0], rank))
            if i == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        self.right[piece], self.left[piece] = [*right, (piece, inf)], [*left, (piece, inf)]
        return True

    def tokens(self, word: str) -> list[str]:
        """Tokens of a word; characters without a piece stand for themselves."""
        last = list(word)  # last token of each prefix, at the prefix's last character
        compatible, done = self.compatible, -1
        for end, piece in self.automaton.iter(word):
            # Of the tokens that end here exactly one fits; the single character is the default.
            if end != done:
                start = end - len(piece)
                if start < 0 or compatible[last[start], piece]:
                    last[end] = piece
                    done = end
        out, end = [], len(word) - 1
        while end >= 0:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        tokens = self.tokens(word)
        try:
            ids = tuple([self.ids[token] for token in tokens])
        except KeyError:  # a character without a piece is spelt as its bytes
            ids = tuple(i for token in tokens for i in (
                [self.ids[token]] if token in self.ids else map(self.bytes.__getitem__, token.encode())))
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text, with the end id."""
        words = self.words(self.library.normalize(text))
        return [*chain.from_iterable(map(self.__getitem__, words)), self.library.eos_id()]


def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@dataclass(frozen=True)
class PieceModel:
    """A model's bytes as they travel. The encoder made from them, and all it remembers, goes when they go."""

    content: bytes

    @cached_property
    def encoder(self) -> PieceEncoder:
        return piece_encoder(self.content)


def encode_pieces(documents: DataFrame, model_path: str, keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds to the columns of ``documents`` (replacing columns of the same names): ``n_tokens``,
    ``ids`` (array, the end id last; left out without ``keep_ids``), ``ids_sha256`` of the decimal
    ids joined by one space and ``decoded_sha256`` of the decoded text. NULL texts count as
    empty and have the end id alone. ``model_path`` is read by the driver; the model's bytes
    (well below 10 MB) travel to the executors as a broadcast.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(PieceModel(file.read()))
    kind = ("n_tokens bigint, ids_sha256 string, decoded_sha256 string"
            + ", ids array<int>" * keep_ids)

    @F.pandas_udf(kind)
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = model.value.encoder
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        shown = [str(i) for i in range(encoder.library.get_piece_size())]
        for batch in texts:
            rows = []
            for text in batch:
                ids = encoder.encode(text or "")
                row = (len(ids), sha(" ".join([shown[i] for i in ids])),
                       sha(encoder.library.decode(ids)))
                rows.append((*row, ids) if keep_ids else row)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in kind.split(", ")])

    coded = in_small_batches(documents).withColumn("__coded", encode("text"))
    names = [c.split()[0] for c in kind.split(", ")]
    return coded.withColumns({n: F.col("__coded")[n] for n in names}).drop("__coded")
