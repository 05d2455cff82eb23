"""Toxicity of texts by a classifier chain of linear models.

The annotated categories are predicted one after the other. Each model sees the text's words and
the probabilities of the categories before it; in training these come from models that have not
seen the document (out-of-fold predictions), as they will when the chain is applied.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import in_small_batches

BUCKETS = 1 << 20
FOLDS = 4
#: A model keeps the features whose link with its category is this many standard deviations
#: strong (weaker ones arise by chance), and of these the strongest.
LEAST_STRENGTH, KEPT_FEATURES = 4.0, 3000
REMEMBERED_WORDS = 500_000

words_of = re.compile(r"\w+|[^\w\s]+").findall


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings, which inflected forms share."""
    forms = [word, *(f"{word[:n]}*" for n in (3, 4, 5) if len(word) >= n)]
    return [zlib.crc32(form.encode("utf-8", "replace")) % BUCKETS for form in forms]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass(frozen=True)
class LinearModel:
    weights: dict[int, float]
    bias: float
    chain: np.ndarray  # weights of the earlier categories' probabilities


def fit_linear(docs: np.ndarray, features: np.ndarray, earlier: np.ndarray, target: np.ndarray,
               used: np.ndarray, steps: int = 150) -> LinearModel:
    """Logistic regression on the documents marked in ``used``.

    ``docs`` and ``features`` are parallel: document ``docs[i]`` has feature ``features[i]``.
    """
    n, positive = used.sum(), target[used].sum()
    if positive in (0, n):  # nothing to tell apart
        return LinearModel({}, 35.0 if n and positive else -35.0, np.zeros(earlier.shape[1]))
    own = used[docs]
    docs, features = docs[own], features[own]
    total = np.bincount(features, minlength=BUCKETS)
    hits = np.bincount(features[target[docs] == 1], minlength=BUCKETS)
    share = positive / n
    strength = np.abs(hits - total * share) / np.sqrt(total * share * (1 - share) + 1)
    kept = np.argsort(-strength, kind="stable")[:KEPT_FEATURES]
    kept = kept[strength[kept] >= LEAST_STRENGTH]
    column = np.full(BUCKETS, -1)
    column[kept] = np.arange(len(kept))
    own = column[features] >= 0
    docs, features = docs[own], column[features[own]]

    def spread(w: np.ndarray) -> np.ndarray:
        return np.bincount(docs, weights=w[features], minlength=len(target))

    # Gradient steps scaled by a bound of each weight's curvature, with an L2 penalty of 1.
    w, chain, bias = np.zeros(len(kept)), np.zeros(earlier.shape[1]), float(np.log(share / (1 - share)))
    width = np.bincount(docs, minlength=len(target)) + earlier.shape[1] + 1
    curve = np.bincount(features, weights=width[docs] / 4, minlength=len(kept)) + 1
    chain_curve, bias_curve = (earlier ** 2 * width[:, None])[used].sum(axis=0) / 4 + 1, width[used].sum() / 4
    velocity = [np.zeros_like(w), np.zeros_like(chain), 0.0]
    for _ in range(steps):
        error = np.where(used, sigmoid(spread(w) + earlier @ chain + bias) - target, 0)
        slopes = (np.bincount(features, weights=error[docs], minlength=len(kept)) + w,
                  earlier.T @ error + chain, error.sum())
        velocity = [0.9 * v - s / c for v, s, c in zip(velocity, slopes, (curve, chain_curve, bias_curve))]
        w, chain, bias = w + velocity[0], chain + velocity[1], bias + velocity[2]
    return LinearModel(dict(zip(kept.tolist(), w.tolist())), float(bias), chain)


class ClassifierChain(dict):
    """Maps words to their summed weights in each model, computed when first asked for."""

    def __init__(self, categories: list[str], models: list[LinearModel]):
        super().__init__()
        self.categories, self.models = categories, models

    def __reduce__(self):
        return ClassifierChain, (self.categories, self.models)

    def __missing__(self, word: str) -> tuple[float, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        features = word_features(word)
        self[word] = sums = tuple(sum(m.weights.get(f, 0.0) for f in features) for m in self.models)
        return sums

    def predict(self, text: str | None) -> list[float]:
        """Probability of each category."""
        sums = [self[w] for w in sorted(set(words_of((text or "").lower())))]
        known: list[float] = []
        for model, own in zip(self.models, zip(*sums) if sums else [()] * len(self.models)):
            known.append(float(sigmoid(sum(own) + model.bias + np.dot(model.chain[:len(known)], known))))
        return known


def train_chain(documents: DataFrame, labels: DataFrame, categories: list[str],
                sample: int = 8000) -> ClassifierChain | None:
    """Fit the chain on about ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and a 0/1 column for each category, in the order of the chain; rows
    with a NULL label are left out. The executors turn texts into hashed features; the driver
    receives those of the sample alone. None if there is no labelled document.
    """
    complete = labels.select("doc_id", *categories).dropna()
    rows = max(1, complete.count())
    chosen = complete.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < sample / rows)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["features"] = [sorted({f for w in set(words_of((t or "").lower())) for f in word_features(w)})
                                 for t in batch.pop("text")]
            yield batch

    kinds = ", ".join(f"{c} int" for c in categories)
    rows = (in_small_batches(documents).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", *(F.col(c).cast("int") for c in categories), "text")
            .mapInPandas(extract, f"doc_id bigint, {kinds}, features array<int>")
            .toArrow().sort_by("doc_id"))
    if not len(rows):
        return None
    lists = rows["features"].combine_chunks()
    docs = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    features = lists.flatten().to_numpy().astype(np.int64)
    fold = np.array([zlib.crc32(str(i).encode()) % FOLDS for i in rows["doc_id"].to_pylist()])
    everyone, earlier, models = np.ones(len(rows), dtype=bool), np.zeros((len(rows), 0)), []
    for k, category in enumerate(categories):
        target = rows[category].to_numpy().astype(float)
        models.append(fit_linear(docs, features, earlier, target, everyone))
        if k + 1 < len(categories):
            unseen = np.zeros(len(rows))
            for f in range(FOLDS):
                model = fit_linear(docs, features, earlier, target, fold != f)
                table = np.zeros(BUCKETS)
                table[list(model.weights)] = list(model.weights.values())
                scores = np.bincount(docs, weights=table[features], minlength=len(rows))
                unseen = np.where(fold == f, sigmoid(scores + earlier @ model.chain + model.bias), unseen)
            earlier = np.column_stack([earlier, unseen])
    return ClassifierChain(categories, models)


def score_toxicity(documents: DataFrame, chain: ClassifierChain | None) -> DataFrame:
    """Add ``p_<category>`` for each category, from 0 to 1, and ``toxic``: ``p_toxic`` is over 0.5.

    Whole texts are scored; NULL texts count as empty. Without a chain nothing is toxic and
    no probability is added. Existing columns of these names are replaced.
    """
    if chain is None:
        return documents.withColumn("toxic", F.lit(False))
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    columns = [f"p_{c}" for c in chain.categories]

    @F.pandas_udf(", ".join(f"{c} double" for c in columns))
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=columns)

    return (in_small_batches(documents).withColumn("__chain", predict("text"))
            .withColumns({c: F.col("__chain")[c] for c in columns})
            .withColumn("toxic", F.col("p_toxic") > 0.5).drop("__chain"))
