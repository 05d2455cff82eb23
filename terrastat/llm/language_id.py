"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import in_small_batches

GRAM_SIZES = (1, 2, 3)
BUCKETS = 1 << 16
#: Code points of a text that are scored at a time, so that long texts need no more memory.
SLICE = 1 << 18
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of the lower-cased text, slice by slice.

    Whatever stands between two words counts as one space, so figures, signs and markup say
    nothing about the language.
    """
    is_letter = letters()
    for start in range(0, len(text), SLICE):
        part = text[max(0, start - max(GRAM_SIZES) + 1):start + SLICE].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        word = is_letter[codes]
        kept = word.copy()
        kept[1:] |= word[:-1]
        kept[0] = True
        codes = np.where(word, codes, np.uint32(32))[kept].astype(np.uint64)
        grams, hashes = [], np.zeros(len(codes), dtype=np.uint64)
        for n in range(1, max(GRAM_SIZES) + 1):
            if len(codes) < n:
                break
            hashes = hashes[:len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(n)
            if n in GRAM_SIZES:
                grams.append((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
        yield np.concatenate(grams).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[language, bucket]``: 256 KB for each language."""

    languages: list[str]
    log_probability: np.ndarray

    @cached_property
    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """For each language the log-probability of an n-gram it has never shown, and the mean over its own n-grams."""
        exact = self.log_probability.astype(np.float64)
        return exact.min(axis=1), (np.exp(exact) * exact).sum(axis=1)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its posterior probability, and how familiar the text is in it.

        Familiarity is about 1 for texts like those the model has learned from, and 0 for texts without
        any n-gram that the language has shown.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        total, grams = np.zeros(len(self.languages)), 0
        for buckets in gram_buckets(text):
            total += [own.take(buckets).sum(dtype=np.float64) for own in self.log_probability]
            grams += len(buckets)
        best = int(total.argmax())
        unseen, usual = (bound[best] for bound in self.bounds)
        familiarity = (total[best] / grams - unseen) / (usual - unseen) if usual > unseen else 0.0
        return self.languages[best], float(1 / np.exp(total - total[best]).sum()), float(familiarity)


def train_language_model(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Fit the model on rows with ``doc_id``, ``text`` and a non-NULL ``lang``.

    About ``per_language`` documents of each language are used, chosen by a hash of their id;
    languages with fewer are used in full. N-grams are counted on the executors; only the summed
    table (at most 65,536 rows for each language) comes to the driver.
    """
    labelled = in_small_batches(labelled).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("__n"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # One row per language, of which the model holds a whole table each; so texts stay where they are.
    sample = (labelled.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang")
              .where(chance < F.lit(float(per_language)) / F.col("__n")).select("lang", "text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for buckets in gram_buckets(text):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})

    table = (sample.mapInPandas(count, "lang string, bucket bigint, n bigint")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(table["lang"].unique())
    counts = np.ones((len(languages), BUCKETS))  # add-one smoothing
    row = table["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=int)
    counts[row, table["bucket"].to_numpy(dtype=int)] += table["n"].to_numpy(dtype=float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, the posterior probability of that language (0 to 1), and ``familiarity``.

    The most likely language of a text can still be a wrong one, if the model has not learned the right one;
    ``familiarity`` is then low, while it is about 1 for texts like the learned ones.

    Whole texts are scored, from the text alone. Texts that are NULL or without a letter, and
    all texts if the model has learned no language, get 'und' and zeros. Of equally likely languages
    the first in code point order wins. Existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, familiarity double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch],
                               columns=["lang_pred", "score", "familiarity"])

    return (in_small_batches(documents).withColumn("__language", predict("text"))
            .withColumns({c: F.col("__language")[c] for c in ("lang_pred", "score", "familiarity")})
            .drop("__language"))
