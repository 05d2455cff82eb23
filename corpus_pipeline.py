"""From crawled documents to token ids: the stages of a training corpus, one after the other.

Each stage is a function of (spark, docs, data_dir) that returns what it keeps of ``docs``, with the columns
of the documents table; the last one returns token ids. ``run`` writes every stage as Parquet to the
shared checkpoint folder and reads it back, so a failed stage repeats nothing before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm import language_id, mixing, near_duplicates, piece_tokenizer, toxicity
from terrastat.llm.queries import vocabulary
from terrastat.session import checkpoint_dir
from terrastat.tables import read_table


#: Below this familiarity a text is in none of the corpus's languages: other scripts lie near 0.1, while
#: texts of a few words, codes and figures in a known language stay above 0.75.
FAMILIAR = 0.5


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those far from every language that the corpus labels.

    Related languages in the same script are not told apart from known ones; such texts stay.
    """
    model = language_id.train_language_model(docs)
    judged = language_id.identify_language(docs, model)
    return judged.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("familiarity") >= FAMILIAR)).select(*docs.columns)


def civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents."""
    # All documents teach the model, also those that the stage before has dropped.
    chain = toxicity.train_chain(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                 ["quality", "toxic"])
    return toxicity.score_toxicity(docs, chain).where("NOT toxic").select(*docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their weights."""
    return mixing.apply_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return piece_tokenizer.encode_pieces(docs.select("doc_id", "lang", "source", "text"),
                                         vocabulary("piece_bpe_32k.model")).drop("text")


STAGES = [("language ID", identified), ("toxicity", civil), ("near duplicates", distinct),
          ("source mix", mixed), ("token ids", encoded)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
