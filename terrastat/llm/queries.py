"""Jobs over a folder of tables: each applies one operator to its whole table.

Every job has the form ``job(spark, data_dir) -> DataFrame``. Vocabularies are looked up in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from . import (collocations, language_id, main_text, mixing, near_duplicates, piece_tokenizer, token_counts, toxicity,
               url_filter, vector_search, whitening, word_tokenizer)

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, rules).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.train_language_model(documents.where("NOT held_out"))
    return language_id.identify_language(documents.select("doc_id", "held_out", "text"), model).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, main_text.learn_weights(pages)).drop("html")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.train_chain(documents, read_table(spark, data_dir, "labels"), ["quality", "toxic"])
    return toxicity.score_toxicity(documents, chain).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_tokenizer.encode_pieces(documents, vocabulary("piece_bpe_32k.model"), keep_ids=False).drop("text")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether it fits a context of 1,024."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of two and three words of every language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents").select("lang", "text"))


def word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text decoded from them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return word_tokenizer.encode_words(documents, vocabulary("word_bpe_49k.json"), keep_ids=False).drop("text")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
