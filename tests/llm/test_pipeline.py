"""The corpus from end to end, and its first stage on texts that it must drop."""

import corpus_pipeline
from terrastat.llm import main_text
from terrastat.tables import read_table


def test_texts_in_unknown_languages_are_dropped(spark, sf0001):
    documents = read_table(spark, sf0001, "documents")
    # Made-up texts: another script, no letter, none at all.
    strange = spark.createDataFrame([(-1, "Это слова другого языка, которых никто не знает."), (-2, "12 !?"), (-3, None)],
                                    "doc_id bigint, text string")
    kept = corpus_pipeline.identified(spark, documents.unionByName(strange, allowMissingColumns=True), sf0001)
    assert kept.columns == documents.columns
    lettered = documents.where("text rlike '[a-zA-Z]'")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in lettered.select("doc_id").collect()}


def test_corpus_from_end_to_end(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    known = {r.doc_id for r in read_table(spark, sf0001, "documents").select("doc_id").collect()}
    result = rows.select("doc_id", "n_tokens").collect()
    assert result and {r.doc_id for r in result} <= known and all(r.n_tokens > 1 for r in result)


def test_main_text_learned_from_marked_pages(spark, sf0001):
    pages = read_table(spark, sf0001, "pages")
    odd = spark.createDataFrame([(-1, None), (-2, "")], "page_id bigint, html string")
    rows = main_text.extract_main_text(pages.unionByName(odd, allowMissingColumns=True), main_text.learn_weights(pages)).collect()
    assert all((r.text == "") == (r.page_id < 0) and r.n_chars == len(r.text) for r in rows)
