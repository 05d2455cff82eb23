"""Operators on small tables with odd rows: NULLs, empty texts, copies, other columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrastat.llm import fingerprints, mixing, near_duplicates, url_filter, vector_search

WORDS = [f"word{i}" for i in range(400)]
#: Made-up documents: 1 and 2 have the same words, 3 is a near copy, 4 shares half with them.
DOCUMENTS = [(1, " ".join(WORDS[:200]), "a"), (2, " ".join(WORDS[:200]).upper() + "!", "a"),
             (3, " ".join(WORDS[:100] + ["new"] + WORDS[101:200]), None), (4, " ".join(WORDS[100:300]), "b"),
             (5, None, "b"), (6, "", "a"), (7, "?!", None), (8, "one", "a")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(DOCUMENTS, "doc_id bigint, text string, source string")


def test_near_duplicates(documents):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8}
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_edited_copies_of_a_third_of_the_table_are_found(spark):
    """Made-up texts: each copy has two words of its own, which leaves 0.81 of its shingles in common with the first text."""
    original = WORDS[:100]
    copies = [[f"new{i}x{k}" if k in (10 + i % 5, 50 + i % 5) else w for k, w in enumerate(original)] for i in range(3500)]
    others = [[f"other{i}x{k}" for k in range(30)] for i in range(7000)]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([original, *copies, *others])],
                                      "doc_id bigint, text string").repartition(8, "doc_id")
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents).collect()}
    apart = sum(classes[i] != 0 for i in range(3501))
    assert apart <= 3  # samples miss one pair in some thousands
    assert all(classes[i] == i for i in range(3501, 10501))


def test_one_of_each_is_kept_with_missing_and_repeated_ids(spark):
    """Made-up rows: copies under one id, under a missing id and under another one, and different texts under one id."""
    one, two, three = (" ".join(WORDS[i:i + 50]) for i in (0, 100, 200))
    rows = [(None, one), (7, one), (7, one), (3, one), (None, two), (None, two), (7, three)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, one), (None, two), (7, three)], key=str)


def test_weights_do_not_depend_on_partitions(spark):
    """Made-up texts, a third of which share a passage."""
    texts = [" ".join((WORDS[:30] if i % 3 == 0 else []) + [f"own{i}x{k}" for k in range(20)]) for i in range(600)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(600, None), (601, "")], "doc_id bigint, text string")
    one, many = (near_duplicates.common_shingles(documents.repartition(n, "doc_id")) for n in (1, 90))
    assert one == many and len(one[0]) == len(one[1]) == 26
    _, times, weights = near_duplicates.Weigher(one).weigh(texts[0].split())
    assert sorted(weights < times)[-26:] == [True] * 26 and (weights < times).sum() == 26


def test_copies_in_one_group_make_no_links(spark):
    documents = spark.createDataFrame([(i, " ".join(WORDS[:60])) for i in range(400)] + [(400, " ".join(WORDS[:59]))],
                                      "doc_id bigint, text string")
    crowd = documents.select("doc_id", F.when(F.col("doc_id") < 400, 0).otherwise(F.col("doc_id")).alias("group"))
    weigher = spark.sparkContext.broadcast(near_duplicates.Weigher(({}, {})))
    assert near_duplicates.possible_links(crowd.where("doc_id < 400"), documents, weigher).count() == 0
    assert near_duplicates.possible_links(crowd, documents, weigher).count() == 400


def test_possible_links_are_few_and_miss_none(spark):
    """Made-up texts that share a passage: every similar pair is found, and far fewer pairs than there are."""
    random = np.random.default_rng(3)
    texts = []
    for i in range(150):
        own = [f"own{i}x{k}" for k in range(random.integers(5, 60))]
        texts.append(texts[i - 1][:-4] if i % 5 == 4 else WORDS[:100] + own)
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    weigher = near_duplicates.Weigher(({}, {}))
    found = near_duplicates.possible_links(documents.select("doc_id", F.col("doc_id").alias("group")), documents,
                                           spark.sparkContext.broadcast(weigher)).collect()
    found = {(r.a, r.b) for r in found}
    sets = [set(weigher.weigh(t)[0].tolist()) for t in texts]
    similar = {(a, b) for a in range(150) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(similar) >= 30 and similar <= found
    assert len(found) < 2 * len(similar) + 50


def test_texts_that_share_much_but_not_enough_are_no_possible_links(spark):
    """Made-up texts with six places of two variants each; texts with over two different places are not similar."""
    places = [8 + 15 * k for k in range(6)]
    texts = [[f"variant{i >> places.index(k) & 1}" if k in places else w for k, w in enumerate(WORDS[:100])] for i in range(64)]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    weigher = spark.sparkContext.broadcast(near_duplicates.Weigher(({}, {})))
    found = {(r.a, r.b) for r in near_duplicates.possible_links(
        documents.select("doc_id", F.col("doc_id").alias("group")), documents, weigher).collect()}
    similar = {(a, b) for a in range(64) for b in range(a) if (a ^ b).bit_count() <= 2}
    assert similar <= found and len(found) < 1.2 * len(similar)


def test_similar_texts_are_not_compared_in_all_pairs(spark, monkeypatch):
    """Made-up copies with one edit each; those with the first and last ids have three, so they are like none of the others."""
    def edited(i):
        places = {(10, 50, 90)[k] + i % 7 for k in range(3)} if i < 30 or i >= 330 else {10 + i % 80}
        return " ".join(f"new{i}x{k}" if k in places else w for k, w in enumerate(WORDS[:100]))

    compared = []
    compare = near_duplicates.similar_pairs
    monkeypatch.setattr(near_duplicates, "similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    documents = spark.createDataFrame([(i, edited(i)) for i in range(360)], "doc_id bigint, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents).collect()}
    assert {classes[i] for i in range(30, 330)} == {30}
    assert sum(compared) < 15_000  # of 64,620 pairs


def test_only_texts_with_candidates_go_to_comparisons(spark, monkeypatch):
    """Made-up rows: near copies, also under a missing id and under one that a different text has as well, and texts like no other."""
    one, two = WORDS[:100], WORDS[200:300]
    rows = [(1, one), (2, one[:-1]), (2, two), (3, two[:-1]), (None, one[:-2]), (4, []), (None, WORDS[350:])]
    rows += [(i, [f"own{i}x{k}" for k in range(30)]) for i in range(10, 40)]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in rows] + [(5, None)], "doc_id bigint, text string")
    ids = []
    for name in ("similar_pairs", "possible_links"):
        monkeypatch.setattr(near_duplicates, name, lambda some, texts, weigher, f=getattr(near_duplicates, name):
                            ids.append(sorted((r.doc_id for r in texts.collect()), key=str)) or f(some, texts, weigher))
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, None: None, 4: 4, 5: 5} | {i: i for i in range(10, 40)}
    assert ids == [[1, 2, 2, 3]] * 4


def test_mix_comes_near_its_targets(documents):
    rows = mixing.mix_sources(documents).collect()
    assert sorted(r.doc_id for r in rows) == [d[0] for d in DOCUMENTS]
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(r.taken <= 3 * r.size for r in rows)
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("b.net", "/en/", "allow")], "host string, path string, verdict string")
    urls = ["http://A.B.net/en/x?q", "http://b.net/de/", "https://xb.net/en/1", "http://net", "b.net/en/", None, "http://c.org/"]
    pages = spark.createDataFrame([(u, "mine", 1) for u in urls], "url string, rule string, best int")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert found == {urls[0]: ("b.net/en/", "allow"), urls[1]: ("net/", "block"), urls[2]: ("net/", "block"),
                     urls[3]: (None, "allow"), urls[4]: (None, "allow"), None: (None, "allow"), urls[6]: (None, "allow")}


def test_short_edited_texts_stay_alike(spark):
    """Twelve words, of which the last three are replaced."""
    rows = spark.createDataFrame([(" ".join(WORDS[i:i + 12]), " ".join(WORDS[i:i + 9] + ["new", "last", "words"])) for i in range(0, 380, 12)],
                                 "a string, b string")
    marks = rows.select(*(fingerprints.hashes(fingerprints.fingerprint(c)).alias(c) for c in "ab"))
    near = [r[0] for r in marks.select(fingerprints.likeness("a", "b")).collect()]
    assert sum(n > 0 for n in near) >= 0.9 * len(near)


def test_shared_passage_leaves_a_shared_mark(spark):
    passage = WORDS[:fingerprints.K + fingerprints.W - 1]
    texts = [WORDS[100:170] + passage + WORDS[200:230], WORDS[300:333] + passage + WORDS[240:290], [], ["few", "words"]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id int, text string").withColumn(
        "marks", fingerprints.fingerprint("text")).select("id", fingerprints.hashes("marks").alias("h"),
                                                          fingerprints.positions("marks").alias("p")).orderBy("id").collect()
    assert set(rows[0].h) & set(rows[1].h)
    assert rows[2].h == [] and len(rows[3].h) == 1 and rows[3].p == [0]
    assert all(b - a <= fingerprints.W for a, b in zip(rows[0].p, rows[0].p[1:]))


@pytest.mark.parametrize("size", [1.0, 1e-7, 1e6])
def test_neighbours_of_all_sizes_and_lengths(spark, size):
    """Made-up vectors of two lengths, some of them repeated, and some that can't be searched."""
    random = np.random.default_rng(6)
    vectors = [*(random.normal(size=(300, 8)) * size).tolist(), *(random.normal(size=(60, 3)) * size).tolist()]
    vectors[7] = vectors[9] = vectors[8]
    rows = [*enumerate(vectors), (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [size] * 5)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=5).collect()
    right = 0
    for query in range(0, 360, 10):
        near = sorted((-np.dot(v, vectors[query]), i) for i, v in enumerate(vectors) if i != query and len(v) == len(vectors[query]))[:5]
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        right += len({i for _, i in near} & {i for _, i in own})
    assert right >= 0.95 * 36 * 5 and {r.query_id for r in found} == set(range(0, 360, 10))
