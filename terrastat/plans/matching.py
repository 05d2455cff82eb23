"""Record linkage on the register: duplicate site groups and approximate site-name resolution.

Duplicate groups are connected components of a link graph whose links come from shared keys
(same area and normalised name; same contact number). A key shared by m sites is never
expanded into m² pairs: each of its sites is linked to the smallest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..operators.components import connected_components
from ..sources import feeds
from .load import site_ids, site_name_index
from .load import staff_unresolved_sites as unresolved_names

MIN_CONTACT_DIGITS = 7


def site_link_keys(sites: DataFrame) -> DataFrame:
    """(site_id, key) memberships: one key per (area, normalised name) and per contact."""
    name = text.normalise_name("site_name")
    by_name = sites.where(F.col("area_id").isNotNull()).select(
        "site_id", F.when(name != "", F.concat(F.lit("n|"), F.col("area_id").cast("string"),
                                               F.lit("|"), name)).alias("key"))
    digits = F.regexp_replace(F.coalesce(F.col("contact_1"), F.lit("")), "[^0-9]", "")
    by_contact = sites.select(
        "site_id", F.when(F.length(digits) >= MIN_CONTACT_DIGITS,
                          F.concat(F.lit("c|"), digits)).alias("key"))
    return by_name.unionByName(by_contact).where(F.col("key").isNotNull()).distinct()


def site_links(members: DataFrame) -> DataFrame:
    """Every site of a key linked to the key's smallest site."""
    first = members.groupBy("key").agg(F.min("site_id").alias("b")).select(
        F.col("key").alias("of"), F.xxhash64("key").alias("deal"), "b")
    # The second key gives the smallest sites a shuffle of their own, so that a hot key can be split.
    return (members.join(first, (F.col("key") == F.col("of")) & (F.xxhash64("key") == F.col("deal")))
            .select(F.col("site_id").alias("a"), "b"))


def site_duplicate_groups(sites: DataFrame) -> DataFrame:
    """Sites in a probable-duplicate group of two or more: site_id, group_id, group_size."""
    labels = connected_components(site_links(site_link_keys(sites))).select(
        F.col("node").alias("site_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, on="label").where(F.col("group_size") >= 2)
            .select("site_id", F.col("label").alias("group_id"), "group_size"))


# ---- approximate resolution of typed site names -------------------------------------------

SIMILARITY_THRESHOLD = 0.8
#: One edit changes at most this many trigrams of a name.
GRAMS_PER_EDIT = 3
#: Names are looked up among those of about their length, in bands of so many lengths.
LENGTHS_PER_BAND = 8


def _trigrams(norm: str) -> F.Column:
    """Distinct character trigrams of a normalised name's words, each word with a space at both ends."""
    return F.array_distinct(F.flatten(F.transform(_words(norm), lambda word: F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.substring(F.concat(F.lit(" "), word, F.lit(" ")), i, F.lit(3))))))


def _length(norm: str) -> F.Column:
    return F.length(F.array_join(_words(norm), " "))


def _numbers(norm: str) -> F.Column:
    return F.array_join(F.regexp_extract_all(F.col(norm), F.lit(r"(\d+)"), 1), " ")


def _words(norm: str) -> F.Column:
    return F.array_distinct(F.filter(F.split(F.col(norm), " "), lambda t: F.length(t) > 0))


def name_similarity(a: str, b: str) -> F.Column:
    """Similarity of two normalised names, 0 when their numbers differ.

    Words the names share ('école', 'élémentaire', …) are set aside and the edit distance is
    taken between the remaining words, relative to the longer remainder: a shared type prefix
    cannot make two different places look alike.
    """
    rest_a = F.array_join(F.array_except(_words(a), _words(b)), " ")
    rest_b = F.array_join(F.array_except(_words(b), _words(a)), " ")
    longer = F.greatest(F.length(rest_a), F.length(rest_b), F.lit(1))
    score = F.lit(1.0) - F.levenshtein(rest_a, rest_b) / longer
    return F.when(_numbers(a) == _numbers(b), score).otherwise(F.lit(0.0))


def staff_site_name_matching(staff_feed: DataFrame, site_feed: DataFrame,
                             threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Resolve typed staff site names that match no site exactly.

    1. exact match of the normalised name (case, accents, inner spaces ignored), the last site
       of a name winning as in the load;
    2. otherwise the site with the best ``name_similarity`` at or above ``threshold`` wins; when
       several sites share the best score the name is reported as 'ambiguous' and left unresolved.

    The threshold bounds how many edits may lie between two names, and so how many trigrams they
    can spoil. Sites are looked up by one trigram more than that, the rarest of the typed name,
    among sites with the same numbers and a length that the edits can reach: no similar site is missed.
    A pair is compared where its rarest common trigram brings it together, and nowhere else.

    One row per unresolved typed name other than 'nan': site_name, lines, matched_site_id,
    matched_site_name, similarity, method ('normalised', 'similar', 'ambiguous', or NULL when
    no site qualifies).
    """
    site_clean = feeds.site_feed_clean(site_feed)
    staff_clean = feeds.staff_feed_clean(staff_feed)
    names = unresolved_names(staff_clean, site_clean).where(
        ~text.is_missing_token("site_name"))
    sites = site_ids(site_clean)
    index = site_name_index(sites).withColumn("norm", text.normalise_name("site_name"))

    # 1. normalised exact match
    by_norm = index.groupBy("norm").agg(F.max_by(F.struct("site_id", "site_name"), "site_id")
                                        .alias("m"))
    typed = names.withColumn("norm", text.normalise_name("site_name"))
    exact = typed.join(by_norm, on="norm", how="left")

    # 2. the rarest trigrams of the rest
    keys = ["gram", "lengths", "numbers"]
    site_grams = index.select(F.col("site_id").alias("c_id"), F.col("site_name").alias("c_name"),
                              F.col("norm").alias("c_norm"), _length("norm").alias("length"),
                              _numbers("norm").alias("numbers"), F.explode(_trigrams("norm")).alias("gram"))
    gram_df = site_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    edits = F.floor(_length("norm") * ((1 - threshold) / threshold) + 1e-9).cast("int")
    pending = exact.where(F.col("m").isNull()).select(
        "site_name", "norm", edits.alias("edits"), _length("norm").alias("typed"), _numbers("norm").alias("numbers"))
    rarest = Window.partitionBy("site_name").orderBy("df", "gram")
    ranked = (pending.withColumn("gram", F.explode(_trigrams("norm"))).join(gram_df, on="gram", how="left")
              .withColumn("r", F.row_number().over(rarest))
              .withColumn("rarer", F.collect_list("gram").over(rarest.rowsBetween(Window.unboundedPreceding, -1))))
    shortest, longest = F.col("typed") - F.col("edits"), F.col("typed") + F.col("edits")
    band = lambda length: F.floor(length / LENGTHS_PER_BAND)
    blocks = ranked.where((F.col("r") <= GRAMS_PER_EDIT * F.col("edits") + 1) & F.col("df").isNotNull()).select(
        "site_name", "norm", "gram", "numbers", "rarer", shortest.alias("shortest"), longest.alias("longest"),
        F.explode(F.sequence(band(shortest), band(longest))).alias("lengths"))
    # Pairs are many and their names short: a fixed number of tasks compares them, and only similar ones are shuffled.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met_before = F.exists("rarer", lambda gram: F.contains(F.col("padded"), gram))
    candidates = (blocks.repartition(tasks, *keys)
                  .join(site_grams.withColumns({"lengths": band(F.col("length")), "padded": F.concat(F.lit(" "), "c_norm", F.lit(" "))})
                        .repartition(tasks, *keys), on=keys)
                  .where(F.col("length").between(F.col("shortest"), F.col("longest")) & ~met_before))
    qualified = candidates.select("site_name", "c_id", "c_name", name_similarity("norm", "c_norm").alias("score")).where(
        F.col("score") >= threshold)
    best = (qualified.groupBy("site_name", "score")
            .agg(F.count(F.lit(1)).alias("ties"), F.max_by(F.struct("c_id", "c_name", "score"), "c_id").alias("b"))
            .groupBy("site_name").agg(F.max_by(F.struct("ties", "b"), "score").alias("best")).select("site_name", "best.*"))
    unique = F.col("ties") == 1

    out = exact.join(best, on="site_name", how="left")
    return out.select(
        "site_name", "lines",
        F.coalesce(F.col("m.site_id"), F.when(unique, F.col("b.c_id"))).alias("matched_site_id"),
        F.coalesce(F.col("m.site_name"), F.when(unique, F.col("b.c_name")))
        .alias("matched_site_name"),
        F.when(F.col("m").isNotNull(), F.lit(1.0)).otherwise(F.col("b.score"))
        .alias("similarity"),
        F.when(F.col("m").isNotNull(), F.lit("normalised"))
        .when(unique, F.lit("similar"))
        .when(F.col("b").isNotNull(), F.lit("ambiguous")).alias("method"))
