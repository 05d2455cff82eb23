"""Duplicate site groups against a brute-force union-find, approximate profiles against exact
counts, and name matching on made-up names."""

import random
import re
import unicodedata
from datetime import datetime

from pyspark.sql import functions as F

from terrastat import jobs
from terrastat.functions import text
from terrastat.plans import matching, sketches
from terrastat.schemas import SITE_FEED, STAFF_FEED
from terrastat.tables import Register

from sqlcheck import duck


def _norm(s):
    s = "".join(c for c in unicodedata.normalize("NFD", s.lower()) if not unicodedata.combining(c))
    return " ".join(s.split())


def brute_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            same_name = (a[2] is not None and a[2] == b[2] and _norm(a[1]) != ""
                         and _norm(a[1]) == _norm(b[1]))
            da, db = (re.sub(r"\D", "", x[3] or "") for x in (a, b))
            same_contact = len(da) >= 7 and da == db
            if same_name or same_contact:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return sorted((m, min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g)


def test_duplicate_groups_match_brute_force(spark):
    # Made-up site rows: chains through names and contacts, blanks, accents, short numbers.
    rows = [(1, "École A", 1, "77 123 4567"), (2, "ecole  a", 1, None),
            (3, "Ecole B", 2, "771234567"), (4, "École A", 2, "123"), (5, "", 3, "123"),
            (6, "  ", 3, None), (7, "Centre C", None, "70 000 0000"),
            (8, "Centre D", 4, "700000000"), (9, "X", 5, "12 34 56"), (10, "x", 5, "9")]
    df = spark.createDataFrame(rows, "site_id long, site_name string, area_id long, "
                                     "contact_1 string")
    got = sorted(tuple(r) for r in matching.site_duplicate_groups(df).collect())
    assert got == brute_groups(rows)


def test_duplicate_groups_on_register(spark, sf001):
    sites = spark.read.parquet(f"{sf001}/sites.parquet")
    rows = [tuple(r) for r in sites.select("site_id", "site_name", "area_id", "contact_1")
            .collect()]
    got = sorted(tuple(r) for r in jobs.site_duplicate_groups(spark, sf001).collect())
    assert got == brute_groups(rows)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r[0]: r[1:] for r in duck(sf001).execute(
        sketches.APPROX_DISTINCT_PROFILE_EXACT_SQL).fetchall()}
    got = {r[0]: tuple(r[1:]) for r in jobs.approx_distinct_profile(spark, sf001).collect()}
    assert set(got) == set(exact)
    for district, values in got.items():
        assert values[0] == exact[district][0]
        for est, true in zip(values[1:], exact[district][1:]):
            assert abs(est - true) <= 0.05 * true


def test_quantiles_rank_error(spark, sf001):
    staff = spark.read.parquet(f"{sf001}/staff.parquet")
    got = jobs.seniority_quantiles(spark, sf001).collect()
    year = F.substring("entry_date", 1, 4)
    rows = (staff.where(F.col("corps").isNotNull() & (F.col("corps") != "")
                        & year.rlike("^[0-9]{4}$"))
            .select("corps", (F.lit(2024) - year.cast("int")).alias("s")).collect())
    values = {}
    for r in rows:
        values.setdefault(r.corps, []).append(r.s)
    assert {r.corps for r in got} == set(values)
    for r in got:
        vals = values[r.corps]
        assert r.staff == len(vals)
        for target, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            below = sum(v <= q for v in vals) / len(vals)
            strictly = sum(v < q for v in vals) / len(vals)
            assert strictly - 0.01 <= target <= below + 0.01


def test_name_matching_resolves_case_and_typos(spark):
    at = datetime(2024, 5, 2)
    # Made-up feed rows: one lower-case name, one typo, one unknown school.
    sites = [("S1", i + 2, at, n, "elementaire", "Mama", "Tivaro", "", "", "", "", "", "")
             for i, n in enumerate(["École élémentaire Ndiaga", "École élémentaire Koki",
                                    "Case des tout-petits Wufuna"])]
    staff = [("P1", i + 2, at, f"{i}/A", "N", "P", "F", n, "", "", "", "", "", "", "", "")
             for i, n in enumerate(["école élémentaire ndiaga", "École élémentaire Kokki",
                                    "Case des tout-petits Difuma", "École élémentaire Koki"])]
    out = {r.site_name: r for r in matching.staff_site_name_matching(
        spark.createDataFrame(staff, STAFF_FEED), spark.createDataFrame(sites, SITE_FEED))
        .collect()}
    assert set(out) == {"école élémentaire ndiaga", "École élémentaire Kokki",
                        "Case des tout-petits Difuma"}
    assert out["école élémentaire ndiaga"].method == "normalised"
    assert out["École élémentaire Kokki"].matched_site_name == "École élémentaire Koki"
    assert out["Case des tout-petits Difuma"].matched_site_id is None


def test_name_matching_equals_a_comparison_of_all_pairs(spark):
    """Made-up names, each with a few letters changed, dropped or added, words swapped or glued together."""
    at, draw = datetime(2024, 5, 2), random.Random(4)
    places = ["".join(draw.choices("abeiknorstu", k=draw.randint(2, 12))) for _ in range(60)]
    names = ["Tambacounda", "Tambac", "Bacounda", "Kourouma", "Lumda"] + [
        f"{draw.choice(['École élémentaire', 'CEM', 'Lycée', ''])} {p} {draw.choice(['', '', '2', draw.choice(places)])}".strip()
        for p in places]
    typed = {"Tambacoumda"}
    for name in names:
        letters = list(name)
        for _ in range(draw.randint(1, 4)):
            k = draw.randrange(len(letters))
            letters[k] = draw.choice(["", "x", letters[k] + "o", " "])
        typed |= {"".join(letters).strip() or "x", " ".join(reversed(name.split()))}
    sites = spark.createDataFrame([("S1", i + 2, at, n, "", "Mama", "Tivaro", "", "", "", "", "", "")
                                   for i, n in enumerate(names)], SITE_FEED)
    staff = spark.createDataFrame([("P1", i + 2, at, f"{i}/A", "N", "P", "F", n, "", "", "", "", "", "", "", "")
                                   for i, n in enumerate(sorted(typed))], STAFF_FEED)
    found = {r.site_name: r for r in matching.staff_site_name_matching(staff, sites).collect()}
    assert found["Tambacoumda"].matched_site_name == "Tambacounda"
    pairs = spark.createDataFrame([(t, n) for t in found for n in set(names)], "t string, n string").select(
        "t", text.normalise_name("t").alias("a"), text.normalise_name("n").alias("b")).withColumn(
        "score", F.when(F.col("a") == F.col("b"), 1.0).otherwise(matching.name_similarity("a", "b")))
    best = {r.t: r.score for r in pairs.groupBy("t").agg(F.max("score").alias("score")).collect()}
    assert sum(score >= 0.8 for score in best.values()) > 40
    assert {t: r.similarity for t, r in found.items()} == {t: s if s >= 0.8 else None for t, s in best.items()}


def test_register_reads_once_for_synthesis(spark, sf001, tmp_path):
    from terrastat.sinks import export
    reg = Register.read(spark, sf001)
    figures = export.synthesis_report(reg, str(tmp_path), "2024-12-31", run_id="t").first()
    shares = spark.read.json(str(tmp_path / "run_date=2024-12-31" / "run=t" / "type_share"))
    assert shares.agg(F.sum("sites")).first()[0] == figures.total_sites
    assert "site_type" in shares.columns


def test_bundle_export_round_trip(spark, sf0001, tmp_path):
    from terrastat.sinks import export
    reg = Register.read(spark, sf0001)
    staff = export.report_bundle_export(reg, str(tmp_path), "2024-12-31", run_id="t")
    folder = tmp_path / "run_date=2024-12-31" / "run=t"
    read_back = spark.read.option("header", True).option("escape", '"').csv(
        str(folder / "staff"))
    assert read_back.columns == ["last_name", "first_name", "gender", "corps", "grade", "job",
                                 "site_name", "area_name"]
    assert read_back.count() == reg.staff.count() == staff.count()
    sites = spark.read.option("header", True).option("escape", '"').csv(str(folder / "sites"))
    assert sites.count() == reg.sites.count()
    # CSV keeps row order across part files: names come back in the written order
    expected = [(r.last_name, r.first_name) for r in staff.collect()]
    assert [(r.last_name, r.first_name) for r in read_back.collect()] == expected


def test_search_page_json_keeps_nulls(spark, sf001, tmp_path):
    import json
    import pathlib
    out = tmp_path / "page"
    rows = jobs.staff_search_page(spark, sf001, json_out=str(out))
    objects = [json.loads(line) for f in sorted(pathlib.Path(out / "rows").glob("part-*.json"))
               for line in f.read_text().splitlines()]
    assert len(objects) == rows.count()
    assert all(set(o) == {"staff_id", "staff_no", "last_name", "first_name", "gender", "corps",
                          "grade", "job", "site_id", "site_name", "area_name", "district"}
               for o in objects)
    assert any(o["site_id"] is None for o in objects)
    meta = [json.loads(line) for f in pathlib.Path(out / "meta").glob("part-*.json")
            for line in f.read_text().splitlines()]
    assert meta == [{"total": rows.first().total, "pages": rows.first().pages, "page": 1,
                     "per_page": 25, "has_prev": False, "has_next": True}]


def test_exports_never_replace_earlier_output(spark, sf0001, tmp_path):
    import pytest
    from terrastat.sinks import export
    reg = Register.read(spark, sf0001)
    export.synthesis_report(reg, str(tmp_path), "2024-12-31", run_id="a")
    with pytest.raises(Exception):
        export.synthesis_report(reg, str(tmp_path), "2024-12-31", run_id="a")
    export.synthesis_report(reg, str(tmp_path), "2024-12-31")
    runs = sorted(p.name for p in (tmp_path / "run_date=2024-12-31").iterdir())
    assert len(runs) == 2 and "run=a" in runs


def test_name_matching_leaves_ties_unresolved(spark):
    at = datetime(2024, 5, 2)
    # Made-up feed rows: the typed name is one letter away from two different sites.
    sites = [("S1", i + 2, at, n, "elementaire", "Mama", "Tivaro", "", "", "", "", "", "")
             for i, n in enumerate(["École élémentaire Kabala", "École élémentaire Kabali"])]
    staff = [("P1", 2, at, "1/A", "N", "P", "F", "École élémentaire Kabalu", "", "", "", "", "",
              "", "", "")]
    row = matching.staff_site_name_matching(spark.createDataFrame(staff, STAFF_FEED),
                                            spark.createDataFrame(sites, SITE_FEED)).first()
    assert row.method == "ambiguous" and row.matched_site_id is None


def test_composite_views_agree(spark, sf001):
    from terrastat.plans import composite
    reg = composite.shared_register(Register.read(spark, sf001))
    try:
        dash = composite.dashboard_view(reg)
        total = dash["overview"].first().total_sites
        assert dash["sites_by_type"].agg(F.sum("sites")).first()[0] == total
        summary = composite.synthesis_view(reg)
        assert summary["key_figures"].first().total_sites == total
        assert summary["type_share"].agg(F.sum("sites")).first()[0] == total
    finally:
        for df in (reg.areas, reg.sites, reg.staff):
            df.unpersist()
