"""Unit rules of the register on tiny literal frames: matching, trimming, years, rounding,
rates, keys, labels, paging and surrogate ids."""

from pyspark.sql import functions as F

from terrastat.functions import codes, metrics, text
from terrastat.operators import paging, ranking


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_contains_folds_ascii_only(spark):
    df = one_col(spark, ["PRIVE", "PRIVÉ", "privé", "Privé laïc", None])
    got = [r[0] for r in df.select(text.contains_ci("x", "Privé")).collect()]
    assert got == [False, False, True, True, None]


def test_wildcards_and_backslash(spark):
    df = one_col(spark, ["ComXAss", "Com_Ass", "a\\b", "ab"])
    assert [r[0] for r in df.select(text.contains_ci("x", "Com_Ass")).collect()] == [
        True, True, False, False]
    assert [r[0] for r in df.select(text.contains_ci("x", "\\b")).collect()] == [
        False, False, True, False]


def test_unicode_trim(spark):
    df = one_col(spark, ["  a\u001c\u0085", "\t b 　", "  "])
    assert [r[0] for r in df.select(text.uni_trim("x")).collect()] == ["a", "b", ""]


def test_year_of_lenient(spark):
    # The first four characters are taken before leading spaces are skipped: ' 199' gives 199.
    df = one_col(spark, ["", "20x4-01-01", None, "01/02/2003", " 1999-01-01", "abc"])
    assert [r[0] for r in df.select(metrics.year_of("x")).collect()] == [0, 20, None, 1, 199, 0]


def test_round_half_away_from_zero(spark):
    df = one_col(spark, [0.25, 0.35, 2.25, 1.05, 12.35], "double")
    assert [r[0] for r in df.select(F.round("x", 1)).collect()] == [0.3, 0.4, 2.3, 1.1, 12.4]


def test_rate_over_zero_is_null(spark):
    row = spark.createDataFrame([(1, 0), (1, 3)], "a long, b long").select(
        metrics.rate("a", "b"), metrics.ratio_or_zero("a", "b")).collect()
    assert row[0][0] is None and row[0][1] == 0.0 and row[1][0] == 33.3


def test_key_equals_numeric_text(spark):
    df = spark.createDataFrame([(12,), (13,)], "k long")
    for typed, expected in (("12", [12]), (" 12 ", [12]), ("12.0", [12]), ("x", [])):
        assert [r.k for r in df.where(text.key_equals("k", typed)).collect()] == expected


def test_gender_and_placement_labels(spark):
    df = spark.createDataFrame([("M", 1, None), ("H", None, "S1"), ("F", None, ""),
                                ("X", None, None), (None, None, None)],
                               "gender string, site_id long, service string")
    out = df.select(codes.gender_label(), codes.assignment_label(),
                    codes.is_unassigned()).collect()
    assert [r[0] for r in out] == ["Homme", "Homme", "Femme", "X", None]
    assert [r[1] for r in out] == ["Affecté Établissement", "Affecté Service", "Non Affecté",
                                   "Non Affecté", "Non Affecté"]
    assert [r[2] for r in out] == [False, False, True, True, True]


def test_formats(spark):
    row = spark.createDataFrame([(1234567, 1, 0)], "n long, a long, b long").select(
        metrics.format_thousands("n"), metrics.format_percent("a", "b")).first()
    assert tuple(row) == ("1 234 567", "0%")


def test_seniority_band_edges(spark):
    df = one_col(spark, [None, "2015-01-01", "2014-12-31", "2005-01-01", "1995-06-01", "1994"])
    got = [r[0] for r in df.select(metrics.seniority_band("x")).collect()]
    assert got == ["Non renseigné", "Moins de 10 ans", "10-20 ans", "10-20 ans", "20-30 ans",
                   "Plus de 30 ans"]


def test_page_metadata(spark):
    total = spark.createDataFrame([(101,)], "total long")
    row = paging.page_info(total, 3, 50).first()
    assert (row.pages, row.has_prev, row.has_next) == (3, True, False)


def test_pages_concatenate_to_listing(spark):
    df = spark.createDataFrame([(i, f"n{i % 7}") for i in range(1, 58)], "id long, name string")
    pages = [paging.page_of(df, ["name", "id"], p, 10).collect() for p in range(1, 8)]
    flat = [r.id for page in pages for r in page]
    assert flat == [r.id for r in df.orderBy("name", "id").collect()]


def test_keyset_page_follows_offset_page(spark):
    df = spark.createDataFrame([(i, f"n{i % 5}") for i in range(1, 40)], "id long, name string")
    first = paging.page_of(df, ["name", "id"], 1, 10).collect()
    after = (first[-1].name, first[-1].id)
    assert paging.keyset_page(df, ["name", "id"], after, 10).collect() == \
        paging.page_of(df, ["name", "id"], 2, 10).collect()


def test_page_validation():
    import pytest
    for page, per_page in ((0, 10), (1, 0), (1, 10_000), (-1, -1)):
        with pytest.raises(ValueError):
            paging.validate_page(page, per_page)


def test_sequential_ids_match_global_rank(spark):
    rows = [(f"b{i % 13}", i * 7 % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "batch string, line long").distinct()
    got = ranking.sequential_ids(df, ["batch", "line"], "id", partitions=5)
    expected = sorted((b, ln) for b, ln in set(rows))
    assert [(r.batch, r.line) for r in got.orderBy("id").collect()] == expected
    assert [r.id for r in got.orderBy("id").collect()] == list(range(1, len(expected) + 1))


def test_normalised_name(spark):
    df = one_col(spark, ["  École   ÉLÉMENTAIRE Ndèye "])
    assert df.select(text.normalise_name("x")).first()[0] == "ecole elementaire ndeye"


def test_pages_past_the_end_are_empty_and_bad_pages_rejected(spark, sf001):
    import pytest
    from terrastat.plans import sites, staff
    from terrastat.tables import Register
    reg = Register.read(spark, sf001)
    assert sites.site_search_page(reg, page=10_000).count() == 0
    assert staff.staff_listing_page(reg, page=10_000).count() == 0
    info = sites.site_listing_count(reg, search="no such site anywhere").first()
    assert (info.total, info.pages, info.has_next) == (0, 0, False)
    with pytest.raises(ValueError):
        sites.site_listing_page(reg, page=0)
    with pytest.raises(ValueError):
        staff.staff_search_page(reg, per_page=100_000)


def test_id_lists_and_frames_select_the_same_rows(spark, sf001):
    from terrastat.plans import sites, staff
    from terrastat.tables import Register
    reg = Register.read(spark, sf001)
    ids = [3, 97, 194, 999_999]
    by_list = sites.site_detail(reg, ids)
    by_frame = sites.site_detail(reg, spark.createDataFrame([(i,) for i in ids], "site_id long"))
    assert sorted(by_list.collect()) == sorted(by_frame.collect())
    assert "In(site_id" in by_list._jdf.queryExecution().executedPlan().toString()
    assert staff.staff_detail(reg, [1009, 2018]).count() == staff.staff_detail(
        reg, spark.createDataFrame([(1009,), (2018,)], "staff_id long")).count()


def test_rosters_have_the_staff_of_every_site(spark, sf001):
    from terrastat.plans import sites
    from terrastat.tables import Register
    reg = Register.read(spark, sf001)
    assigned = sorted(r.staff_id for r in reg.staff.where("site_id IS NOT NULL").select("staff_id").collect())
    for roster in (sites.site_roster, sites.site_roster_sheet):
        assert sorted(r.staff_id for r in roster(reg).select("staff_id").collect()) == assigned
    assert sites.site_roster(reg).columns == reg.staff.columns
