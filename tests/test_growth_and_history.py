"""Growth, coverage, assignment history, merged staff and registers loaded from files."""

import math
import os

import pytest
from sqlcheck import assert_same, duck

from terrastat import jobs
from terrastat.plans import coverage, history, load, trends
from terrastat.schemas import SITE, STAFF
from terrastat.tables import Register

QUERIES = [(jobs.headcount_by_year, trends.HEADCOUNT_BY_YEAR_SQL),
           (jobs.staff_assignment_history, history.STAFF_ASSIGNMENT_HISTORY_SQL),
           (jobs.staff_register_merge, history.STAFF_REGISTER_MERGE_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", QUERIES, ids=lambda q: getattr(q, "__name__", ""))
def test_equals_its_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=False)


def kilometres(a, b):
    (lon, lat), (lon2, lat2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def check_distances(sites, found):
    rows = [r for r in sites.select("site_id", "site_type", "coord_x", "coord_y").collect()
            if None not in r[2:] and abs(r.coord_x) <= 180 and abs(r.coord_y) <= 90]
    goals = {r.site_id: r[2:] for r in rows if r.site_type == "moyen_second"}
    asking = {r.site_id: r[2:] for r in rows if r.site_type == "elementaire"}
    found = found.collect()
    assert {r.site_id for r in found} == set(asking)
    for r in found:
        nearest = min(kilometres(asking[r.site_id], g) for g in goals.values())
        assert r.distance_km == pytest.approx(nearest, abs=1e-6)
        assert kilometres(asking[r.site_id], goals[r.nearest_site_id]) == pytest.approx(nearest, abs=1e-6)


def test_nearest_school_equals_a_comparison_with_all(spark, sf001):
    check_distances(Register.read(spark, sf001).sites, jobs.nearest_secondary_school(spark, sf001))


def test_nearest_school_across_the_date_line_the_pole_and_the_globe(spark):
    places = [(179.9, 10.0), (-179.9, 10.1), (0.0, 89.9), (180.0, 89.8), (10.0, -60.0), (10.0, -60.0),
              (float("nan"), 0.0), (None, 1.0), (200.0, 0.0), (-75.0, 40.0)]
    rows = [(i, kind, x, y) for i, (x, y) in enumerate(places) for kind in ["elementaire"]]
    rows += [(100, "moyen_second", -179.8, 10.0), (101, "moyen_second", 90.0, 89.9), (102, "moyen_second", 10.0, -60.0),
             (103, "moyen_second", None, None)]
    sites = load.conform(spark.createDataFrame(rows, "site_id long, site_type string, coord_x double, coord_y double"), SITE)
    check_distances(sites, coverage.nearest_secondary_school(sites))
    lonely = coverage.nearest_secondary_school(sites.where("site_type = 'elementaire'")).collect()
    assert len(lonely) == 7 and all(r.nearest_site_id is None and r.distance_km is None for r in lonely)


def test_targets_with_and_without_rows(spark, sf001):
    reg = Register.read(spark, sf001)
    staff, sites = reg.staff.count(), reg.sites.count()
    first = trends.kpi_targets(reg).first()
    assert first.basis_text == f"{staff:,}/{sites:,}".replace(",", " ")
    assert first.value_text == f"{first.value:.1f}" and first.gap == pytest.approx(4 - first.value)
    empty = trends.kpi_targets(Register(reg.areas.limit(0), reg.sites.limit(0), reg.staff.limit(0))).collect()
    assert [(r.value, r.value_text, r.basis_text, r.gap) for r in empty] == [
        (None, "0", "0/0", None), *[(None, "0%", "0/0", None)] * 3]
    assert jobs.kpi_targets(spark, sf001).count() == 4


def test_merging_twice_changes_only_the_action(spark, sf001):
    reg, clean = Register.read(spark, sf001), jobs.staff_feed_clean(spark, sf001)
    once = history.staff_register_merge(reg.staff, reg.sites, clean).checkpoint()
    twice = history.staff_register_merge(once.select(*STAFF.names), reg.sites, clean)
    assert once.drop("action").exceptAll(twice.drop("action")).isEmpty()
    assert twice.where("action = 'added'").isEmpty()


def test_latin_1_files_become_a_register_that_reports_can_read(spark, tmp_path):
    # Made-up files, with a short line and a line without a name.
    (tmp_path / "sites_a.csv").write_bytes(
        "nom_etablissement;commune;statut\nÉcole 1;Lumé;Public\nÉcole 2;;Privé\n;Lumé;Public\nshort\n".encode("latin-1"))
    (tmp_path / "staff_a.csv").write_bytes(
        "matricule;nom;prenom;genre;etablissement\n1;Sané;Awa;F;École 1\n2;Ba;Ali;M;\n".encode("latin-1"))
    target = str(tmp_path / "register")
    row = jobs.register_from_files(spark, "", files=str(tmp_path / "*.csv"), target=target).first()
    assert row.asDict() == {
        "total_sites": 2, "total_staff": 2, "total_areas": 1, "public_sites": 1, "private_sites": 1, "male_staff": 1,
        "female_staff": 1, "sites_with_area": 1, "staff_at_site": 1, "duplicate_staff_numbers": 0, "lines_quarantined": 2}
    assert jobs.report_key_figures(spark, target).first().total_sites == 2
    assert jobs.view_site_complete(spark, target).count() == 2
    assert Register.read(spark, target).areas.where("created_at IS NULL").isEmpty()
