"""Exports and search pages, read back from the files that the jobs write."""

from datetime import datetime

import pytest

from terrastat import jobs
from terrastat.schemas import AREA, SITE, STAFF, columns

AT = datetime(2024, 5, 2)


def rows_of(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns(schema)) for r in rows], schema)


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    """A made-up register: two private schools, one public; staff at a school, at a service, and nowhere."""
    folder = tmp_path_factory.mktemp("register")
    site = {"created_at": AT, "area_id": 1}
    person = {"created_at": AT, "first_name": "P"}
    tables = {
        "areas": (AREA, [{"area_id": 1, "area_name": "Mama", "district": "Nord", "department": "T", "created_at": AT}]),
        "sites": (SITE, [site | {"site_id": 1, "site_name": 'École "B"', "status": "Privé", "address": "Rue 1; près du marché",
                                 "coord_x": -13.5, "coord_y": 13.7},
                         site | {"site_id": 2, "site_name": "Amitié", "status": "Privé", "area_id": None},
                         site | {"site_id": 3, "site_name": "Centre", "status": "Public"}]),
        "staff": (STAFF, [person | {"staff_id": 1, "last_name": "Ba", "gender": "H", "site_id": 1},
                          person | {"staff_id": 2, "last_name": "Sy", "gender": "F", "site_id": 1},
                          person | {"staff_id": 3, "last_name": "Aw", "gender": "M", "service": "Paie"},
                          person | {"staff_id": 4, "last_name": "Ly", "gender": "M", "service": ""}]),
    }
    for name, (schema, rows) in tables.items():
        rows_of(spark, schema, rows).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def read_csv(spark, path):
    return spark.read.option("header", True).option("escape", '"').csv(str(path))


def test_site_export(spark, register, tmp_path):
    result = jobs.site_export(spark, register, csv_out=str(tmp_path / "sites"))
    written = read_csv(spark, tmp_path / "sites")
    assert written.columns == result.columns == [
        "Nom Établissement", "Code", "Type", "Statut", "Commune", "Arrondissement", "Directeur", "Contact 1", "Contact 2",
        "Email Directeur", "Adresse", "Longitude", "Latitude", "Nombre Personnel"]
    rows = [(r[0], r[4], r["Adresse"], r["Longitude"], r["Nombre Personnel"]) for r in written.collect()]
    assert rows == [("Amitié", None, None, None, "0"), ('École "B"', "Mama", "Rue 1; près du marché", "-13.5", "2")]


def test_staff_export(spark, register, tmp_path):
    jobs.staff_export(spark, register, csv_out=str(tmp_path / "men"))
    rows = [(r["Nom"], r["Genre"], r["Établissement"], r["Statut Affectation"]) for r in read_csv(spark, tmp_path / "men").collect()]
    assert rows == [("Aw", "Homme", None, "Affecté Service"), ("Ba", "Homme", 'École "B"', "Affecté Établissement")]
    nowhere = jobs.staff_export(spark, register, csv_out=str(tmp_path / "nowhere"), placement="non_affecte")
    assert [(r["Nom"], r["Statut Affectation"]) for r in nowhere.collect()] == [("Ly", "Non Affecté")]


@pytest.mark.parametrize("job, search", [(jobs.site_search_page, {"search": "none"}), (jobs.staff_search_page, {"corps": "none"})])
def test_search_without_hits_has_metadata(spark, register, tmp_path, job, search):
    assert job(spark, register, json_out=str(tmp_path / "page"), **search).count() == 0
    meta = spark.read.json(str(tmp_path / "page" / "meta")).collect()
    assert [(m.total, m.pages, m.page) for m in meta] == [(0, 0, 1)]
