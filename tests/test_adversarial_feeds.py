"""Every load stage against its defining SQL on seeded feeds built to be awkward: tabs,
no-break spaces and U+001C around values, 'nan' tokens, blank keys, copies of lines, one area
under several districts, repeated staff numbers, and empty feeds."""

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest

from terrastat.schemas import AREA, SITE_FEED, STAFF_FEED

from sqlcheck import assert_same, duck
from test_load import CASES

# Made-up feed values; the padding characters are deliberate.
PAD = ["", " ", "\t", " ", "  ", "\u001c", "　"]
SITE_NAMES = ["École A", "École B", "Daara C", "nan", "", "NaN", "Case D"]
AREAS = ["Mama", "mama", "Kasi", "nan", "", "Mavo"]
DISTRICTS = ["Tivaro", "Garlo", "", "Sambéla"]
STAFF_NOS = ["1/A", "2/B", "3/C", "", " ", "4/D", "5/E", "6/F"]


def build(seed: int, n_sites: int, n_staff: int):
    rnd = random.Random(seed)
    pick = rnd.choice
    at = datetime(2024, 3, 1)

    def pad(v):
        return pick(PAD) + v + pick(PAD)

    site_rows = []
    for i in range(n_sites):
        row = (f"S2024030{i % 3}-0", i + 2, at + timedelta(days=pick([0, 1, 5])),
               pad(pick(SITE_NAMES)), pad(pick(["elementaire", "", "daara"])),
               pad(pick(AREAS)), pad(pick(DISTRICTS)), pad(pick(["", "rurale", "nan"])),
               pad(pick(["Public", "", "Privé"])), "", pad(pick(["", "Dir"])), pick(["", "77"]),
               "")
        site_rows.append(row)
        if rnd.random() < 0.2:
            site_rows.append(row)
    staff_rows = []
    for i in range(n_staff):
        row = (f"P2024030{i % 4}-1", i + 2, at + timedelta(days=pick([0, 3, 40])),
               pad(pick(STAFF_NOS)), pad(pick(["DIOP", "", "nan", "Fall"])),
               pad(pick(["Awa", ""])), pad(pick(["M", "F", "", "f"])),
               pad(pick(SITE_NAMES + ["Inconnue", "école a"])),
               pad(pick(["nan", "", "EPS", "Arabe"])), pad(pick(["", "Classe 1"])),
               pad(pick(["", "Enseignant"])), pick(["", "77"]), pad(pick(["", "Titulaire"])),
               pad(pick(["", "Instituteur"])), pad(pick(["", "S1"])),
               pad(pick(["", "2010-01-01", "20x4-01-01"])))
        staff_rows.append(row)
        if rnd.random() < 0.2:
            staff_rows.append(row)
    return site_rows, staff_rows


SHAPES = {"empty": (0, 0, 0), "small": (3, 30, 120), "wide": (4, 400, 3000)}


@pytest.fixture(scope="module", params=list(SHAPES))
def feeds_folder(request, spark):
    seed, n_sites, n_staff = SHAPES[request.param]
    site_rows, staff_rows = build(seed, n_sites, n_staff)
    folder = tempfile.mkdtemp(prefix=f"feeds-{request.param}-")
    areas = [(1, "Mama", "Tivaro", "Tivaro", datetime(2023, 9, 1)),
             (7, "Zeta", None, "Tivaro", datetime(2023, 9, 1))]
    for name, rows, schema in (("site_feed", site_rows, SITE_FEED),
                               ("staff_feed", staff_rows, STAFF_FEED), ("areas", areas, AREA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


LOAD_CASES = [c for c in CASES if c[0] not in ("load_final_stats", "register_integrity_checks")]


@pytest.mark.parametrize("name,sql,ordered", LOAD_CASES, ids=[c[0] for c in LOAD_CASES])
def test_load_stage_matches_sql(spark, feeds_folder, name, sql, ordered):
    from terrastat import jobs
    assert_same(getattr(jobs, name)(spark, feeds_folder), duck(feeds_folder), sql,
                ordered=ordered)
