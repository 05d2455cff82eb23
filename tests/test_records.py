"""Records of delimited files against Python's csv module, and backups of whole tables."""

import csv
import io
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from terrastat.schemas import SITE
from terrastat.sinks import backup, single_file
from terrastat.sources import delimited, records
from terrastat.tables import Register

from sqlcheck import rows_of


@pytest.fixture
def small_splits(spark):
    """Many splits even of small files."""
    names = {"spark.sql.files.maxPartitionBytes": "97b", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("seed", range(4))
def test_records_equal_the_csv_module(spark, tmp_path, small_splits, seed):
    """Made-up fields with line breaks, separators and quotes, some of which stand in unquoted fields."""
    rnd = random.Random(seed)
    expected = {}
    for name in ("sites_a.csv", "sites b.csv"):
        text, rows = "", []
        for _ in range(120):
            fields = ["".join(rnd.choices(["a", "é", " ", ";", '"', "\n", "\n", "x" * 30], k=rnd.randint(0, 5))) for _ in range(3)]
            row = ";".join(f if f[:1] not in ('"', "") and not set(f) & {";", "\n"} and rnd.random() < 0.7 else '"' + f.replace('"', '""') + '"'
                           for f in fields)
            rows.append((text.count("\n") + 1, fields))
            text += row + rnd.choice(["\n", "\r\n"])
        (tmp_path / name).write_bytes(text.encode("latin-1"))
        assert [fields for _, fields in rows] == [*csv.reader(io.StringIO(text, newline=""), delimiter=";")]
        expected |= {(name, line): fields for line, fields in rows}
    read = records.read_records(spark, str(tmp_path))
    assert read.rdd.getNumPartitions() > 1
    found = read.select("file_name", "line_no", F.transform(delimited.split_fields("line_text"), delimited.unquote).alias("f")).collect()
    assert len(found) == len(expected) and {(r.file_name, r.line_no): r.f for r in found} == expected


def test_a_quote_that_is_never_closed_swallows_nothing(spark, tmp_path, small_splits):
    lines = ["a;b", '1;"x', 'y"', '2;"z', *(f"{i};w" for i in range(3, 60))]  # made-up lines
    (tmp_path / "f.csv").write_text("\n".join(lines))
    found = {r.line_no: r.line_text for r in records.read_records(spark, str(tmp_path)).collect()}
    assert found == {1: "a;b", 2: '1;"x\ny"'} | {i + 1: line for i, line in enumerate(lines) if i >= 3}
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "e.csv").write_text("")
    assert records.read_records(spark, str(tmp_path / "empty")).count() == 0


def test_one_file_in_order(spark, tmp_path):
    lines = spark.range(1000).repartition(7).orderBy("id").select(F.col("id").cast("string"))
    path = single_file.write_one_file(lines, "id", str(tmp_path / "new" / "ids.txt"))
    assert open(path).read() == "id\n" + "".join(f"{i}\n" for i in range(1000))
    assert [p.name for p in (tmp_path / "new").iterdir()] == ["ids.txt"]
    with pytest.raises(FileExistsError):
        single_file.write_one_file(lines, "id", path)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_restored_register_equals_the_register(spark, tmp_path, request, folder):
    register = Register.read(spark, request.getfixturevalue(folder))
    backup.back_up_register(register, str(tmp_path / "files"))
    assert sorted(p.name for p in (tmp_path / "files").iterdir()) == ["areas.csv", "sites.csv", "staff.csv"]
    restored = backup.restore_register(spark, str(tmp_path / "files"), str(tmp_path / "register"), "1")
    for name in backup.TABLES:
        before, after = getattr(register, name), getattr(restored, name)
        assert before.count() == after.count() and before.exceptAll(after).count() == 0


def test_odd_values_survive(spark, tmp_path, small_splits):
    """Made-up values: every kind of line break, blanks, quotes, extreme numbers and microseconds."""
    texts = [None, "", " ", '"', '""', ";", "\n", "\r", "\r\n", "a\u0085b ", ' "x";\n"y" ', "\n\n", "\\", "é\x00"]
    numbers = [None, 0.1 + 0.2, -0.0, 1e300, 5e-324, float("inf"), 1 / 3]
    at = datetime(2024, 3, 31, 2, 30, 0, 123456, tzinfo=timezone.utc)
    rows = [tuple({"site_id": i, "site_name": texts[i % 14], "coord_x": numbers[i % 7], "notes": texts[(i * 5 + 3) % 14],
                   "created_at": at if i % 3 else None}.get(c) for c in SITE.names) for i in range(200)]
    table = spark.createDataFrame(rows, SITE)
    path = backup.back_up(table, str(tmp_path / "sites.csv"))
    restored = backup.restore(spark, path, SITE)
    assert sorted(map(repr, rows_of(restored))) == sorted(map(repr, rows_of(table)))
    assert backup.restore(spark, backup.back_up(table.limit(0), str(tmp_path / "none.csv")), SITE).count() == 0
