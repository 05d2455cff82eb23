"""Exports as one CSV file."""

import csv
import io

import pytest

from terrastat import jobs
from terrastat.sinks.export import export_csv_file

# Made-up values with everything that CSV has to quote, and what it must leave alone.
VALUES = ["plain", 'say "so"', "a, b", "two\nlines", "cr\rhere", "", None, " spaces ", "Éco;le", '"']


def as_python_writes(columns, rows):
    out = io.StringIO()
    csv.writer(out).writerows([columns, *rows])
    return out.getvalue().encode()


@pytest.mark.parametrize("parts", [1, 7])
def test_file_equals_that_of_a_single_writer(spark, tmp_path, parts):
    rows = [(i, VALUES[i % len(VALUES)], VALUES[i * 3 % 7]) for i in range(200)]
    table = spark.createDataFrame(rows, "id int, `name, full` string, `a.b` string").repartitionByRange(parts, "id").sortWithinPartitions("id")
    path = tmp_path / "out" / "table.csv"
    export_csv_file(table, str(path))
    assert path.read_bytes() == as_python_writes(table.columns, rows)
    assert [f.name for f in path.parent.iterdir() if not f.name.startswith(".")] == ["table.csv"]
    with pytest.raises(FileExistsError):
        export_csv_file(table, str(path))


def test_empty_table_has_a_header_line(spark, tmp_path):
    export_csv_file(spark.createDataFrame([], "a int, b string"), str(tmp_path / "none.csv"))
    assert (tmp_path / "none.csv").read_bytes() == b"a,b\r\n"


@pytest.mark.parametrize("job", [jobs.site_export, jobs.staff_export])
def test_register_exports_are_single_files(spark, sf0001, tmp_path, job):
    rows = job(spark, sf0001, csv_out=str(tmp_path / "rows.csv"))
    with open(tmp_path / "rows.csv", newline="", encoding="utf-8") as file:
        header, *lines = csv.reader(file)
    assert header == rows.columns and len(lines) == rows.count() > 0
    assert [line[0] for line in lines] == [row[0] or "" for row in rows.collect()]
