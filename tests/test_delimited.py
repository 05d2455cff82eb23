"""CSV line parsing compared with Python's csv module (an independent parser) line by line."""

import csv

import pytest
from pyspark.sql import functions as F

from terrastat.schemas import SITE_FILE_HEADERS, STAFF_FILE_HEADERS
from terrastat.sources import delimited, records


def python_parse(lines, prefix, headers):
    by_file = {}
    for r in lines:
        if r.file_name.startswith(prefix):
            by_file.setdefault(r.file_name, []).append(r)
    rows, bad = [], []
    for name, file_lines in by_file.items():
        file_lines.sort(key=lambda r: r.line_no)
        head = [h.strip() for h in next(csv.reader([file_lines[0].line_text], delimiter=";"))]
        for r in file_lines[1:]:
            if r.line_text == "":
                continue
            fields = next(csv.reader([r.line_text], delimiter=";"))
            if len(fields) < len(head):
                bad.append((name, r.line_no))
                continue
            values = [fields[head.index(h)] if h in head else "" for h in headers]
            rows.append((name, r.line_no, *values))
    return sorted(rows), sorted(bad)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("prefix,headers", [("sites_", SITE_FILE_HEADERS),
                                            ("staff_", STAFF_FILE_HEADERS)])
def test_parse_matches_python_csv(spark, data_root, folder, prefix, headers):
    lines = spark.read.parquet(f"{data_root}/{folder}/feed_lines.parquet")
    rows, quarantine = delimited.parse_lines(lines, prefix, headers)
    expected_rows, expected_bad = python_parse(lines.collect(), prefix, list(headers))
    assert sorted(tuple(r) for r in rows.collect()) == expected_rows
    assert sorted((r.file_name, r.line_no) for r in quarantine.collect()) == expected_bad


def test_quoted_fields_and_short_rows(spark):
    # Made-up file lines for the test.
    lines = spark.createDataFrame([
        (1, "sites_x.csv", 1, "nom_etablissement;commune;statut"),
        (2, "sites_x.csv", 2, '"a ""q""; b";  Mama ;Public'),
        (3, "sites_x.csv", 3, "only one"),
        (4, "sites_x.csv", 4, ""),
        (5, "sites_x.csv", 5, "x;y;z;extra"),
    ], "line_id long, file_name string, line_no int, line_text string")
    rows, quarantine = delimited.read_site_lines(lines)
    got = {r.line_no: r for r in rows.collect()}
    assert got[2].site_name == 'a "q"; b' and got[2].area_name == "  Mama "
    assert got[2].site_type == "" and got[5].status == "z"
    assert [r.line_no for r in quarantine.collect()] == [3]


def test_read_latin1_files(spark, tmp_path):
    path = tmp_path / "sites_a.csv"
    path.write_bytes("nom_etablissement;commune\r\nÉcole Ndèye;Mama\r\n".encode("latin-1"))
    lines = records.read_records(spark, str(path))
    rows, _ = delimited.read_site_lines(lines)
    assert [(r.site_name, r.area_name) for r in rows.collect()] == [("École Ndèye", "Mama")]


def test_fail_fast_names_the_first_malformed_line(spark):
    import pytest
    # Made-up file lines for the test.
    lines = spark.createDataFrame([
        (1, "staff_x.csv", 1, "matricule;nom;prenom"),
        (2, "staff_x.csv", 2, "1/A;DIOP;Awa"),
        (3, "staff_x.csv", 3, "2/B;FALL"),
    ], "line_id long, file_name string, line_no int, line_text string")
    with pytest.raises(delimited.MalformedLinesError, match="staff_x.csv line 3"):
        delimited.read_staff_lines(lines, fail_fast=True)


def test_round_trip_of_random_fields(spark):
    import io
    import random
    rnd = random.Random(7)
    # Made-up field values: separators, quotes, spaces and accents inside values.
    alphabet = list("ab ;\"éÉ'-x") + [" "]
    headers = list(SITE_FILE_HEADERS)
    rows, expected = [], []
    for f in range(3):
        order = headers[:]
        rnd.shuffle(order)
        out = io.StringIO()
        writer = csv.writer(out, delimiter=";", lineterminator="\n")
        writer.writerow(order)
        values = []
        for _ in range(40):
            record = {h: "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))
                      for h in order}
            writer.writerow([record[h] for h in order])
            values.append(record)
        for i, line in enumerate(out.getvalue().splitlines(), start=1):
            rows.append((len(rows) + 1, f"sites_{f}.csv", i, line))
        expected += [(f"sites_{f}.csv", i + 2, *[r[h] for h in headers])
                     for i, r in enumerate(values)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, "
                                        "line_text string")
    parsed, quarantine = delimited.read_site_lines(lines)
    assert sorted(tuple(r) for r in parsed.collect()) == sorted(expected)
    assert quarantine.count() == 0


def test_lines_of_a_file_without_header_are_quarantined(spark):
    # Made-up file lines for the test: the second file lost its header line.
    lines = spark.createDataFrame([
        (1, "sites_a.csv", 1, "nom_etablissement;commune"),
        (2, "sites_a.csv", 2, "École A;Mama"),
        (3, "sites_b.csv", 2, "École B;Kasi"),
    ], "line_id long, file_name string, line_no int, line_text string")
    rows, quarantine = delimited.read_site_lines(lines)
    assert [(r.file_name, r.site_name) for r in rows.collect()] == [("sites_a.csv", "École A")]
    assert [(r.file_name, r.line_no, r.reason) for r in quarantine.collect()] == [
        ("sites_b.csv", 2, "no header line")]


def test_stray_and_many_quotes(spark):
    # Made-up lines: a stray quote is an ordinary character, thousands of quotes are no problem.
    lines = ['Mama;École 5";Public', '"a;b";"c ""d""";', f'"{"x" + 20_000 * chr(34)}";z']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(
        F.transform(delimited.split_fields("line"), delimited.unquote).alias("f")).collect()
    assert rows[0].f == ["Mama", 'École 5"', "Public"]
    assert rows[1].f == ["a;b", 'c "d"', ""]
    assert [len(f) for f in rows[2].f] == [10_001, 1]
