"""CSV and JSON exports, and the two combined reports built on them.

CSV: header row, standard quoting with doubled quotes, empty strings kept as empty
fields, CRLF line ends; written as one file, or as a folder of part files in row order, in both
cases by many tasks (no single-task ``coalesce(1)``). JSON: one object per row with NULL fields written as ``null``, not dropped.
Outputs of one run go under ``<root>/run_date=<yyyy-MM-dd>/run=<run id>/``: a target that
already exists is an error, so an export never replaces (deletes) earlier output.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes, text
from ..operators.joins import staff_with_site, with_area
from ..plans import composite
from ..plans.sites import site_filter, staff_per_site
from ..session import checkpoint_dir
from ..tables import Register
from .single_file import write_one_file


def run_folder(root: str, run_date: date | str, run_id: str | None = None) -> str:
    """``<root>/run_date=<date>/run=<run id>``; a fresh run id unless one is given."""
    if run_id is None:
        run_id = f"{datetime.now(timezone.utc):%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/run_date={run_date}/run={run_id}"


def export_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None,
               encoding: str = "UTF-8") -> str:
    """Write ``df`` as CSV (optionally renaming columns to display headers)."""
    out = df if headers is None else df.select(*[F.col(c).alias(h) for c, h in headers.items()])
    (out.write.mode("errorifexists").option("header", True).option("quote", '"')
     .option("escape", '"').option("emptyValue", "").option("lineSep", "\r\n")
     .option("encoding", encoding).csv(path))
    return path


def csv_field(value: Column) -> Column:
    """A value as CSV text: quoted only where a comma, a quote or a line break needs it, NULL as an empty field."""
    field = F.coalesce(value.cast("string"), F.lit(""))
    return F.when(field.rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(field)


def export_csv_file(df: DataFrame, path: str) -> str:
    """Write ``df`` in its order as one CSV file (UTF-8) with a single header line.

    The file must be new, on a store that can join files or be written at several places (see ``single_file``).
    """
    names = [f'"{c.replace(chr(34), chr(34) * 2)}"' if set(c) & set(',"\r\n') else c for c in df.columns]
    # The file writer ends lines with a line feed.
    fields = [csv_field(F.col(f"`{c.replace('`', '``')}`")) for c in df.columns]
    return write_one_file(df.select(F.concat(F.concat_ws(",", *fields), F.lit("\r")).alias("line")), ",".join(names) + "\r", path)


def export_json(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def export_page_json(rows: DataFrame, info: DataFrame, path: str) -> str:
    """Write one result page as JSON: ``<path>/rows`` (one object per row, NULLs kept) and
    ``<path>/meta`` (one object with the page metadata, also for a page without rows)."""
    export_json(rows, f"{path}/rows")
    export_json(info, f"{path}/meta")
    return path


def bundle_sites(reg: Register) -> DataFrame:
    """Site section of the combined export, ordered by district, area, name, id."""
    sites = reg.sites.select("site_id", "site_name", "site_type", "status", "director",
                             "contact_1", "area_id")
    sites = with_area(sites, reg.areas, "area_name", "district", spread_by=None)
    return (sites.orderBy(F.asc_nulls_first("district"), F.asc_nulls_first("area_name"),
                          "site_name", "site_id")
            .select("site_name", "site_type", "status", "area_name", "district", "director",
                    "contact_1"))


def bundle_staff(reg: Register) -> DataFrame:
    """Staff section of the combined export, ordered by name then id."""
    staff = reg.staff.select("staff_id", "last_name", "first_name", "gender", "corps", "grade",
                             "job", "site_id")
    staff = staff_with_site(staff, reg.sites, "site_name", areas=reg.areas,
                            area_cols=("area_name",))
    return (staff.select("staff_id", "last_name", "first_name", "gender", "corps", "grade",
                         "job", "site_name", "area_name")
            .orderBy("last_name", "first_name", "staff_id"))


def report_bundle_export(reg: Register, root: str, run_date: date | str,
                         run_id: str | None = None) -> DataFrame:
    """Write both sections as CSV folders under one run-dated path; return the staff section."""
    folder = run_folder(root, run_date, run_id)
    export_csv(bundle_sites(reg), f"{folder}/sites")
    checkpoint_dir(reg.staff.sparkSession)
    # Written and returned, but joined and sorted once; a checkpoint keeps the order of rows.
    staff = bundle_staff(reg).checkpoint()
    export_csv(staff.drop("staff_id"), f"{folder}/staff")
    return staff


def synthesis_report(reg: Register, root: str, run_date: date | str,
                     run_id: str | None = None) -> DataFrame:
    """Key figures, type shares and top areas written as JSON sections; returns key figures.

    All three come from the same ``Register`` — the same file listings of the three tables —
    so their totals agree.
    """
    folder = run_folder(root, run_date, run_id)
    checkpoint_dir(reg.staff.sparkSession)
    sections = composite.synthesis_view(reg)
    sections["key_figures"] = sections["key_figures"].checkpoint()
    for name, df in sections.items():
        export_json(df, f"{folder}/{name}")
    return sections["key_figures"]


# Column headers of the site export, in output order.
SITE_EXPORT_HEADERS = {
    "site_name": "Nom Établissement", "code": "Code", "site_type": "Type", "status": "Statut",
    "area_name": "Commune", "district": "Arrondissement", "director": "Directeur",
    "contact_1": "Contact 1", "contact_2": "Contact 2", "director_email": "Email Directeur",
    "address": "Adresse", "coord_x": "Longitude", "coord_y": "Latitude",
    "staff_count": "Nombre Personnel",
}


def site_export(reg: Register, search: str = "", site_type: str = "", area_id: str = "",
                status: str = "Priv") -> DataFrame:
    """Filtered site export rows in name order (columns named by ``SITE_EXPORT_HEADERS``)."""
    sites = reg.sites.where(site_filter(search, site_type, area_id, status))
    sites = with_area(sites, reg.areas, "area_name", "district", spread_by=None)
    return staff_per_site(sites, reg.staff, "staff_count").orderBy("site_name", "site_id").select(
        *[F.col(c).alias(h) for c, h in SITE_EXPORT_HEADERS.items()])


# Column headers of the staff export, in output order.
STAFF_EXPORT_HEADERS = [
    "Nom", "Prénom", "Genre", "Corps", "Grade", "Fonction", "Diplôme Académique",
    "Diplôme Professionnel", "Service", "Établissement", "Commune", "Contact",
    "Date Entrée Enseignement", "Statut Affectation",
]


def staff_export(reg: Register, search: str = "", corps: str = "", job: str = "",
                 sex: str = "M", placement: str = "affecte") -> DataFrame:
    """Filtered staff export with decoded gender and placement label, in name order.

    ``sex``: 'M' (male codes) or 'F'; ``placement``: 'affecte' (a site or a non-blank
    service) or 'non_affecte'.
    """
    cond = F.lit(True)
    if text.is_given(search):
        cond = cond & text.any_contains(["last_name", "first_name"], search.strip())
    if text.is_given(corps):
        cond = cond & F.coalesce(F.col("corps") == corps, F.lit(False))
    if text.is_given(job):
        cond = cond & F.coalesce(F.col("job") == job, F.lit(False))
    if sex == "M":
        cond = cond & F.coalesce(codes.is_male(), F.lit(False))
    elif sex == "F":
        cond = cond & F.coalesce(codes.is_female(), F.lit(False))
    if placement == "affecte":
        cond = cond & codes.is_assigned()
    elif placement == "non_affecte":
        cond = cond & codes.is_unassigned()
    staff = staff_with_site(reg.staff.where(cond), reg.sites, "site_name", areas=reg.areas,
                            area_cols=("area_name",))
    values = [F.col("last_name"), F.col("first_name"), codes.gender_label(), F.col("corps"),
              F.col("grade"), F.col("job"), F.col("degree_academic"),
              F.col("degree_professional"), F.col("service"), F.col("site_name"),
              F.col("area_name"), F.col("contact"), F.col("entry_date"),
              codes.assignment_label()]
    return (staff.orderBy("last_name", "first_name", "staff_id")
            .select(*[v.alias(h) for v, h in zip(values, STAFF_EXPORT_HEADERS)]))
