"""Runnable jobs: each takes a ``SparkSession`` and a data folder holding the tables as
``<name>.parquet`` and returns the result DataFrame (nothing is collected).

Register reports read ``areas``, ``sites`` and ``staff``; parameters keep their documented
defaults and can be passed as keyword arguments.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.metrics import display_timestamp
from .plans import (coverage, directory, history, ledger, load, matching, options, overview, placement, reports, search,
                    sheets, sites, sketches, staff, trends)
from .session import checkpoint_dir, stored
from .sinks import export, publish
from .sources import delimited, feeds, records
from .streaming import site_counts
from .tables import Register, read_table, table_path


def _reg(spark: SparkSession, data_dir: str) -> Register:
    return Register.read(spark, data_dir)


def _written_page(spark: SparkSession, rows: DataFrame, info: DataFrame, path: str) -> DataFrame:
    """Write a page and its metadata as JSON; returns the same rows with the totals on each."""
    checkpoint_dir(spark)
    rows, info = rows.checkpoint(), info.checkpoint()
    export.export_page_json(rows, info, path)
    # One row of metadata: the page keeps its order.
    return rows.crossJoin(F.broadcast(info.select("total", "pages")))


def _written_csv(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write an export as CSV and return the same rows, computed once.

    A path that ends in ``.csv`` becomes one file, any other a folder of parts, which object stores need.
    """
    checkpoint_dir(spark)
    rows = rows.checkpoint()
    (export.export_csv_file if path.endswith(".csv") else export.export_csv)(rows, path)
    return rows


# Dashboard overview
def overview_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return overview.overview_stats(_reg(spark, data_dir), **params)


def overview_grades(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return overview.overview_grades(_reg(spark, data_dir), **params)


def sites_by_type(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return overview.sites_by_type(_reg(spark, data_dir), **params)


def top_areas_by_sites(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return overview.top_areas_by_sites(_reg(spark, data_dir), **params)


def staff_by_corps_top8(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return overview.staff_by_corps_top8(_reg(spark, data_dir), **params)


def staff_by_grade_top10(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return overview.staff_by_grade_top10(_reg(spark, data_dir), **params)


def staff_by_job_top8(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return overview.staff_by_job_top8(_reg(spark, data_dir), **params)


# Sites
def site_type_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_type_stats(_reg(spark, data_dir), **params)


def site_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_stats(_reg(spark, data_dir), **params)


def site_type_profile(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_type_profile(_reg(spark, data_dir), **params)


def site_completeness(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_completeness(_reg(spark, data_dir), **params)


def site_type_analysis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_type_analysis(_reg(spark, data_dir), **params)


def area_analysis_asis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.area_analysis_asis(_reg(spark, data_dir), **params)


def area_analysis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.area_analysis(_reg(spark, data_dir), **params)


def site_type_performance(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_type_performance(_reg(spark, data_dir), **params)


def area_site_counts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.area_site_counts(_reg(spark, data_dir), **params)


def site_geo(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_geo(_reg(spark, data_dir), **params)


def site_detail(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_detail(_reg(spark, data_dir), **params)


def site_roster(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_roster(_reg(spark, data_dir), **params)


def site_roster_sheet(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_roster_sheet(_reg(spark, data_dir), **params)


def site_staff_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_staff_stats(_reg(spark, data_dir), **params)


def sites_of_type(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.sites_of_type(_reg(spark, data_dir), **params)


def site_listing_page(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_listing_page(_reg(spark, data_dir), **params)


def site_listing_count(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.site_listing_count(_reg(spark, data_dir), **params)


def site_search_page(spark: SparkSession, data_dir: str, json_out: str | None = None,
                     **params) -> DataFrame:
    """The data-service site search; the page is also written as JSON with its metadata."""
    rows, info = sites.site_search(_reg(spark, data_dir), **params)
    return _written_page(spark, rows, info, json_out or export.run_folder(
        _work_folder(spark, data_dir, "site-search"), date.today()))


def view_site_complete(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sites.view_site_complete(_reg(spark, data_dir), **params)


# Staff
def staff_listing_page(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.staff_listing_page(_reg(spark, data_dir), **params)


def staff_listing_count(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.staff_listing_count(_reg(spark, data_dir), **params)


def staff_search_page(spark: SparkSession, data_dir: str, json_out: str | None = None,
                      **params) -> DataFrame:
    """The data-service staff search; the page is also written as JSON with its metadata."""
    rows, info = staff.staff_search(_reg(spark, data_dir), **params)
    return _written_page(spark, rows, info, json_out or export.run_folder(
        _work_folder(spark, data_dir, "staff-search"), date.today()))


def staff_of_corps(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.staff_of_corps(_reg(spark, data_dir), **params)


def corps_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.corps_stats(_reg(spark, data_dir), **params)


def corps_grades(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.corps_grades(_reg(spark, data_dir), **params)


def staff_unassigned(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.staff_unassigned(_reg(spark, data_dir), **params)


def staff_unassigned_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.staff_unassigned_stats(_reg(spark, data_dir), **params)


def central_staff(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.central_staff(_reg(spark, data_dir), **params)


def central_staff_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.central_staff_stats(_reg(spark, data_dir), **params)


def central_staff_jobs(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.central_staff_jobs(_reg(spark, data_dir), **params)


def staff_totals(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.staff_totals(_reg(spark, data_dir), **params)


def staff_by_corps_gender_top8(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.staff_by_corps_gender_top8(_reg(spark, data_dir), **params)


def corps_analysis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.corps_analysis(_reg(spark, data_dir), **params)


def job_analysis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.job_analysis(_reg(spark, data_dir), **params)


def grade_analysis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.grade_analysis(_reg(spark, data_dir), **params)


def qualification_top15(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.qualification_top15(_reg(spark, data_dir), **params)


def district_staff(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.district_staff(_reg(spark, data_dir), **params)


def staff_detail(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.staff_detail(_reg(spark, data_dir), **params)


def view_staff_complete(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return staff.view_staff_complete(_reg(spark, data_dir), **params)


# Reports
def report_home_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_home_stats(_reg(spark, data_dir), **params)


def report_key_figures(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_key_figures(_reg(spark, data_dir), **params)


def report_kpis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_kpis(_reg(spark, data_dir), **params)


def report_type_share(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_type_share(_reg(spark, data_dir), **params)


def report_top_areas_asis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_top_areas_asis(_reg(spark, data_dir), **params)


def report_top_areas(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_top_areas(_reg(spark, data_dir), **params)


def report_type_status(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_type_status(_reg(spark, data_dir), **params)


def report_geo_rate(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_geo_rate(_reg(spark, data_dir), **params)


def report_area_type(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_area_type(_reg(spark, data_dir), **params)


def report_corps_grade(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_corps_grade(_reg(spark, data_dir), **params)


def report_qualifications(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_qualifications(_reg(spark, data_dir), **params)


def report_seniority(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_seniority(_reg(spark, data_dir), **params)


def report_district_coverage_asis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_district_coverage_asis(_reg(spark, data_dir), **params)


def report_district_coverage(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_district_coverage(_reg(spark, data_dir), **params)


def report_area_density_asis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_area_density_asis(_reg(spark, data_dir), **params)


def report_area_density(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_area_density(_reg(spark, data_dir), **params)


def report_critical_areas(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_critical_areas(_reg(spark, data_dir), **params)


def report_benchmarks(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reports.report_benchmarks(_reg(spark, data_dir), **params)


# Selection menus
def options_site(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return options.options_site(_reg(spark, data_dir), **params)


def options_staff(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return options.options_staff(_reg(spark, data_dir), **params)


def options_staff_notnull(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return options.options_staff_notnull(_reg(spark, data_dir), **params)


def options_area_site_names(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return options.options_area_site_names(_reg(spark, data_dir), **params)


# Feeds and the register load
def _site_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.site_feed_clean(read_table(spark, data_dir, "site_feed"))


def _staff_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.staff_feed_clean(read_table(spark, data_dir, "staff_feed"))


def csv_read_sites(spark: SparkSession, data_dir: str, quarantine_out: str | None = None
                   ) -> DataFrame:
    """Site file lines as text fields by header name; malformed lines go to quarantine."""
    rows, quarantine = delimited.read_site_lines(read_table(spark, data_dir, "feed_lines"))
    publish.publish(quarantine, quarantine_out or _work_folder(spark, data_dir, "quarantine"),
                    "site_lines", load.new_version())
    return rows


def csv_read_staff(spark: SparkSession, data_dir: str, quarantine_out: str | None = None
                   ) -> DataFrame:
    """Staff file lines as text fields by header name; malformed lines go to quarantine."""
    rows, quarantine = delimited.read_staff_lines(read_table(spark, data_dir, "feed_lines"))
    publish.publish(quarantine, quarantine_out or _work_folder(spark, data_dir, "quarantine"),
                    "staff_lines", load.new_version())
    return rows


def site_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _site_clean(spark, data_dir)


def site_feed_rejects(spark: SparkSession, data_dir: str, quarantine_out: str | None = None
                      ) -> DataFrame:
    """Unusable site lines, also written to the quarantine table."""
    rejects = feeds.site_feed_rejects(read_table(spark, data_dir, "site_feed"))
    root = quarantine_out or _work_folder(spark, data_dir, "quarantine")
    publish.publish(rejects, root, "site_feed", load.new_version())
    return publish.read_published(spark, root, "site_feed")


def staff_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staff_clean(spark, data_dir)


def staff_feed_rejects(spark: SparkSession, data_dir: str, quarantine_out: str | None = None
                       ) -> DataFrame:
    """Unusable staff lines with their reason, also written to the quarantine table."""
    rejects = feeds.staff_feed_rejects(read_table(spark, data_dir, "staff_feed"))
    root = quarantine_out or _work_folder(spark, data_dir, "quarantine")
    publish.publish(rejects, root, "staff_feed", load.new_version())
    return publish.read_published(spark, root, "staff_feed")


def _register_target(spark: SparkSession, data_dir: str, target: str | None) -> str:
    return target or _work_folder(spark, data_dir, "register")


def area_dimension(spark: SparkSession, data_dir: str, target: str | None = None,
                   **params) -> DataFrame:
    """The area dimension, published as the ``areas`` table of ``target``."""
    areas = load.area_dimension(_site_clean(spark, data_dir), **params)
    root = _register_target(spark, data_dir, target)
    publish.publish(areas, root, "areas", load.new_version())
    return publish.read_published(spark, root, "areas")


def area_dimension_append(spark: SparkSession, data_dir: str, target: str | None = None,
                          **params) -> DataFrame:
    """The existing areas plus the feed's new names, published as a new areas version."""
    merged = load.area_dimension_append(read_table(spark, data_dir, "areas"),
                                        _site_clean(spark, data_dir), **params)
    root = _work_folder(spark, data_dir, "areas-append") if target is None else target
    publish.publish(merged, root, "areas", load.new_version())
    return publish.read_published(spark, root, "areas")


def _site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    site_clean = stored(_site_clean(spark, data_dir))
    return load.site_load(site_clean, load.area_dimension(site_clean))


def site_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Loaded site lines; the site table (register schema) is published under ``target``."""
    rows = stored(_site_rows(spark, data_dir))
    publish.publish(load.site_table(rows), _register_target(spark, data_dir, target), "sites",
                    load.new_version())
    return rows


def staff_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Loaded staff lines; the staff table is published only when no staff number repeats."""
    sites = load.site_ids(_site_clean(spark, data_dir))
    # Numbering reads its input twice: once for a sample, then to put it in order.
    lines = stored(_staff_clean(spark, data_dir).drop("status"))
    rows = stored(load.staff_load(lines, sites))
    if load.staff_number_duplicates(rows).isEmpty():
        publish.publish(load.staff_table(rows), _register_target(spark, data_dir, target),
                        "staff", load.new_version())
    return rows


def staff_number_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.staff_number_duplicates(_staff_clean(spark, data_dir))


def staff_unresolved_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.staff_unresolved_sites(_staff_clean(spark, data_dir),
                                       _site_clean(spark, data_dir))


def register_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.register_integrity_checks(_reg(spark, data_dir))


def load_profile_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_profile_sites(_site_clean(spark, data_dir))


def load_profile_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_profile_staff(_staff_clean(spark, data_dir))


def load_final_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_final_stats(_reg(spark, data_dir))


def register_full_refresh(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return load.full_refresh_from_folder(spark, data_dir, **params)


# Jobs with side outputs: without an explicit folder they write under the session's shared
# checkpoint folder, in a sub-folder keyed by the input folder.
def _work_folder(spark: SparkSession, data_dir: str, kind: str) -> str:
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{key}"


def feed_batch_ledger(spark: SparkSession, data_dir: str, ledger_root: str | None = None
                      ) -> DataFrame:
    root = ledger_root or _work_folder(spark, data_dir, "ledger")
    return ledger.update_ledger(spark, root, read_table(spark, data_dir, "site_feed"),
                                read_table(spark, data_dir, "staff_feed"))


def staff_feed_stream_site_counts(spark: SparkSession, data_dir: str,
                                  work_dir: str | None = None) -> DataFrame:
    work = work_dir or _work_folder(spark, data_dir, "stream-site-counts")
    # The pattern fits a single file and a folder of part files alike.
    site_counts.run_site_counts(spark, f"{table_path(data_dir, 'staff_feed')}*", "*.parquet", work)
    return site_counts.site_counts(spark, work)


def report_bundle_export(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         run_date: str | None = None, run_id: str | None = None) -> DataFrame:
    root = out_root or _work_folder(spark, data_dir, "exports")
    return export.report_bundle_export(_reg(spark, data_dir), root,
                                       run_date or date.today().isoformat(), run_id)


def synthesis_report(spark: SparkSession, data_dir: str, out_root: str | None = None,
                     run_date: str | None = None, run_id: str | None = None) -> DataFrame:
    root = out_root or _work_folder(spark, data_dir, "synthesis")
    return export.synthesis_report(_reg(spark, data_dir), root,
                                   run_date or date.today().isoformat(), run_id)


def site_export(spark: SparkSession, data_dir: str, csv_out: str | None = None, **params) -> DataFrame:
    return _written_csv(spark, export.site_export(_reg(spark, data_dir), **params), csv_out or export.run_folder(
        _work_folder(spark, data_dir, "site-export"), date.today()) + "/sites.csv")


def staff_export(spark: SparkSession, data_dir: str, csv_out: str | None = None, **params) -> DataFrame:
    return _written_csv(spark, export.staff_export(_reg(spark, data_dir), **params), csv_out or export.run_folder(
        _work_folder(spark, data_dir, "staff-export"), date.today()) + "/staff.csv")


# Approximate profiles and record linkage
def approx_distinct_profile(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sketches.approx_distinct_profile(_reg(spark, data_dir), **params)


def seniority_quantiles(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return sketches.seniority_quantiles(_reg(spark, data_dir), **params)


def site_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.site_duplicate_groups(read_table(spark, data_dir, "sites"))


def staff_site_name_matching(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return matching.staff_site_name_matching(read_table(spark, data_dir, "staff_feed"),
                                             read_table(spark, data_dir, "site_feed"), **params)


# Growth, targets and coverage
def headcount_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.headcount_by_year(_reg(spark, data_dir))


def kpi_targets(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Indicators against their targets, also written as a report that states when it was made."""
    root = out_root or _work_folder(spark, data_dir, "kpi-targets")
    report = trends.kpi_targets(_reg(spark, data_dir))
    publish.publish(report.withColumn("created", display_timestamp(F.current_timestamp())), root, "kpi_targets",
                    load.new_version())
    return publish.read_published(spark, root, "kpi_targets").drop("created")


def nearest_secondary_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.nearest_secondary_school(read_table(spark, data_dir, "sites"))


# Registers from files, and what their staff lines say over time
def register_from_files(spark: SparkSession, data_dir: str, files: str | None = None,
                        target: str | None = None) -> DataFrame:
    """Load delimited files into a new register and report key figures of it.

    ``files`` is a path or pattern of ISO-8859-1 files; without it the lines come from the ``feed_lines``
    table. Reports run on the new register when ``target`` is given to them as their data folder.
    """
    lines = records.read_records(spark, files) if files else read_table(spark, data_dir, "feed_lines")
    target = target or f"{_work_folder(spark, data_dir, 'files-register')}-{uuid.uuid4().hex[:8]}"
    return load.register_from_files(spark, lines, target, load.new_version())


def staff_assignment_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Assignment periods, published as the table ``assignments``."""
    root = _register_target(spark, data_dir, target)
    periods = history.staff_assignment_history(_staff_clean(spark, data_dir), read_table(spark, data_dir, "sites"))
    publish.publish(periods, root, "assignments", load.new_version())
    return publish.read_published(spark, root, "assignments")


def staff_place_on_date(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Each person's place by the staff files on ``date`` (``yyyy-MM-dd``), or on the day of their registration."""
    return history.staff_place_on_date(read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "sites"),
                                       _staff_clean(spark, data_dir), date)


def staff_register_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The merged staff register, published whole as a new version of ``staff`` under ``target``."""
    root = target or _work_folder(spark, data_dir, "merged-register")
    merged = history.staff_register_merge(read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "sites"),
                                          _staff_clean(spark, data_dir))
    publish.publish(merged, root, "staff", load.new_version())
    return publish.read_published(spark, root, "staff").select(
        "staff_id", "staff_no", *history.UPDATED, "site_id", "action")


# Placement, sheets, directory and search
def placement_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    return placement.placement_proposal(read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "staff"))


def site_staffing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.site_staffing_by_month(_staff_clean(spark, data_dir))


def site_sheets(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Sheets of all sites; sheets and their staff lists are published as ``site_sheets`` and ``site_sheet_staff``."""
    root, version = out_root or _work_folder(spark, data_dir, "sheets"), load.new_version()
    publish.publish(sheets.sheet_staff(read_table(spark, data_dir, "staff")), root, "site_sheet_staff", version)
    publish.publish(sheets.site_sheets(_reg(spark, data_dir)), root, "site_sheets", version)
    return publish.read_published(spark, root, "site_sheets")


def staff_directory_pages(spark: SparkSession, data_dir: str, target: str | None = None, **params) -> DataFrame:
    """Index of the staff directory's pages; ``plans.directory.read_page`` opens one of them."""
    return directory.write_directory(read_table(spark, data_dir, "staff"), target or _work_folder(spark, data_dir, "directory"),
                                     load.new_version(), **params)


def register_search(spark: SparkSession, data_dir: str, texts: list[str] | None = None, index: str | None = None) -> DataFrame:
    """What each text finds among sites and staff; by default the texts are the names of all areas.

    ``index`` is a folder where ``plans.search.write_index`` has prepared the register; without it that is done first.
    """
    register = _reg(spark, data_dir)
    if index is None:
        index = _work_folder(spark, data_dir, "search")
        search.write_index(register, index, load.new_version())
    if texts is None:
        texts = [r.area_name for r in register.areas.select("area_name").where("area_name IS NOT NULL").distinct().collect()]
    return search.search(spark, index, texts)
