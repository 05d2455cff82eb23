"""Composite reports: several results computed together from one register snapshot.

A page of the dashboard or the summary report shows several results side by side; they must
agree with each other. Every function here takes one ``Register`` — one file listing of each
table — and returns a dict of lazily evaluated DataFrames. When several of them are collected,
``shared_register`` lets the staff-per-site pre-aggregate and the tables be read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..tables import Register
from . import overview, reports


def dashboard_view(reg: Register) -> dict[str, DataFrame]:
    """The dashboard page: headline figures, grades and the five frequency lists."""
    return {
        "overview": overview.overview_stats(reg),
        "grades": overview.overview_grades(reg),
        "sites_by_type": overview.sites_by_type(reg),
        "top_areas": overview.top_areas_by_sites(reg),
        "corps": overview.staff_by_corps_top8(reg),
        "grades_top": overview.staff_by_grade_top10(reg),
        "jobs": overview.staff_by_job_top8(reg),
    }


def synthesis_view(reg: Register) -> dict[str, DataFrame]:
    """The executive summary: key figures, type shares and top areas."""
    return {
        "key_figures": reports.report_key_figures(reg),
        "type_share": reports.report_type_share(reg),
        "top_areas": reports.report_top_areas(reg),
    }


def shared_register(reg: Register) -> Register:
    """The same register with its tables persisted (memory, then disk) for several reports.

    Use it when many results of one view are collected in a row; call ``unpersist`` on the
    returned tables afterwards.
    """
    return Register(reg.areas.persist(), reg.sites.persist(), reg.staff.persist())
