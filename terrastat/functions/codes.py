"""Coded staff attributes: gender, placement (site, central-office service, unassigned)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, non_blank

# Gender codes: 'M' and 'H' both mean male; female is exactly 'F'.
MALE_CODES = ("M", "H")
FEMALE_CODE = "F"


def is_male(gender: str | Column = "gender") -> Column:
    return col_of(gender).isin(*MALE_CODES)


def is_female(gender: str | Column = "gender") -> Column:
    return col_of(gender) == FEMALE_CODE


def gender_filter(gender: str | Column, code: str) -> Column:
    """Search filter on gender: 'M' means any male code, any other code is exact."""
    return is_male(gender) if code == "M" else (col_of(gender) == code)


def gender_label(gender: str | Column = "gender") -> Column:
    """'Homme' for male codes, 'Femme' for 'F', otherwise the raw code (NULL stays NULL)."""
    g = col_of(gender)
    return F.when(is_male(g), F.lit("Homme")).when(is_female(g), F.lit("Femme")).otherwise(g)


def at_site(site_id: str | Column = "site_id") -> Column:
    return col_of(site_id).isNotNull()


def at_service(service: str | Column = "service") -> Column:
    """Works at a central-office service: service not NULL and not ''."""
    return non_blank(service)


def is_assigned(site_id: str | Column = "site_id", service: str | Column = "service") -> Column:
    """Listing definition: a site, or a non-blank service."""
    return col_of(site_id).isNotNull() | F.coalesce(non_blank(service), F.lit(False))


def is_assigned_loose(site_id: str | Column = "site_id",
                      service: str | Column = "service") -> Column:
    """Dashboard definition: a site, or any non-NULL service ('' counts)."""
    return col_of(site_id).isNotNull() | col_of(service).isNotNull()


def is_unassigned(site_id: str | Column = "site_id", service: str | Column = "service") -> Column:
    """No site and no service (NULL or '')."""
    return col_of(site_id).isNull() & ~F.coalesce(non_blank(service), F.lit(False))


def assignment_label(site_id: str | Column = "site_id",
                     service: str | Column = "service") -> Column:
    """Export label of a staff member's placement; a site takes precedence over a service."""
    # Labels printed in the staff export.
    return (F.when(col_of(site_id).isNotNull(), F.lit("Affecté Établissement"))
            .when(F.coalesce(non_blank(service), F.lit(False)), F.lit("Affecté Service"))
            .otherwise(F.lit("Non Affecté")))
