"""Declared schemas of the register tables and of the feed inputs.

Schemas are fixed and never inferred. Dates in the register are kept as text, exactly as the
source files carry them; typed views come from ``functions.metrics.year_of`` and friends.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AREA = _struct([
    ("area_id", L), ("area_name", S), ("district", S), ("department", S), ("created_at", TS),
])

SITE = _struct([
    ("site_id", L), ("site_name", S), ("code", S), ("site_type", S), ("cycle", S),
    ("status", S), ("status_type", S), ("area_id", L), ("zone", S), ("address", S),
    ("coord_x", D), ("coord_y", D), ("director", S), ("contact_1", S), ("contact_2", S),
    ("director_email", S), ("founded_on", S), ("opened_on", S), ("notes", S), ("created_at", TS),
])

STAFF = _struct([
    ("staff_id", L), ("staff_no", S), ("last_name", S), ("first_name", S), ("gender", S),
    ("birth_date", S), ("birth_place", S), ("id_card_no", S), ("corps", S), ("grade", S),
    ("job", S), ("specialty", S), ("site_id", L), ("service", S), ("contact", S), ("email", S),
    ("degree_academic", S), ("degree_professional", S), ("entry_date", S), ("post_date", S),
    ("marital_status", S), ("children", I), ("created_at", TS),
])

SITE_FEED_FIELDS = ["site_name", "site_type", "area_name", "district", "zone", "status",
                    "status_type", "director_name", "contact_1", "site_email"]
STAFF_FEED_FIELDS = ["staff_no", "last_name", "first_name", "gender", "site_name", "specialty",
                     "grade", "job", "contact", "status", "corps", "service", "entry_date"]

_FEED_KEYS = [("batch_id", S), ("line_no", L), ("received_at", TS)]
SITE_FEED = _struct(_FEED_KEYS + [(name, S) for name in SITE_FEED_FIELDS])
STAFF_FEED = _struct(_FEED_KEYS + [(name, S) for name in STAFF_FEED_FIELDS])

FEED_LINES = _struct([("line_id", L), ("file_name", S), ("line_no", I), ("line_text", S)])

# Header names of the delimited site and staff files and the field each one feeds.
SITE_FILE_HEADERS = {
    "nom_etablissement": "site_name",
    "type_etablissement": "site_type",
    "commune": "area_name",
    "arrondissement": "district",
    "zone": "zone",
    "statut": "status",
    "type_statut": "status_type",
    "nom_directeur_complet": "director_name",
    "contact_1": "contact_1",
    "email_etablissement": "site_email",
}
STAFF_FILE_HEADERS = {
    "matricule": "staff_no",
    "nom": "last_name",
    "prenom": "first_name",
    "genre": "gender",
    "etablissement": "site_name",
    "specialite": "specialty",
    "grade": "grade",
    "fonction": "job",
    "contact": "contact",
    "statut": "status",
}

TABLE_SCHEMAS = {
    "areas": AREA, "sites": SITE, "staff": STAFF,
    "site_feed": SITE_FEED, "staff_feed": STAFF_FEED, "feed_lines": FEED_LINES,
}


def columns(schema: T.StructType, *, exclude: tuple[str, ...] = ()) -> list[str]:
    """Column names of a schema in declared order, minus ``exclude``."""
    return [f.name for f in schema.fields if f.name not in exclude]
