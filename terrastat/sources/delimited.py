"""Delimited (';') site and staff files: lines → text fields by header name, with quarantine.

Input is a frame of raw lines (file_name, line_no, line_text), line 1 of each file being its
header. Each file may order its columns differently, lack some, or add others, so fields are
taken by header name per file: the header row of every file is joined to its data lines.

Parsing is done with Spark SQL expressions: a quote-aware split (a ';' separates fields only
when an even number of quotes follows it on the line), then quotes are removed from quoted
fields and doubled quotes inside them become one. Values keep their spaces and are never NULL;
a missing header column gives ''. Lines with fewer fields than their header, and lines of a
file without a header line, are quarantined with file name, line number, raw text and reason
instead of being loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import uni_trim
from ..schemas import SITE_FILE_HEADERS, STAFF_FILE_HEADERS
from ..session import stored

#: A separator and the field after it. A field is quoted if it starts with a quote and ends with one; a
#: quote elsewhere is an ordinary character. Possessive, so long lines need neither time nor stack.
FIELD = ';("[^"]*+(?:""[^"]*+)*+"(?=;|$)|[^;]*+)'


def split_fields(line: str | Column) -> Column:
    """Array of raw fields of a ';'-separated line, quotes still in place."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """'"a ""q"" b"' → 'a "q" b'; unquoted fields are returned unchanged."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_lines(lines: DataFrame, file_prefix: str, headers: dict[str, str]
                ) -> tuple[DataFrame, DataFrame]:
    """Split raw lines of the files named ``file_prefix``… into (rows, quarantine).

    ``headers`` maps header names to output field names, in output order. Lines are parsed once and
    stored, and both frames read from there.
    """
    files = lines.where(F.col("file_name").startswith(file_prefix))
    header = (files.where(F.col("line_no") == 1)
              .select("file_name",
                      F.transform(split_fields("line_text"),
                                  lambda f: uni_trim(unquote(f))).alias("header")))
    body = (files.where((F.col("line_no") > 1) & (F.col("line_text") != ""))
            .select("file_name", "line_no", "line_text",
                    F.transform(split_fields("line_text"), unquote).alias("fields")))
    joined = body.join(header, on="file_name", how="left")
    reason = (F.when(F.col("header").isNull(), F.lit("no header line"))
              .when(F.size("fields") < F.size("header"), F.lit("too few fields")))
    values = []
    for header_name, field in headers.items():
        pos = F.array_position(F.col("header"), F.lit(header_name)).cast("int")
        values.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
                      .otherwise(F.lit("")).alias(field))
    # Only a malformed line is needed as it was.
    parsed = stored(joined.withColumn("__reason", reason).select(
        "file_name", F.col("line_no").cast("int"), *values, "__reason",
        F.when(F.col("__reason").isNotNull(), F.col("line_text")).alias("__line")))
    quarantine = parsed.where(F.col("__reason").isNotNull()).select(
        "file_name", "line_no", F.col("__line").alias("line_text"), F.col("__reason").alias("reason"))
    return parsed.where(F.col("__reason").isNull()).drop("__reason", "__line"), quarantine


class MalformedLinesError(ValueError):
    """Raised in fail-fast mode when some line has fewer fields than its header."""


def fail_on_malformed(quarantine: DataFrame) -> None:
    """Fail-fast mode: raise, naming the first malformed line, if the quarantine is not empty."""
    first = quarantine.orderBy("file_name", "line_no").limit(1).collect()
    if first:
        raise MalformedLinesError(
            f"{first[0].file_name} line {first[0].line_no}: fewer fields than the header")


def read_site_lines(lines: DataFrame, fail_fast: bool = False) -> tuple[DataFrame, DataFrame]:
    rows, quarantine = parse_lines(lines, "sites_", SITE_FILE_HEADERS)
    if fail_fast:
        fail_on_malformed(quarantine)
    return rows, quarantine


def read_staff_lines(lines: DataFrame, fail_fast: bool = False) -> tuple[DataFrame, DataFrame]:
    rows, quarantine = parse_lines(lines, "staff_", STAFF_FILE_HEADERS)
    if fail_fast:
        fail_on_malformed(quarantine)
    return rows, quarantine
