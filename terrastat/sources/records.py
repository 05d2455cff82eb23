"""Records of delimited files, read by many tasks at once although quoted fields may hold line breaks.

Spark deals a file out in splits and cuts each into lines. Whether a line begins inside a quoted field depends on all text
before it, so every split is read both ways: as if it began outside and as if it began inside quotes. A table of one row
per split then tells which of the two is true, and at which line of the file the split begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored

#: Inside of a quoted field, and a field that ends on the line; possessive, as in ``delimited.FIELD``.
_QUOTED = '[^"]*+(?:""[^"]*+)*+'
_CLOSED = f'(?:"{_QUOTED}"[^;]*+|[^";][^;]*+)?+'
#: Lines after which a quoted field is open, if none was before them and if one was.
OPENS = rf'\A(?:{_CLOSED};)*+"{_QUOTED}\z'
STAYS_OPEN = rf'\A{_QUOTED}(?:\z|"[^;]*+;(?:{_CLOSED};)*+"{_QUOTED}\z)'

_PLACED = "file string, start bigint, place bigint, line string, " + ", ".join(
    f"before_{w} boolean, after_{w} boolean, begun_{w} bigint" for w in ("out", "in"))


def follow(opens: np.ndarray, stays: np.ndarray, quoted: bool) -> np.ndarray:
    """Whether a quoted field is open after each line, if ``quoted`` says so before the first."""
    # Most lines keep the state, some set it, and some (a closing and an opening quote) turn it round.
    sets, turns = opens == stays, np.cumsum(opens & ~stays)
    last = np.maximum.accumulate(np.where(sets, np.arange(len(opens)), -1))
    state = np.where(last >= 0, opens[last], quoted)
    return state ^ ((turns - np.where(last >= 0, turns[last], 0)) % 2 == 1)


def place_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split and follow the quotes both ways; ``begun`` is the line where a record began."""
    split, place = None, 0
    state: dict[str, tuple[bool, int]] = {}
    for batch in batches:
        files, starts = batch["file"].dictionary_encode(), batch["start"].to_numpy()
        opens, stays = (batch[c].to_numpy(zero_copy_only=False) for c in ("opens", "stays"))
        codes = files.indices.to_numpy()
        borders = np.flatnonzero((codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1])) + 1
        for rows in np.split(np.arange(len(starts)), borders):
            if not len(rows):
                continue
            own = files.dictionary[int(codes[rows[0]])].as_py(), int(starts[rows[0]])
            if own != split:
                split, place, state = own, 0, {"out": (False, -1), "in": (True, -1)}
            places, columns = place + np.arange(len(rows)), {}
            for way, (quoted, begun) in state.items():
                after = follow(opens[rows], stays[rows], quoted)
                before = np.r_[quoted, after[:-1]]
                begins = np.maximum.accumulate(np.where(before, begun, places))
                columns |= {f"before_{way}": before, f"after_{way}": after, f"begun_{way}": begins}
                state[way] = bool(after[-1]), int(begins[-1])
            place += len(rows)
            part = batch.slice(int(rows[0]), len(rows))
            yield pa.record_batch({"file": part["file"], "start": part["start"], "place": places, "line": part["line"]} | columns)


def join_splits(splits: pd.DataFrame) -> pd.DataFrame:
    """For each split of one file: its first line, whether it begins in quotes, and the record that is open there."""
    rows, line, quoted, record = [], 1, False, -1
    for s in splits.sort_values("start").itertuples():
        rows.append((s.file, s.start, line, quoted, record))
        end = s.last["in" if quoted else "out"]
        record = line + end["begun"] if end["begun"] >= 0 else record
        line, quoted = line + s.lines, end["after"]
    out = pd.DataFrame(rows, columns=["file", "start", "first_line", "quoted", "open_record"])
    return out.assign(unclosed=record if quoted else -1)


def read_records(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Records of delimited files as (file_name, line_no, line_text).

    ``line_no`` is the line where the record begins, the first being 1; ``line_text`` holds the whole record with
    the line breaks of its quoted fields. Lines end with a line feed, after a carriage return or not. Where a quote
    is never closed, the lines from there to the end of the file stay single lines. ``encoding`` must be one that
    keeps ASCII bytes.
    """
    line = F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), line.alias("line"))
    has_quote = F.col("line").contains('"')
    # Matching quotes is most of the work, so it is done once and stored.
    placed = stored(lines.withColumns({"opens": has_quote & F.col("line").rlike(OPENS),
                                       "stays": ~has_quote | F.col("line").rlike(STAYS_OPEN)}).mapInArrow(place_lines, _PLACED))
    last = F.struct(*(F.struct(F.col(f"after_{w}").alias("after"), F.col(f"begun_{w}").alias("begun")).alias(w) for w in ("out", "in")))
    splits = (placed.groupBy("file", "start").agg(F.count(F.lit(1)).alias("lines"), F.max_by(last, "place").alias("last"))
              .groupBy("file").applyInPandas(join_splits, "file string, start bigint, first_line bigint, quoted boolean, "
                                                          "open_record bigint, unclosed bigint"))
    true = lambda name: F.when(F.col("quoted"), F.col(f"{name}_in")).otherwise(F.col(f"{name}_out"))
    # One row per split is small, and lines stay where they are.
    known = placed.join(F.broadcast(splits), ["file", "start"]).select(
        "file", "line", (F.col("first_line") + F.col("place")).alias("line_no"), "unclosed", (true("before") | true("after")).alias("part"),
        F.when(true("begun") >= 0, F.col("first_line") + true("begun")).otherwise(F.col("open_record")).alias("record"))
    part = F.col("part") & (F.col("record") != F.col("unclosed"))
    joined = (known.where(part).groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
              .select("file", F.col("record").alias("line_no"), F.array_join("lines.line", "\n").alias("line")))
    text = F.col("line")
    return known.where(~part).select("file", "line_no", "line").unionByName(joined).select(
        F.url_decode(F.element_at(F.split("file", "/"), -1)).alias("file_name"), F.col("line_no").cast("int"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text).alias("line_text"))
