"""One text file written by many tasks.

Spark writes a folder of parts in order. Where the store can join files (HDFS), joining them moves no data; on a shared
file system every part is copied to its own place in the file, all at the same time.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from .publish import file_system


def local_path(uri: str) -> str:
    return unquote(urlparse(uri).path)


def copy_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, target, place in batch.itertuples(index=False):
            with open(part, "rb") as source, open(target, "r+b") as out:
                out.seek(place)
                shutil.copyfileobj(source, out, 1 << 20)
        yield batch[["place"]]


def write_one_file(lines: DataFrame, first_line: str, path: str) -> str:
    """Write ``first_line`` and then the only column of ``lines``, in its order, to the new file ``path`` (UTF-8).

    An existing file is an error. Stores that can neither join files nor be written at several places (such as
    object stores) are refused.
    """
    spark = lines.sparkSession
    fs, target, jvm = file_system(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    fs.mkdirs(target.getParent())
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}.parts-{uuid.uuid4().hex}")
    lines.write.option("lineSep", "\n").text(folder.toString())
    try:
        parts = sorted((s for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-") and s.getLen()),
                       key=lambda s: int(s.getPath().getName().split("-")[1]))
        head = f"{first_line}\n".encode()
        if fs.getUri().getScheme() == "file":
            name, place, rows = local_path(fs.makeQualified(target).toString()), len(head), []
            with open(name, "xb") as out:
                out.write(head)
            for part in parts:
                rows.append({"part": local_path(part.getPath().toString()), "target": name, "place": place})
                place += part.getLen()
            if rows:
                spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(len(rows), "place").mapInPandas(
                    copy_parts, "place bigint").write.format("noop").mode("overwrite").save()
        else:
            out = fs.create(target, False)
            out.write(head)
            out.close()
            files = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
            for i, part in enumerate(parts):
                files[i] = part.getPath()
            try:
                if parts:
                    fs.concat(target, files)
            except Py4JJavaError as error:
                raise NotImplementedError(f"{fs.getUri()} can't join files; write to a folder of parts instead") from error
    finally:
        fs.delete(folder, True)
    return path
