"""Inputs as they land: folders of CSV files, ZIP archives and single CSV files, as bytes.

An object belongs to the folder before the first ``/`` of its path; an object
without one is an input of its own. One bad input must not stop the others, so
what is wrong with a file or an archive is a value here, not an exception.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.staging import CANONICAL_COLUMNS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Between an input and the path of its file: no input has a ``/``, so this occurs there first.
JOINT = "//"
ROWS_PER_BATCH = 20_000


def landed_inputs(objects: DataFrame) -> DataFrame:
    """One row per input with ``supported``: a folder, a CSV file or a ZIP archive (any case)."""
    path = F.col("object_path")
    name = F.substring_index(path, "/", 1)
    return objects.groupBy(name.alias("input_path")).agg(F.bool_and(
        path.contains("/") | F.lower(path).endswith(".csv") | F.lower(path).endswith(".zip")).alias("supported"))


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def row(name: str, path: str | None, content: bytes | None) -> pd.DataFrame:
        return pd.DataFrame({"input_path": [name], "path": [path], "content": [content]})

    for batch in batches:
        for path, content in zip(batch["object_path"], batch["content"]):
            if not path.lower().endswith(".zip"):
                yield row(path.split("/", 1)[0], path, content)
                continue
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                for info in archive.infolist():             # one member at a time in memory
                    if info.filename.lower().endswith(".csv"):
                        yield row(path, info.filename, archive.read(info))
            except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError):
                yield row(path, None, None)                 # cut off, damaged or encrypted


def csv_files(objects: DataFrame) -> DataFrame:
    """Every CSV file of the inputs: ``input_path``, ``path``, ``content``.

    Members of an archive go by their path inside it. Archives inside folders
    are ignored. An archive that cannot be read gives a row without a path.
    """
    path = F.col("object_path")
    used = F.lower(path).endswith(".csv") | (~path.contains("/") & F.lower(path).endswith(".zip"))
    return objects.where(used).select("object_path", "content").mapInPandas(
        _members, "input_path string, path string, content binary")


def _parser(columns: Sequence[str]):
    names = ["file_path", "line_number", *columns, "header", "problem"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        nothing = [None] * len(columns)
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["content"]):
                text = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors="replace", newline="")
                reader = (r for r in csv.reader(text, quoting=csv.QUOTE_NOTNULL)
                          if len(r) > 1 or (r and r[0] is not None and r[0].strip()))
                header = [h or "" for h in next(reader, [])]
                yield pd.DataFrame([(path, 1, *nothing, header, None)], columns=names)
                places = [header.index(c) if c in header else len(header) for c in columns]
                records = enumerate(reader, start=2)
                while part := list(itertools.islice(records, ROWS_PER_BATCH)):
                    long = next((n for n, fields in part if len(fields) > len(header)), None)
                    if long is not None:
                        problem = f"record {long - 1} has more fields than the header"
                        yield pd.DataFrame([(path, long, *nothing, None, problem)], columns=names)
                        break
                    yield pd.DataFrame(
                        [(path, n, *[f[i] if i < len(f) else None for i in places], None, None)
                         for n, f in part], columns=names)
    return parse


def parse_files(files: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """The records of CSV files, matched by header name, in one row each.

    ``files`` has ``file_path`` and ``content``. The header is line 1 and has
    its names in ``header``; record n is line n + 1. A file with a record that
    has more fields than its header ends in a row that states the ``problem``.
    Blank lines and a byte-order mark are skipped, missing trailing fields are
    null, quoted fields may hold line breaks, and an unquoted empty field is null.
    """
    schema = ", ".join(["file_path string", "line_number bigint", *[f"{c} string" for c in columns],
                        "header array<string>", "problem string"])
    return files.repartition(F.col("file_path")).mapInPandas(_parser(columns), schema)
