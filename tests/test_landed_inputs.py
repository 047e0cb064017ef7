"""The whole job on landed folders, archives and single files.

All files here are made up for the tests, damaged ones included.
"""

from __future__ import annotations

import csv
import hashlib
import io
import random
import zipfile

import pytest

from tessera.plans.landed import COUNTS, run_landed_inputs
from tessera.plans.resale import SHARED_STAGES, ResaleRun
from tessera.settings import RunSettings
from tessera.sources.staging import CANONICAL_COLUMNS
from tessera.store import TableStore
from conftest import BASE_ROW

HEADER = [*CANONICAL_COLUMNS, "remarks"]


def records(seed: int, n: int = 60) -> list[dict]:
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        row = {**BASE_ROW, "month": f"2014-0{rnd.randint(1, 3)}", "block": str(rnd.randint(1, 9)),
               "town": rnd.choice(["EAST VALE", "North  Vale", f"TYPO {seed}"]),
               "resale_price": str(rnd.choice([400_000, 410_000, 420_000, 2_000_000])),
               "remarks": rnd.choice([None, "plain", 'a "quoted"\nnote, on\r\ntwo lines'])}
        rows += [row] * rnd.choice([1, 1, 2])
    return rows


def csv_bytes(rows: list[dict], header: list[str] = HEADER, mark: bytes = b"", ends: str = "\n") -> bytes:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=ends)
    writer.writerow(header)
    for i, row in enumerate(rows):
        writer.writerow([row.get(c) for c in header])
        if i % 10 == 0:
            out.write(ends)                                 # blank lines are no records
    return mark + out.getvalue().encode()


def zip_bytes(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return out.getvalue()


OLD = [{**BASE_ROW, "month": "2001-01"}]
GOOD = {
    "folder": {"folder/a/x.csv": records(1), "folder/b/x.CSV": records(2), "folder/old.csv": OLD},
    "pack.ZIP": {"deep/er/x.csv": records(1), "y.Csv": records(3)},
    "single.csv": {"single.csv": records(1)},
}
FAULTY = {
    "note.txt": "UNSUPPORTED_INPUT", "cut.zip": "INVALID_ARCHIVE", "long": "MALFORMED_CSV",
    "none": "NO_SOURCE_FILES", "old.csv": "NO_SOURCE_FILES", "lacks": "MISSING_COLUMNS",
    "both": "MALFORMED_CSV", "empty.csv": "NO_SOURCE_FILES",
}


@pytest.fixture(scope="module")
def objects() -> dict[str, bytes]:
    content = {path: csv_bytes(rows, mark=b"\xef\xbb\xbf" if "b/" in path else b"", ends="\r\n" if "a/" in path else "\n")
               for files in GOOD.values() for path, rows in files.items()}
    without_price = csv_bytes(records(4), [c for c in HEADER if c != "resale_price"])
    too_long = csv_bytes(records(5)) + b",".join([b"x"] * 20) + b"\n"
    whole = zip_bytes({"x.csv": content["single.csv"]})
    return {
        **{p: content[p] for p in (*GOOD["folder"], "single.csv")},
        "folder/inner.zip": whole, "folder/readme.txt": b"x",
        "pack.ZIP": zip_bytes({**{p: content[p] for p in GOOD["pack.ZIP"]}, "notes.txt": b"x"}),
        "note.txt": b"x", "cut.zip": whole[:len(whole) // 2], "long/x.csv": too_long, "long/y.csv": content["single.csv"],
        "none/readme.txt": b"x", "old.csv": content["folder/old.csv"], "lacks/x.csv": without_price,
        "both/x.csv": without_price, "both/y.csv": too_long, "empty.csv": b"",
    }


def test_each_input_ends_in_its_own_result_or_error(spark, objects, tmp_path):
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in objects.items()], "object_path string, content binary")
    found = {r.input_path: r for r in run_landed_inputs(spark, table, RunSettings(), str(tmp_path)).collect()}
    assert {p: r.error for p, r in found.items()} == {**dict.fromkeys(GOOD), **FAULTY}
    assert all(v is None for p in FAULTY for v in found[p][2:])

    for name, files in GOOD.items():
        row, chosen = found[name], {p: rows for p, rows in files.items() if rows is not OLD}
        assert row.source_files == sorted(chosen)
        whole = {p: csv_bytes(rows, mark=b"\xef\xbb\xbf" if "b/" in p else b"", ends="\r\n" if "a/" in p else "\n")
                 for p, rows in chosen.items()}
        assert row.raw_sha256 == [hashlib.sha256(whole[p]).hexdigest() for p in sorted(chosen)]
        stored = spark.read.parquet(f"{tmp_path}/raw/input_path={name}").collect()
        assert {r.path: bytes(r.content) for r in stored} == whole

        alone = ResaleRun(
            spark.createDataFrame([(p, i + 2, *[r.get(c) for c in HEADER]) for p, rows in files.items()
                                   for i, r in enumerate(rows)],
                                  "file_path string, line_number bigint, " + ", ".join(f"{c} string" for c in HEADER)),
            spark.createDataFrame([(p, None, HEADER) for p in files],
                                  "file_path string, archive_path string, header array<string>"),
            store=TableStore(spark, f"{tmp_path}/alone/{name}"), shared=SHARED_STAGES | {"transformed"})
        zones = (alone.staging, alone.validation_failures, alone.duplicate_rejects, alone.anomaly_review,
                 alone.cleaned, alone.failed)
        assert {c: row[c] for c in COUNTS} == {c: z.count() for c, z in zip(COUNTS, zones)}
        assert row.distinct_identifiers == alone.transformed.select("resale_identifier").distinct().count()

    reports = {r.input_path: r.detail for r in spark.read.json(f"{tmp_path}/manifest").collect()}
    assert reports["lacks"] == "lacks/x.csv: resale_price"
    assert "long/x.csv: record" in reports["long"]
