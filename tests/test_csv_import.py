"""Tests for single-pass CSV import. All files, including the corrupted ones, are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from fadeline.errors import BadInputError
from fadeline.session import defaulting
from fadeline.sources import csv_folder
from fadeline.sources.readings import import_readings, scan_readings
from fadeline.sources.versions import VersionedFolder
from tests.odd_rows import HEADER
from tests.support import executed_plans, collect_sorted_rows

RECORD = "a,1,0,4,-1,20,2\n"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "rig 2+ü").mkdir()
    (tmp_path / "rig 2+ü/plain [1] 50%.csv").write_text(
        f"{HEADER}\n{RECORD * 1000}NA,\n"
    )
    return tmp_path / "rig 2+ü"


def test_files_with_mixed_layouts_are_scanned_once(spark, folder, tmp_path):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    reordered_csv = f'x,{reversed_header}\n?,2,20,-1,4,0,3,"c,""d"""'
    (folder / "turned.csv.gz").write_bytes(gzip.compress(reordered_csv.encode()))
    (folder / "windows.csv").write_bytes(
        f"\r\n{HEADER}\r\n\r\nf,5\r\n".encode("utf-8-sig")
    )
    (folder / "no-rows.csv").write_text(HEADER)
    (folder / "empty.csv").touch()
    with defaulting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        with executed_plans(spark) as plans:
            imported_df = import_readings(spark, str(folder), f"{tmp_path}/table")
    assert sum("Scan text" in plan for plan in plans) == 1
    assert collect_sorted_rows(imported_df) == [
        (None,) * 7,
        *[("a", 1, 0, 4, -1, 20, 2)] * 1000,
        ('c,"d"', 3, 0, 4, -1, 20, 2),
        ("f", 5, *[None] * 5),
    ]


@pytest.mark.parametrize(
    "text, records",
    [
        (f'{HEADER}\n{RECORD}"d\ne",4\n', 2),
        (f'{HEADER},"long\nremark"\n{RECORD}', 1),
        (f"{HEADER},{'x' * 10_000}\n{RECORD}", 1),
        ("\n" * 10_000 + f"{HEADER}\n{RECORD}", 1),
        ("\n", 0),
    ],
    ids=[
        "break in a record",
        "break in the header",
        "long header",
        "late header",
        "blank",
    ],
)
def test_imports_all_rows_from_edge_case_files(spark, folder, tmp_path, text, records):
    (folder / "unusual.csv").write_text(text)
    imported_rows = collect_sorted_rows(
        import_readings(spark, str(folder), f"{tmp_path}/table")
    )
    assert len(
        imported_rows
    ) == 1001 + records and imported_rows == collect_sorted_rows(
        scan_readings(spark, str(folder))
    )
    assert VersionedFolder(spark, f"{tmp_path}/table").latest().number == 1


@pytest.mark.parametrize(
    "texts, error, complaint",
    [
        (
            [f"{HEADER}\n{RECORD}{HEADER}"],
            BadInputError,
            "0.csv: the header is repeated",
        ),
        (
            [f"{HEADER}\n{HEADER}", "x,y"],
            BadInputError,
            "0.csv: the header is repeated",
        ),
        (
            ["x,y"],
            BadInputError,
            "0.csv lacks required columns: Battery_ID, Capacity_Ah",
        ),
        (
            [f"{HEADER}\na,1,0,4V"],
            PySparkException,
            "0.csv: malformed number in Voltage_V: 4V",
        ),
    ],
)
def test_invalid_file_raises_and_publishes_no_version(
    spark, folder, tmp_path, texts, error, complaint
):
    for index, text in enumerate(texts):
        (folder / f"{index}.csv").write_text(text)
    with pytest.raises(error, match=complaint):
        import_readings(spark, str(folder), f"{tmp_path}/table")
    assert VersionedFolder(spark, f"{tmp_path}/table").latest() is None


def test_headers_are_read_on_executors_above_file_count_threshold(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(csv_folder, "FEW_FILES", 0)
    monkeypatch.delattr(csv_folder.Location, "first_line")
    assert import_readings(spark, str(folder), f"{folder.parent}/table").count() == 1001
