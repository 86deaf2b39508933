"""Tests for CSV input and output. All files, including the corrupted ones, are synthetic."""

import csv
import gzip
import io
import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id, transform

from fadeline import commands
from fadeline.errors import BadInputError, MissingColumnsError, MissingInputError
from fadeline.functions import csv_text
from fadeline.session import defaulting
from fadeline.sources.files import Location
from fadeline.sources.handoff import read_csv, write_csv
from fadeline.sources.readings import (
    normalize_readings,
    import_readings,
    load_readings,
    scan_readings,
)
from fadeline.sources.uploads import (
    get_rejected_records,
    get_valid_records,
    parse_uploads,
)
from fadeline.workspace import get_shared_folder
from tests.odd_rows import EDGE_CASE_IDS, HEADER, INF, NAN
from tests.support import get_physical_plan, collect_sorted_rows

WHOLE_NUMBERS = {
    "12": 12,
    " -12.0 ": -12,
    "+1.2e1": 12,
    "1200e-2": 12,
    "-0.0": 0,
    "0e999999999": 0,
    "9007199254740993.0": 9007199254740993,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": None,
    "12.0000000000000000000000000000000000000000001": None,
    "0.99999999999999999999": None,
    "1e-999999999": None,
    "12.5": None,
    "12L": None,
    "12\n": None,
    "0x10": None,
    "١٢": None,
}


def test_integer_parsing_is_exact(table):
    texts = table("text string", [(text,) for text in WHOLE_NUMBERS])
    parsed = texts.select("text", csv_text.whole_number(col("text")))
    assert dict(parsed.collect()) == WHOLE_NUMBERS


def test_casts_each_field_once_and_handles_numeric_edge_cases(table):
    texts = [text for text in WHOLE_NUMBERS if "\n" not in text]
    records = [
        *(f"a,{text}" for text in texts),
        "b,1,1e999",
        "b,1,1.5d",
        "NA,,NA",
        "b,1, .5e1",
    ]
    content = "\n".join([HEADER, *records])
    valid_df = get_valid_records(
        parse_uploads(table("upload_id bigint, content string", [(1, content)]))
    )
    assert (
        len(re.findall(r"try_cast\(\S+ as double\)", get_physical_plan(valid_df))) == 6
    )
    integer_rows = [
        ("a", WHOLE_NUMBERS[text], None)
        for text in texts
        if WHOLE_NUMBERS[text] is not None
    ]
    actual = valid_df.select("battery_id", "cycle_number", "time_seconds")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        [*integer_rows, (None, None, None), ("b", 1, 5.0)]
    )


def test_record_and_field_splitting_round_trips_csv_writer_output(table):
    rng = random.Random(5)

    def make_random_field() -> str:
        return "".join(rng.choices('a ,"\n\r🔋', k=rng.randrange(4)))

    files = []
    for _ in range(200):
        records = [
            [make_random_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(records)
        files.append((buffer.getvalue(), records))
    long_record = ['x"\n' * 100_000] + ["y"] * 50_000
    files.append(('"' + 'x""\n' * 100_000 + '"' + ",y" * 50_000, [long_record]))
    parsed = transform(csv_text.split_records(col("text")), csv_text.split_fields)
    cases = table("text string, records array<array<string>>", files)
    assert cases.filter(parsed == col("records")).count() == len(files)


def test_malformed_records_are_rejected_with_reason(table):
    content = f"{HEADER}\na,1,0,4,-1,20,2\n\na,1,0,4V,-1,20,2\na,1,0,4,5,-1,20,2\nb,2"
    parsed = parse_uploads(table("upload_id bigint, content string", [(1, content)]))
    assert collect_sorted_rows(get_valid_records(parsed)) == [
        (1, 1, "a", 1, 0, 4, -1, 20, 2),
        (1, 4, "b", 2, None, None, None, None, None),
    ]
    assert collect_sorted_rows(get_rejected_records(parsed)) == [
        (1, 2, "malformed number in Voltage_V: 4V", "a,1,0,4V,-1,20,2"),
        (1, 3, "more fields than the header", "a,1,0,4,5,-1,20,2"),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = tmp_path / "files"
    (folder / "rig 2").mkdir(parents=True)
    reversed_header = ",".join(reversed(HEADER.split(",")))
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    (folder / "plain [1] 50%.csv").write_text(
        f'{HEADER}\n" a, ""b"" ",1,0,4,-1,NA,2\nNULL,2\n'
    )
    reordered_csv = f"x,{reversed_header}\n?,2,20,-1,4,0,3.0,c"
    (folder / "rig 2/turned.csv.gz").write_bytes(gzip.compress(reordered_csv.encode()))
    windows_csv = f'\r\n{quoted_header}\r\n"d\ne",4,0,4,-1,20,2\r\n\r\nf,5\r\n'
    (folder / "windows.csv").write_bytes(windows_csv.encode("utf-8-sig"))
    (folder / "no-rows.csv").write_bytes(f"{HEADER}\r\n".encode("utf-8-sig"))
    (folder / "empty.csv").touch()
    expected = [
        (None, 2, None, None, None, None, None),
        (' a, "b" ', 1, 0, 4, -1, None, 2),
        ("c", 3, 0, 4, -1, 20, 2),
        ("d\ne", 4, 0, 4, -1, 20, 2),
        ("f", 5, None, None, None, None, None),
    ]
    assert (
        collect_sorted_rows(import_readings(spark, str(folder), f"{tmp_path}/table"))
        == expected
    )
    assert collect_sorted_rows(load_readings(spark, f"{tmp_path}/table")) == expected


def test_errors_identify_missing_input_and_columns(spark, table, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        load_readings(spark, f"{tmp_path}/nowhere")
    (tmp_path / "a.csv").write_text(
        "Battery_ID,Cycle_Number,Time_Seconds,Current_A,Temperature_C"
    )
    with pytest.raises(MissingColumnsError, match="a.csv .*: Capacity_Ah, Voltage_V$"):
        load_readings(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text("x,y\n1,2\n")
    with pytest.raises(
        MissingColumnsError, match="Battery_ID, Capacity_Ah, Current_A, Cycle"
    ):
        load_readings(spark, f"{tmp_path}/b.csv")
    with pytest.raises(
        MissingColumnsError, match=": capacity_ah, current_a, temperature_c, "
    ):
        normalize_readings(table("Battery_ID string, cycle_number int", []))


def test_normalizes_pandas_style_table(table):
    schema = "Note string, " + ", ".join(
        f"{name} double" for name in reversed(HEADER.split(","))
    )
    rows = [("x", 2.0, INF, -1.0, NAN, 0.0, cycle, None) for cycle in (12.0, NAN)]
    expected = [(None, cycle, 0, None, -1, None, 2) for cycle in (None, 12)]
    assert collect_sorted_rows(normalize_readings(table(schema, rows))) == expected


@pytest.mark.parametrize(
    "record, complaint",
    [
        ("a,1,0,4.1V,-1,20,2", "bad.csv: malformed number in Voltage_V: 4.1V"),
        ("a,1.5,0,4,-1,20,2", "malformed number in Cycle_Number"),
        ("a,1,0,4,1,-1,20,2", "more fields than the header"),
        ("a,1,0,4,-1,20,2,,junk", "more fields than the header"),
        ('"a\nb",1,0,4,-1,20,2,,junk', "more fields than the header"),
        ("b,2,0,4,-1,20,Capacity_Ah", "malformed number in Capacity_Ah"),
        ('"a\nb",2,0,4,-1,20,Capacity_Ah', "malformed number in Capacity_Ah"),
    ],
)
def test_load_fails_on_malformed_record(spark, tmp_path, record, complaint):
    (tmp_path / "bad.csv").write_text(f"{HEADER}\n{record}\n")
    with pytest.raises(PySparkException, match=complaint):
        load_readings(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    "lines, complaint",
    [
        (["a,1,0,4,-1,20,2", HEADER], "lacks required"),
        ([HEADER, "a,1", HEADER], "is repeated"),
    ],
)
def test_rejects_misplaced_or_repeated_header(spark, tmp_path, lines, complaint):
    (tmp_path / "bad.csv").write_text("\n".join(lines))
    with pytest.raises(BadInputError, match=complaint):
        load_readings(spark, str(tmp_path))


def test_file_with_quote_inside_field_is_splittable(spark, tmp_path):
    (tmp_path / "inches.csv").write_text(
        f"\n{HEADER}\n" + '5" cell,1,0,4,-1,20,2\n' * 1000
    )
    with defaulting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        readings = scan_readings(spark, str(tmp_path))
        partition_counts = (
            readings.groupBy("battery_id", spark_partition_id()).count().collect()
        )
    assert len(partition_counts) > 4 and {
        row.battery_id for row in partition_counts
    } == {'5" cell'}
    assert sum(row["count"] for row in partition_counts) == 1000


def test_summarise_leaves_no_copy_of_input(spark, tmp_path):
    records = [f"a,{cycle},0,4,-1,20,{2 - cycle / 10}" for cycle in range(6)]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *records, *records, "NA,1"]))
    scratch = Location(spark, get_shared_folder(spark))
    names_before = set(scratch.names())
    assert commands.summarise(spark, str(tmp_path)).first()[:2] == (13, 6)
    assert not [
        name for name in set(scratch.names()) - names_before if "readings" in name
    ]


def test_csv_round_trip_preserves_values(spark, table, tmp_path):
    schema = "name string, whole bigint, number double"
    rows = [
        (name, 2**63 - 1, 0.1 + 0.2)
        for name in [*EDGE_CASE_IDS, "NA", "name", '"', "\t", "\r"]
    ]
    rows += [(None, None, 5e-324), (None, -1, None)]
    write_csv(table(schema, rows), f"{tmp_path}/out")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/out", schema)
    ) == collect_sorted_rows(rows)
    with pytest.raises(BadInputError, match="header"):
        read_csv(spark, f"{tmp_path}/out", "name string, number double, whole bigint")
    with pytest.raises(MissingInputError):
        read_csv(spark, f"{tmp_path}/absent", schema)
