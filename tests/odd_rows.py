"""Edge-case test data. All IDs, readings, messages and corrupted files are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fadeline.schema import CSV_HEADER, READING_COLUMNS, build_schema_ddl

TABLE_NAMES = (
    "readings",
    "field_readings",
    "reading_feed",
    "uploads",
    "view_requests",
    "holdout_batteries",
)
NAN, INF = float("nan"), float("inf")
READING_SCHEMA = build_schema_ddl(*READING_COLUMNS)
HEADER = ",".join(CSV_HEADER)
NOON = datetime.datetime(2025, 3, 10, 12, tzinfo=datetime.timezone.utc)
EDGE_CASE_IDS = [
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "a\r\nb",
    "back\\",
    "#1",
    "🔋",
    "ｚ",
]

# (cycle number, capacity) histories for batteries that exercise labelling edge cases.
CAPACITY_HISTORIES = {
    "recovers": [(2, 2.0), (4, 1.75), (6, 1.5), (10, 1.75)],
    "grows": [(1, 2.0), (2, 2.25), (3, 1.75)],
    "lone": [(5, 1.0)],
    "on-the-line": [(1, 2.5), (2, 2.0), (3, 1.0)],
    "late-start": [(1, None), (2, 2.0), (3, 1.0), (4, NAN)],
    "starts-at-zero": [(1, 0.0), (2, 1.0)],
    "negative": [(-30, -1.0), (-2, -0.75), (0, -2.0)],
    "no-capacity": [(1, NAN), (7, INF)],
    "flat": [(1, 1.5), (2, 1.5), (3, 1.5), (9, 1.5)],
    "one-bad-cycle": [
        (1, 2.0),
        (2, 2.0),
        (3, 0.0),
        (4, 1.875),
        (5, 1.75),
        (6, 1.5),
        (7, 1.25),
    ],
}


def make_readings(
    battery_id: str | None, history: list[tuple], seed: str | None = None
) -> list[tuple]:
    """Generate three readings per cycle, with sensor values that sum without rounding error."""
    randrange = random.Random(battery_id if seed is None else seed).randrange

    def make_sensor_values() -> tuple[float, ...]:
        return randrange(768, 1075) / 256, -randrange(600) / 256, randrange(640) / 16

    return [
        (battery_id, cycle, step * 900.0, *make_sensor_values(), capacity)
        for cycle, capacity in history
        for step in range(3)
    ]


def make_edge_case_readings() -> list[tuple]:
    rows = [
        row
        for name, history in CAPACITY_HISTORIES.items()
        for row in make_readings(name, history)
    ]
    rows += [
        row
        for name in EDGE_CASE_IDS
        for row in make_readings(name, [(1, 2.0), (20, 1.5)])
    ]
    for copy_index in range(6):
        readings = make_readings(
            f"copy-{copy_index}", [(1, 2.0), (30, 1.75), (50, 1.25)], seed="copy"
        )
        rows += random.Random(copy_index).sample(readings, len(readings))
    return rows + [
        ("no-sensors", 1, None, NAN, INF, -INF, 2.0),
        ("no-cycle", None, 1.0, 4.0, -1.0, 20.0, 2.0),
        (None, 3, 1.0, 4.0, -1.0, 20.0, 2.0),
        (None,) * 7,
        *[("repeats", 1, 0.0, 4.0, -1.0, None, 2.0)] * 3,
        ("repeats", 1, -0.0, 4.0, -1.0, NAN, 2.0),
        ("repeats", 1, 60.0, 3.5, -1.0, 20.0, 2.0),
        ("repeats", 1, 60.0, 3.5, -2.0, 20.0, 2.0),
    ]


def make_edge_case_messages() -> list[tuple]:
    def make_message(
        message_id: int, offset_s: int, delay_s: float | None, reading: tuple
    ) -> tuple:
        received_at = NOON + datetime.timedelta(seconds=offset_s)
        measured_at = (
            None
            if delay_s is None
            else received_at - datetime.timedelta(seconds=delay_s)
        )
        return (message_id, received_at, measured_at, *reading)

    corrections = [
        *make_readings("recovers", [(6, 1.75)]),
        *make_readings("grows", [(0, 3.0)]),
        *make_readings("on-the-line", [(2, 2.25)]),
        *make_readings("brand-new", [(1, 2.0), (8, 1.0)]),
    ]
    return [
        make_message(message_id, 0, 5, row)
        for message_id, row in enumerate(corrections, start=1)
    ] + [
        make_message(101, 60, 3600, ("repeats", 1, -0.0, None, NAN, INF, 1.0)),
        make_message(102, 30, 3600.001, ("repeats", 1, 0.0, 3.0, -1.0, 20.0, 3.0)),
        *[make_message(103, 0, None, ("flat", 9, 0.0, 3.0, -1.0, 20.0, 0.25))] * 3,
        make_message(104, 0, -7200, ("flat", 9, 0.0, 3.0, -1.0, 20.0, 1.5)),
        *[make_message(105, 0, 9e6, ("flat", 9, NAN, 3.0, -1.0, 20.0, 0.0))] * 2,
        make_message(106, 0, 1, (None,) * 7),
    ]


def make_upload_csv(num_cycles: int, battery_id: str = "cell-1") -> str:
    history = [(3 * i, 2 - i / 32) for i in range(num_cycles)]
    rows = make_readings(battery_id, history, seed=f"upload-{num_cycles}")
    return "\n".join([HEADER, *(",".join(map(str, row)) for row in rows)])


def make_edge_case_uploads() -> list[tuple]:
    contents = [
        None,
        "",
        "\r\n\n",
        HEADER,
        HEADER.lower() + "\na,1,0,4,-1,20,2",
        f"{chr(0xFEFF)}\r\n{HEADER}\r\n\r\na,1,0,4,-1,20,2\r\na,2.0,0,4,-1,20,1\r\n",
        f'Note,{HEADER},Voltage_V\n"x,\n""y""","a, b",1,0,4,-1,20,2,oops\n,"NA",2\n""\n{HEADER}',
        f"{HEADER}\na,1.5,0,4,-1,20,2\na,1,1e999,4,-1,20,2\na,1,0,4d,-1,20,2\na,1,0,4,-1,20,2,\n"
        "a, +7 ,.5,4.,-1E0, 20 ,N/A\na,1, NA,4,-1,20,2",
        *[make_upload_csv(num_cycles) for num_cycles in (2, 3, 4, 5, 6, 23, 23, 45)],
    ]
    return [
        (upload_id, NOON, "made-up.csv", text)
        for upload_id, text in enumerate(contents, start=1)
    ]


def make_edge_case_requests() -> list[tuple]:
    requests = [
        (None, None),
        (NAN, None),
        (80.0, ["flat"]),
        (0.7, []),
        (0.9, [None, "unknown", "FLAT"]),
        (0.75, ["recovers", "recovers", None, "no-capacity", ""]),
        (0.8125, ["no-capacity"]),
        (0.875, None),
    ]
    return [
        (request_id, NOON, *request)
        for request_id, request in enumerate(requests, start=1)
    ]


def write_edge_case_dataset(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir`` with edge-case rows appended."""
    edge_case_rows = {
        "readings": make_edge_case_readings(),
        "field_readings": make_edge_case_readings(),
        "reading_feed": make_edge_case_messages(),
        "uploads": make_edge_case_uploads(),
        "view_requests": make_edge_case_requests(),
        "holdout_batteries": [
            ("flat", None),
            ("flat", NOON),
            (None, NOON),
            ("unknown", NOON),
        ],
    }
    for name, rows in edge_case_rows.items():
        source = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([source, like(source, rows)]),
            output_dir / f"{name}.parquet",
        )


def write_tables(
    sample_dir: Path, output_dir: Path, rows_by_table: dict[str, list[tuple]]
) -> None:
    """Write each input table using the sample's schema and only the supplied rows."""
    for name in TABLE_NAMES:
        source = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            like(source, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )


def like(template: pa.Table, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``template``."""
    return pa.Table.from_pylist(
        [dict(zip(template.schema.names, row)) for row in rows], template.schema
    )
