"""Streaming matches batch results regardless of arrival order, batch boundaries and restarts."""

import itertools
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fadeline.neighbours import join
from fadeline.neighbours.cells import CellTree
from fadeline.queries import field, uploads
from fadeline.sources.tables import LabTables
from fadeline.streaming.learning import ModelRefresh
from tests import odd_rows
from tests.support import collect_sorted_rows


class FileStreamFixture:
    """A data folder with historical lab readings and one table streamed a file at a time."""

    def __init__(self, lab_dir: str, folder: Path, table_name: str):
        self.folder = str(folder)
        self.whole = pq.read_table(f"{lab_dir}/{table_name}.parquet")
        self._files = (
            folder / f"{table_name}.parquet/{i}.parquet" for i in itertools.count()
        )
        (folder / f"{table_name}.parquet").mkdir(parents=True)
        shutil.copy(f"{lab_dir}/readings.parquet", folder)

    def deliver(self, batch) -> None:
        pq.write_table(batch, next(self._files))


def test_model_refresh_reuses_cell_tree(spark, samples, table, tmp_path, monkeypatch):
    monkeypatch.setattr(join, "CELL_ROWS", 100)
    tables = LabTables(spark, str(samples / "sf0.001"))
    job = ModelRefresh(tables.readings(), str(tmp_path))
    job.model()
    monkeypatch.delattr(CellTree, "grow")
    readings = odd_rows.make_readings("new", [(1, 9.0), (5000, 7.0)])
    messages = [
        (message_id, odd_rows.NOON, None, *row)
        for message_id, row in enumerate(readings)
    ]
    job.apply(table(tables.feed().schema.toDDL(), messages), batch_id=0)
    cycles = job.store.cycles.read().filter("battery_id = 'new'")
    assert collect_sorted_rows(job.model().predict(cycles)) == [
        ("new", 1, 4999, 0),
        ("new", 5000, 0, 0),
    ]
