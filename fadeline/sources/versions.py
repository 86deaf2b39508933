"""Atomic, versioned writes of stored output.

Each version is written to its own folder and committed by a small marker file that points to it.
A job that fails mid-write therefore leaves the previous version current, and its readers are
unaffected. Nothing is deleted: retention of old versions is up to the data owner.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fadeline.errors import MissingInputError
from fadeline.sources.files import Location


@dataclass(frozen=True)
class Version:
    """One version of an output: its 1-based number, its path and writer-supplied metadata."""

    number: int
    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """A folder of successive versions of one output. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)

    def latest(self) -> Version | None:
        """Return the current version, or None if nothing has been published."""
        number = self._latest_number()
        return self.version(number) if number else None

    def require(self, description: str) -> Version:
        """Return the current version or raise; ``description`` names the output in the error."""
        version = self.latest()
        if version is None:
            raise MissingInputError(f"no {description} found in {self._root.path}")
        return version

    def version(self, number: int) -> Version:
        marker = json.loads(self._marker(number).read_text())
        return Version(number, f"{self._root.path}/{marker['folder']}", marker["notes"])

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield the next version for writing, and commit it if the block exits without error."""
        number = self._latest_number() + 1
        folder = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        yield Version(number, f"{self._root.path}/{folder}", notes)
        self._marker(number).create_text(
            json.dumps({"folder": folder, "notes": notes}, indent=2)
        )

    def _marker(self, number: int) -> Location:
        return self._root / f"_versions/{number:06d}.json"

    def _latest_number(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Numbers are contiguous, so binary search avoids listing a long-running stream's markers.
        """
        low, high = 0, 1
        while self._marker(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._marker(mid).exists():
                low = mid
            else:
                high = mid
        return low


def save_table(
    table: DataFrame, path: str, check: Callable[[], None] = lambda: None
) -> DataFrame:
    """Publish ``table`` as the current Parquet table at ``path`` and read it back.

    ``check`` runs after the write. If it raises, the new version is not committed.
    """
    spark = table.sparkSession
    with VersionedFolder(spark, path).publish() as version:
        table.write.parquet(version.path)
        check()
    return spark.read.schema(table.schema).parquet(version.path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table version that ``save_table`` published at ``path``."""
    return spark.read.parquet(VersionedFolder(spark, path).require("table").path)
