from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from fadeline import workspace
from fadeline.errors import BadInputError
from fadeline.operators import joins
from fadeline.sources.versions import VersionedFolder, load_table, save_table
from tests.support import collect_sorted_rows


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    path = str(tmp_path)
    save_table(spark.range(3), path)
    with pytest.raises(PySparkException):
        save_table(spark.range(100).selectExpr("100 div (99 - id) AS id"), path)
    assert load_table(spark, path).count() == 3
    save_table(spark.range(5), path)
    assert load_table(spark, path).count() == 5


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), folder.publish(by="slow"), folder.publish(
        by="fast"
    ):
        pass
    assert folder.latest().notes == {"by": "fast"}


@pytest.mark.parametrize("broadcast_bytes", [1000, 20, 0])
def test_anti_join_removes_keys_regardless_of_broadcast_threshold(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(a, b) for a in (None, 1, 2) for b in (None, 1, 2, 3)]
    excluded_keys_df = table("a long, b long", [(1, 1), (1, 2)])
    result_df = joins.anti_join_by_keys(
        table("a long, b long", rows), excluded_keys_df, ["a", "b"]
    )
    assert collect_sorted_rows(result_df) == [
        row for row in rows if row not in [(1, 1), (1, 2)]
    ]


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal cluster SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "/shared/checkpoints"}
    )
    assert workspace.new_scratch_path(configured_session, "job").startswith(
        "/shared/checkpoints/job-"
    )
    with pytest.raises(BadInputError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))
