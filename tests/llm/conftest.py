import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fadeline.llm import (
    counting,
    decontamination,
    joins,
    line_dedup,
    line_sets,
    mixing,
    sieve,
    simhash,
    substrings,
)


@pytest.fixture(scope="session")
def items(samples) -> list[dict]:
    """Return the smallest benchmark with null, empty and duplicate items added."""
    records = pq.read_table(samples / "sf0.001" / "benchmark.parquet").to_pylist()
    edge_cases = [(None, records[1]["text"]), (900, None), (901, ""), (902, "?!")]
    return (
        records
        + records[:1]
        + [{"item_id": item_id, "text": text} for item_id, text in edge_cases]
    )


@pytest.fixture
def documents(spark):
    """Return a factory that builds a document DataFrame from texts, with IDs starting at 0."""

    def build(texts, **columns):
        ids = pa.array(range(len(texts)), pa.int64())
        texts = pa.array(texts, pa.string())
        return spark.createDataFrame(
            pa.table({"doc_id": ids, "text": texts, **columns})
        ).coalesce(2)

    return build


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-data code paths."""
    limits = {
        (joins, "BROADCAST_BYTES"): -1,
        (joins, "HOT_KEYS"): 3,
        (counting, "HEAD_KEYS"): 50,
        (counting, "TALLY_KEYS"): 100,
        (decontamination, "BLOCK_BYTES"): 1000,
        (line_dedup, "CELL_POSTINGS"): 8,
        (line_sets, "RARITY_COUNTERS"): 256,
        (mixing, "FEW_CELLS"): 0,
        (sieve, "PAGES"): 2,
        (simhash, "CROWDED_BUCKET"): 2,
        (substrings, "CROWDED_ANCHOR"): 12,
        (substrings, "SHARD_PASSAGES"): 40,
    }
    for (module, name), value in limits.items():
        monkeypatch.setattr(module, name, value)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    yield
    for name in spark_conf:
        spark.conf.unset(name)
