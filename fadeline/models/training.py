"""Training data preparation for iterative learners."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fadeline.errors import InsufficientRowsError
from fadeline.operators.scaling import Scaler
from fadeline.schema import CYCLE_KEY, LABEL
from fadeline.workspace import materialise

_PARTITION_ROWS = 250_000
_MIN_PARTITIONS = 8


def repartition_deterministically(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a partitioning and sort order that depend only on its keys.

    Seeded sampling and floating-point sums depend on the partition layout, so this makes a fit
    reproducible on any cluster and for any input order.
    """
    num_partitions = max(_MIN_PARTITIONS, math.ceil(df.count() / _PARTITION_ROWS))
    return materialise(
        df.repartition(num_partitions, *CYCLE_KEY).sortWithinPartitions(*CYCLE_KEY)
    )


def prepare_training(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, Scaler]:
    """Return the deterministically partitioned training data and a scaler fitted on it."""
    partitioned_df = repartition_deterministically(
        train_df.select(*dict.fromkeys([*CYCLE_KEY, *features, LABEL]))
    )
    if partitioned_df.isEmpty():
        raise InsufficientRowsError("there are no training rows")
    return partitioned_df, Scaler.fit(partitioned_df, features)
