"""Filling missing features with their median and standardising them.

MLlib's ``Imputer`` takes an approximate lower median and its ``StandardScaler`` the sample standard
deviation, and neither fits many groups at once. These statistics use the exact median and the
population form, and ``by`` fits one set per group, such as per fold or per upload, in one pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    transform,
)

from fadeline.functions.names import quote_identifier
from fadeline.operators.joins import (
    join_group_summary,
    broadcast_if_small,
    get_max_group_size,
)
from fadeline.operators.quantiles import (
    OverlappingGroups,
    build_moment_aggregates,
    compute_summary_statistics,
)
from fadeline.operators.reshape import unpivot_columns
from fadeline.operators.splitting import replicate_to_training_folds
from fadeline.schema import FEATURES, SCALED_COLUMNS
from fadeline.workspace import materialise

STATISTIC_COLUMNS = ("median_value", "mean_value", "scale_value")
# Formulas for the value x of feature number i.
_IMPUTED_EXPR = "coalesce(x, median_value[i])"
_STANDARDISED_EXPR = f"({_IMPUTED_EXPR} - mean_value[i]) / scale_value[i]"
_MEDIAN_QUANTILE = {"median_value": 0.5}
# An approximate median is off by at most one in this many ranks.
_MEDIAN_ACCURACY = 5000
# A task summarises whole data sets of up to this many rows, and about as many rows in all.
GATHER_ROWS = 4096


def compute_feature_statistics(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Per group and feature that has a value: ``present_count`` and the three ``STATISTICS``.

    Mean and scale are those after filling. They follow from the moments of the present values, so
    the rows are not read again once the median is known. A constant feature has scale 1.
    """
    if not approximate:
        return _compute_exact_statistics(rows, features, by)
    values = unpivot_columns(rows, features, "feature", by)
    groups = [*by, "feature"]
    median = percentile_approx("value", 0.5, _MEDIAN_ACCURACY).alias("median_value")
    return _adjust_for_imputation(
        values.groupBy(*groups).agg(median, *build_moment_aggregates()), groups
    )


def compute_fold_statistics(
    train: DataFrame,
    folds: Sequence[int],
    features: Sequence[str] = FEATURES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """For each of ``folds``: the ``feature_statistics`` of the rows outside it.

    Every fold is summarised once, and the summaries of the other folds are added up.
    """
    others = OverlappingGroups(
        "fold", lambda parts: replicate_to_training_folds(parts, folds)
    )
    return _compute_exact_statistics(train, features, scope, others)


def _compute_exact_statistics(
    rows: DataFrame,
    features: Sequence[str],
    scope: Sequence[str],
    pool: OverlappingGroups | None = None,
) -> DataFrame:
    """The statistics of each data set, or of each of its groups in ``pool``.

    The summaries of a small data set weigh many times as much as its rows. These are therefore
    gathered in one task first, after which nothing is shuffled. Large data sets stay spread out.
    """
    keep = [*scope, pool.column] if pool else scope
    groups = [*keep, "feature"]
    largest = get_max_group_size(rows, scope)

    def summarised(
        part: DataFrame, most_rows: int, gathered: bool = False
    ) -> DataFrame:
        values = unpivot_columns(part, features, "feature", keep, partitioned=gathered)
        return _adjust_for_imputation(
            compute_summary_statistics(
                values, groups, _MEDIAN_QUANTILE, most_rows, pool
            ),
            groups,
        )

    if not scope:
        return summarised(rows, largest)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(math.ceil(rows.count() / GATHER_ROWS), cores)
    if largest <= GATHER_ROWS:
        return summarised(rows.repartition(tasks, *scope), largest, gathered=True)
    small, large = _split_by_dataset_size(rows, scope)
    found = summarised(small.repartition(tasks, *scope), GATHER_ROWS, gathered=True)
    return found.unionByName(summarised(large, largest))


def _split_by_dataset_size(
    rows: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows of data sets with up to ``GATHER_ROWS`` rows, and those of the others."""
    # Within a struct, null equals null.
    data_set = struct(*scope)
    sizes = rows.groupBy(*scope).count()
    large = broadcast_if_small(materialise(sizes.filter(f"count > {GATHER_ROWS}")))
    large = large.select(data_set.alias("_large"))
    same = data_set == col("_large")
    return rows.join(large, same, "anti"), rows.join(large, same, "semi")


def _adjust_for_imputation(found: DataFrame, groups: Sequence[str]) -> DataFrame:
    present = "(present_count / row_count)"
    shift = "(median_value - mean_value)"
    variance = f"{present} * (variance + (1 - {present}) * {shift} * {shift})"
    return found.filter("present_count > 0").selectExpr(
        *groups,
        "present_count",
        "median_value",
        f"mean_value + (1 - {present}) * {shift} AS mean_value",
        f"if(min_value < max_value AND {variance} > 0, sqrt({variance}), 1d) AS scale_value",
    )


@dataclass(frozen=True)
class Scaler:
    """Fitted statistics: one stored row per group, with one array entry per feature."""

    features: tuple[str, ...]
    by: tuple[str, ...]
    packed: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
    ) -> "Scaler":
        return cls.of(compute_feature_statistics(rows, features, by), features, by)

    @classmethod
    def of(
        cls, statistics: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> "Scaler":
        """A scaler from rows like those of ``feature_statistics``."""
        by_feature = map_from_entries(
            collect_list(struct("feature", struct(*STATISTIC_COLUMNS)))
        )
        in_order = transform(lit(list(features)), lambda name: col("_by_feature")[name])
        packed = materialise(
            statistics.groupBy(*by)
            .agg(by_feature.alias("_by_feature"))
            .select(*by, *[in_order[name].alias(name) for name in STATISTIC_COLUMNS])
        )
        return cls(
            tuple(features), tuple(by), broadcast_if_small(packed) if by else packed
        )

    def statistics(self) -> DataFrame:
        """One row per group and feature that had a value."""
        named = self.packed.withColumn("feature", lit(list(self.features)))
        rows = named.select(*self.by, inline(arrays_zip("feature", *STATISTIC_COLUMNS)))
        return rows.filter("median_value IS NOT NULL")

    def without(self, feature: str) -> "Scaler":
        """The scaler that a fit on all other features would give."""
        slot = self.features.index(feature)
        packed = self.packed.withColumns(
            {name: drop_array_element(name, slot) for name in STATISTIC_COLUMNS}
        )
        return Scaler(self.features[:slot] + self.features[slot + 1 :], self.by, packed)

    def fill(self, rows: DataFrame) -> DataFrame:
        """Add ``<feature>_filled`` for each feature, with the median in place of null."""
        return self._as_columns(rows, _IMPUTED_EXPR, "filled")

    def standardise(self, rows: DataFrame) -> DataFrame:
        """Add ``<feature>_z`` for each feature; it is null if the feature never had a value."""
        return self._as_columns(rows, _STANDARDISED_EXPR, "z")

    def vectors(self, rows: DataFrame) -> DataFrame:
        """Add the standardised ``vector``. A feature without values is 0 and adds no distance."""
        return self._as_vector(rows, f"coalesce(nanvl({_STANDARDISED_EXPR}, 0d), 0d)")

    def filled_vectors(self, rows: DataFrame) -> DataFrame:
        """Add a ``vector`` that is filled but keeps the features' own units."""
        return self._as_vector(rows, f"coalesce({_IMPUTED_EXPR}, 0d)")

    def _as_vector(self, rows: DataFrame, formula: str) -> DataFrame:
        """Written out per feature, the formula would be too long for the JIT compiler."""
        raw = ", ".join(f"double({quote_identifier(name)})" for name in self.features)
        vector = f"transform(array({raw}), (x, i) -> {formula}) AS vector"
        return (
            join_group_summary(rows, self.packed, self.by)
            .selectExpr("*", vector)
            .drop(*STATISTIC_COLUMNS)
        )

    def _as_columns(self, rows: DataFrame, formula: str, suffix: str) -> DataFrame:
        names = [quote_identifier(f"{name}_{suffix}") for name in self.features]
        entries = [f"vector[{i}] AS {name}" for i, name in enumerate(names)]
        return self._as_vector(rows, formula).selectExpr("*", *entries).drop("vector")


def build_scaled_table(cycles: DataFrame) -> DataFrame:
    """Key, label and the features standardised over all of ``cycles``, which should be stored."""
    return Scaler.fit(cycles).standardise(cycles).select(*SCALED_COLUMNS)


def drop_array_element(array: str, slot: int) -> Column:
    """The array column without its entry at ``slot``, counted from 0."""
    return F.filter(array, lambda _, index: index != slot)
