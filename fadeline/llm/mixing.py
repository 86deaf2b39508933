"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents are aggregated into one *cell* per combination of values. Iterative proportional fitting
(raking) then rescales the cells' sampling probabilities to each margin in turn until convergence,
and each document is sampled with its cell's probability. Only DataFrame functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    create_map,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from fadeline.errors import ConvergenceError
from fadeline.llm.corpus import require, temp_column_name
from fadeline.llm.joins import lookup_join, broadcast_if_small
from fadeline.llm.words import WORD
from fadeline.workspace import materialise, store

# Up to this many cells are raked in one partition with no shuffle; more use aggregates and joins.
FEW_CELLS = 100_000
# Fraction of the tokens to sample when no other size is specified.
DEFAULT_SHARE = 0.55

_MAX_SWEEPS = 1000
_SWEEPS_PER_CHECK = 4
_TOPIC_WORD = r"\p{L}{8,}"

# Either a target weight per column value, or an exponent applied to each value's token count.
Target = Mapping[object, float] | float


def token_count(text: Column) -> Column:
    """Count words as a proxy for corpora without token counts. Returns 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def lexical_topic(text: Column, topics: int = 8) -> Column:
    """Derive a topic id from a MinHash of the text's long words, for corpora without topic labels.

    The more vocabulary two texts share, the more likely they are to get the same id. Returns null
    for a text without long words.
    """
    words = regexp_extract_all(text, lit(_TOPIC_WORD), 0)
    return pmod(array_min(transform(words, lambda word: F.hash(word))), lit(topics))


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens_col: str = "n_tokens",
    fill: float | None = None,
    seed: int = 42,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Add each row's calibrated sampling ``probability`` and a ``sampled`` flag.

    See ``rake`` for the parameters. Sampling hashes ``doc_id``, the row's cell and token count, and
    ``seed``, so it is deterministic across runs and for duplicate rows. Rows with a null or zero
    token count are sampled like any other row in their cell.
    """
    key_col = temp_column_name()
    count_col = temp_column_name()
    prob_col = temp_column_name()
    cell_key = xxhash64(to_json(struct(*targets)))
    cells = rake(docs, targets, tokens_col, fill, share=share).select(
        cell_key, "cell_rows", "probability"
    )
    joined = lookup_join(
        docs.withColumn(key_col, cell_key),
        cells.toDF(key_col, count_col, prob_col),
        key_col,
        copies=count_col,
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", tokens_col, *targets), 11)
        / 2**53
    )
    output_columns = {"probability": col(prob_col), "sampled": uniform < col(prob_col)}
    return joined.withColumns(output_columns).drop(key_col, count_col, prob_col)


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens_col: str = "n_tokens",
    fill: float | None = None,
    tolerance: float = 1e-4,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Return one row per cell with ``cell_rows``, ``cell_tokens`` and its sampling ``probability``.

    ``targets`` has an entry for each column to balance. It is either a mapping of values to
    relative weights, where unlisted values get zero, or an exponent: 1 preserves the column's
    shares, 0 makes them uniform, and 0.5 lies in between. Null is treated as a regular value, and
    weights of values absent from the data are ignored.

    The mix contains ``share`` of all tokens, excluding those of zero-weight values. Sampling is
    without replacement, so a value with too few tokens for its target is included in full, and the
    shortfall is spread over the column's other values in proportion to their weights. Pass ``fill``
    instead if the targets matter more than the size: the scarcest value then caps the size, and the
    mix contains ``fill`` of that cap, however small it is.

    Probabilities are clipped at 1, and raking stops once they change by less than ``tolerance``
    relative to the mix size. Conflicting targets yield a compromise that favours the last column.
    """
    require(0 < share <= 1, "share must be above 0 and at most 1")
    require(fill is None or 0 < fill <= 1, "fill must be above 0 and at most 1")
    require(bool(targets), "at least one column needs a target")
    margins = [f"margin_{i}" for i in range(len(targets))]
    token_sum = F.sum(greatest(col(tokens_col), lit(0)))
    cells = docs.groupBy(*targets).agg(count("*"), token_sum)
    cells = materialise(cells.toDF(*margins, "rows", "tokens"))
    is_small = cells.count() <= FEW_CELLS
    cells = _with_target_tokens(
        cells, dict(zip(margins, targets.values())), share, fill, is_small
    )

    for _ in range(_MAX_SWEEPS // _SWEEPS_PER_CHECK):
        cells = cells.withColumn("before", col("probability"))
        for margin in margins * _SWEEPS_PER_CHECK:
            cells = _with_margin_total(
                cells, margin, col("tokens") * col("probability"), is_small
            )
            scaled = f"least(probability * nvl(try_divide({margin}_goal, total), 0), 1)"
            # Set fully included values straight to 1, as scaling would converge slowly.
            # sign() keeps excluded cells at 0.
            scaled = f"if({margin}_whole, sign(probability), {scaled})"
            cells = cells.withColumn("probability", expr(scaled)).drop("total")
        cells = materialise(cells)
        relative_change = "try_divide(sum(tokens * abs(probability - before)), sum(tokens * probability))"
        if (cells.selectExpr(relative_change).first()[0] or 0) <= tolerance:
            result = cells.select(*margins, "rows", "tokens", "probability")
            return result.toDF(*targets, "cell_rows", "cell_tokens", "probability")
    raise ConvergenceError(
        f"raking did not settle in {_MAX_SWEEPS} sweeps; raise the tolerance"
    )


def _with_target_tokens(
    cells: DataFrame,
    targets: Mapping[str, Target],
    share: float,
    fill: float | None,
    is_small: bool,
) -> DataFrame:
    """For each margin, add the token target of the cell's value and whether it is fully used."""
    for margin, target in targets.items():
        cells = _with_margin_total(cells, margin, col("tokens"), is_small)
        weight = when(col("total") > 0, _weight(margin, target)).otherwise(0.0)
        cells = cells.withColumn(f"{margin}_weight", weight).drop("total")
    is_eligible = " AND ".join(f"{margin}_weight > 0" for margin in targets)
    cells = cells.withColumn("usable", expr(f"if({is_eligible}, tokens, 0)"))
    limits = []
    for margin in targets:
        cells = _with_margin_total(cells, margin, col("usable"), is_small)
        cells = cells.withColumnRenamed("total", f"{margin}_supply")
        min_supply_ratio = (
            f"min(try_divide(nullif({margin}_supply, 0), {margin}_weight))"
        )
        limits.append(f"sum({_cell_weight(margin)}) * {min_supply_ratio}")
    cells = materialise(cells)
    total_supply, *limits = (
        value or 0 for value in cells.selectExpr("sum(usable)", *limits).first()
    )
    budget = share * total_supply if fill is None else fill * min(limits)
    target_columns = {"probability": lit(budget / max(total_supply, 1))}
    for margin, level in zip(targets, _levels(cells, list(targets), budget)):
        target_tokens = col(f"{margin}_weight") * level
        supply = col(f"{margin}_supply")
        target_columns[f"{margin}_goal"] = least(target_tokens, supply)
        target_columns[f"{margin}_whole"] = (target_tokens >= supply) & (supply > 0)
    return cells.withColumns(target_columns)


def _levels(cells: DataFrame, margins: Sequence[str], budget: float) -> Sequence[float]:
    """Return, per margin, the tokens per unit of weight at which its values supply ``budget``.

    Uses water-filling: each iteration redistributes the shortfall of the exhausted values among
    the others, until no further value is exhausted.
    """

    def next_level(margin: str, level: float) -> Column:
        exhausted = col(f"{margin}_supply") <= col(f"{margin}_weight") * level
        remaining_budget = budget - F.sum(when(exhausted, col("usable")).otherwise(0))
        remaining_weight = F.sum(when(~exhausted, expr(_cell_weight(margin))))
        return greatest(try_divide(remaining_budget, remaining_weight), lit(level))

    levels = [0.0] * len(margins)
    while True:
        new_levels = cells.select(*map(next_level, margins, levels)).first()
        if all(map(math.isclose, new_levels, levels)):
            return new_levels
        levels = new_levels


def _cell_weight(margin: str) -> str:
    """Return SQL for a cell's share of its value's weight, so sums count each value once."""
    return f"{margin}_weight * try_divide(usable, {margin}_supply)"


def _weight(margin: str, target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("total", lit(target))
    require(
        all(weight >= 0 for weight in target.values()), "weights must not be negative"
    )
    entries = [
        (lit(value), lit(float(w))) for value, w in target.items() if value is not None
    ]
    weight = (
        try_element_at(create_map(*chain(*entries)), margin) if entries else lit(0.0)
    )
    return when(isnull(margin), target.get(None, 0.0)).otherwise(zeroifnull(weight))


def _with_margin_total(
    cells: DataFrame, margin: str, amount: Column, is_small: bool
) -> DataFrame:
    """Add the ``total`` of ``amount`` over all cells with the same value of ``margin``."""
    if is_small:
        return cells.coalesce(1).withColumn(
            "total", F.sum(amount).over(Window.partitionBy(margin))
        )
    cells = store(cells, "cells")
    totals = cells.groupBy(col(margin).alias("value")).agg(F.sum(amount).alias("total"))
    join_condition = col(margin).eqNullSafe(col("value"))
    return cells.join(broadcast_if_small(materialise(totals)), join_condition).drop(
        "value"
    )
