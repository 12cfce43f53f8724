"""Compute the target word count of each source in the mix."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.ranking import add_row_numbers
from sluicebox.storage import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get the `default` weight."""
    _require_non_negative([*weights.values(), default])

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        weight = F.try_element_at(
            weight_map.cast("MAP<STRING, DOUBLE>"), F.col("source")
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(float(default))))

    return add_weights


def round_robin_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign the weights in `pattern` round-robin to sources sorted by code point, nulls last."""
    _require_non_negative(pattern)

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, [F.asc_nulls_last("source")], "number")
        index = ((F.col("number") - 1) % len(pattern)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit(list(map(float, pattern))), index)
        ).drop("number")

    return add_weights


def _require_non_negative(weights: Sequence[float]) -> None:
    if min(weights) < 0:
        raise ValueError(f"weights cannot be negative: {min(weights)}")


def add_source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add a `target` column to sources that have `weight` and `source_size` columns.

    A budget of `share` times the total size is allocated in proportion to weight. Each target is capped
    at `max_repeats` times its source's size, and the excess is redistributed among the other sources until
    none exceeds its cap. If all sources with a positive weight are capped, the mix falls short of the budget.
    """
    sources = materialize(sources)
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    # Water-filling: `level` is the target per unit of weight. Neither it nor the number of capped sources decreases.
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        agg_exprs = (
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, total_size, capped_size, uncapped_weight = (
            total or 0 for total in sources.agg(*agg_exprs).first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = max(level, (share * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped
