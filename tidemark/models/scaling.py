"""Per-panel feature standardization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from tidemark.functions.numbers import all_finite
from tidemark.operators.joins import join_summary


def complete_cases(df: DataFrame, time_col: str, features: Sequence[str]) -> DataFrame:
    """Select the panel, time and feature columns of rows whose features are all finite."""
    return df.filter(all_finite(features)).select("panel_id", time_col, *features)


def _overflow_safe_aggregate(agg_func: str, column: str) -> str:
    """Build aggregate SQL that scales down panels with extreme values, so squares stay finite."""
    has_extreme = f"greatest(-min({column}), max({column})) > 1e100"
    return f"if({has_extreme}, {agg_func}({column} * 1e-200) * 1e200, {agg_func}({column}))"


def fit_scaling(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each panel's means (`centers`) and population standard deviations (`scales`).

    A constant feature is centred on its own value with a scale of 1, so that it becomes exactly 0.
    """
    centers, scales = [], []
    for name in features:
        mean = _overflow_safe_aggregate("avg", name)
        stddev = _overflow_safe_aggregate("stddev_pop", name)
        is_constant = f"min({name}) = max({name})"
        centers.append(expr(f"if({is_constant}, min({name}), {mean})"))
        scales.append(expr(f"if({is_constant} or {stddev} = 0, 1, {stddev})"))
    return df.groupBy("panel_id").agg(
        array(*centers).alias("centers"), array(*scales).alias("scales")
    )


def standardize(df: DataFrame, time_col: str, features: Sequence[str]) -> DataFrame:
    """Return the complete cases with each feature standardized as `scaled_<feature>`."""
    complete = complete_cases(df, time_col, features)
    scaled_exprs = [
        f"({name} - centers[{i}]) / scales[{i}] as scaled_{name}"
        for i, name in enumerate(features)
    ]
    scaling = fit_scaling(complete, features)
    with_scaling = join_summary(complete, scaling, ["panel_id"], 2 * len(features))
    return with_scaling.selectExpr("panel_id", time_col, *scaled_exprs)
