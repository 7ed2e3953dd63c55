"""DuckDB reference queries over the input tables for the jobs in `training` with exact results."""

from tidemark.sources.schemas import GMM_FEATURES

_SCALED_COLUMNS = ", ".join(
    f"""CASE WHEN min({name}) OVER panel = max({name}) OVER panel THEN 0
        ELSE ({name} - avg({name}) OVER panel) / stddev_pop({name}) OVER panel
        END AS scaled_{name}""" for name in GMM_FEATURES
)

STANDARDIZED_FEATURES = f"""
SELECT panel_id, observed_at, {_SCALED_COLUMNS} FROM regime_features
WHERE {" AND ".join(f"isfinite({name})" for name in GMM_FEATURES)}
WINDOW panel AS (PARTITION BY panel_id)
"""
