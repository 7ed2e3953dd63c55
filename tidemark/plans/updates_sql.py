"""DuckDB reference queries over the input tables for the rows labelled by the jobs in `updates`."""

from tidemark.plans.builds_sql import features_query
from tidemark.plans.ingest_sql import (
    FRED_BRONZE_AFTER_FIRST_LOAD,
    FRED_BRONZE_AFTER_INCREMENT,
)
from tidemark.sources.schemas import GMM_FEATURES, HMM_FEATURES


def _build_training_query(history_query: str, feature_cols: tuple[str, ...]) -> str:
    return f"""
    SELECT panel_id, obs_date, {", ".join(feature_cols)} FROM ({features_query(history_query)})
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in feature_cols)}
    QUALIFY count(*) OVER (PARTITION BY panel_id) >= 3"""


WEEKLY_TRAINING_ROWS = _build_training_query(FRED_BRONZE_AFTER_INCREMENT, HMM_FEATURES)
FIRST_TRAINING_ROWS = _build_training_query(FRED_BRONZE_AFTER_FIRST_LOAD, GMM_FEATURES)
