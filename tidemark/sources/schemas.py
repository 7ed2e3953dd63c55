"""Schema definitions for all input and output tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import InputError

Schema = Mapping[str, str]

VECTOR = "array<double>"
MATRIX = f"array<{VECTOR}>"

# Partition column (a hash of the panel ID) for tables that streams read a few panels at a time.
BUCKET = "bucket"

# Input features of the two regime models. The order must match the model parameters.
HMM_FEATURES = ("netliq_z252", "gcb_z252", "netliq_d1_z252", "gcb_d1_z252")
GMM_FEATURES = (
    "netliq_d1_z252",
    "gcb_d1_z252",
    "netliq_pct252",
    "gcb_pct252",
    "netliq_z252",
    "gcb_z252",
)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise an `InputError` listing any required columns that are missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise InputError(f"{table} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select, order and cast columns by name to match the schema. Missing columns become null."""
    source_dtypes = dict(df.dtypes)

    def build_column_expr(name: str, dtype: str) -> str:
        source = f"`{name}`" if name in source_dtypes else "null"
        # Even a no-op cast can prevent Spark from reusing a shuffle.
        return (
            source
            if source_dtypes.get(name) == dtype
            else f"cast({source} as {dtype}) as `{name}`"
        )

    return df.selectExpr(
        *(build_column_expr(name, dtype) for name, dtype in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(1).limit(0), schema)


def _double_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_PANEL = {"panel_id": "bigint"}
_PANEL_DATE = _PANEL | {"obs_date": "date"}
_FRED_SERIES = _PANEL | {"series_id": "string"}
_SDMX_ENTRY = {"entry_id": "bigint"}
_OBSERVATION = {"obs_date": "date", "obs_value": "double"}
_PROVENANCE = {"response_id": "bigint"}
_SCALING = {"centers": VECTOR, "scales": VECTOR}

RESPONSE = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "payload": "string",
}
HMM_PARAMETERS = {
    "start_probs": VECTOR,
    "transitions": MATRIX,
    "means": MATRIX,
    "variances": MATRIX,
}
GMM_PARAMETERS = {"weights": VECTOR, "means": MATRIX, "covariances": f"array<{MATRIX}>"}

FRED_ARRIVALS = _FRED_SERIES | _OBSERVATION | {"obs_id": "bigint"}
FRED_OBSERVATIONS = FRED_ARRIVALS | {"loaded_at": "timestamp_ntz"}
FRED_CATALOG = _FRED_SERIES | _string_fields("start_date", "end_date")
FRED_RESPONSES = _FRED_SERIES | {"load_kind": "string"} | RESPONSE
FRED_METADATA = _FRED_SERIES | RESPONSE
SDMX_CATALOG = (
    _SDMX_ENTRY
    | _PANEL
    | _string_fields(
        "provider", "flow", "request_key", "dataset_name", "start_period", "end_period"
    )
)
SDMX_OBSERVATIONS = (
    {"obs_id": "bigint"}
    | _SDMX_ENTRY
    | _string_fields("series_key", "period_text", "value_text")
)
SDMX_RESPONSES = _SDMX_ENTRY | _string_fields("provider", "load_kind") | RESPONSE
INGEST_LOG = {
    "ts_utc": "timestamp_ntz",
    "panel_id": "bigint",
    "provider": "string",
    "dataset": "string",
    "rows_loaded": "bigint",
    "rows_new": "bigint",
    "rows_total": "bigint",
    "file_path": "string",
}
INTRADAY_QUOTES = {
    "quote_id": "bigint",
    "series_id": "string",
    "quoted_at": "timestamp_ntz",
    "obs_value": "double",
}
HMM_ROWS = _PANEL | {"observed_at": "timestamp_ntz"} | _double_fields(*HMM_FEATURES)
REGIME_FEATURES = HMM_ROWS | _double_fields(*GMM_FEATURES)
HMM_MODELS = {"model_id": "bigint"} | _PANEL | _SCALING | HMM_PARAMETERS
GMM_MODELS = _PANEL | _SCALING | GMM_PARAMETERS

FRED_BRONZE = _FRED_SERIES | _OBSERVATION | _PROVENANCE
SDMX_BRONZE = (
    _SDMX_ENTRY
    | {"series_key": "string"}
    | _OBSERVATION
    | _PROVENANCE
    | _string_fields("provider", "flow", "request_key")
)
SERIES_UNITS = (
    _FRED_SERIES
    | {"units": "string", "multiplier": "double", "unrecognized": "boolean"}
    | _PROVENANCE
)
HIGH_WATER_MARKS = _FRED_SERIES | {
    "first_date": "date",
    "last_date": "date",
    "latest_value": "double",
    "next_start": "date",
}

_BALANCES = _double_fields("walcl", "rrpontsyd", "wtregen")
_NET_LIQUIDITY = _double_fields(
    "net_liquidity_usa_millions",
    "net_liquidity_usa_millions_d1",
    "net_liquidity_usa_millions_w1",
)
_TOTAL_ASSETS = _double_fields(
    "global_cb_assets_usd_millions",
    "global_cb_assets_usd_d1",
    "global_cb_assets_usd_w1",
)
_RATES = _double_fields("usd_per_eur", "jpy_per_usd")

NET_LIQUIDITY_RAW = (
    _PANEL_DATE
    | _BALANCES
    | _double_fields(
        "net_liquidity_usa", "net_liquidity_usa_d1", "net_liquidity_usa_w1"
    )
)
NET_LIQUIDITY = _PANEL_DATE | _BALANCES | _NET_LIQUIDITY
CENTRAL_BANK_ASSETS = (
    _PANEL_DATE
    | _double_fields("fed_usd_millions", "ecb_usd_millions", "boj_usd_millions")
    | _TOTAL_ASSETS
    | _RATES
)
FEATURES = (
    _PANEL_DATE
    | _NET_LIQUIDITY
    | _TOTAL_ASSETS
    | _RATES
    | _double_fields("netliq_d1_pct", "netliq_w1_pct", "gcb_d1_pct", "gcb_w1_pct")
    | _double_fields("netliq_z90", "gcb_z90", "netliq_d1_z90", "gcb_d1_z90")
    | _double_fields("netliq_z252", "gcb_z252", "netliq_d1_z252", "gcb_d1_z252")
    | _double_fields("netliq_pct90", "gcb_pct90", "netliq_pct252", "gcb_pct252")
)
PANEL_DIGESTS = _PANEL | {"digest": "bigint"}
QUOTE_SCORES = {
    "series_id": "string",
    "quoted_at": "timestamp_ntz",
    "obs_value": "double",
    "n_window": "int",
    "z252": "double",
    "pct252": "double",
    "window": "array<struct<quoted_at:timestamp_ntz,quote_id:bigint,obs_value:double>>",
}

_REGIME = _PANEL_DATE | {"regime": "int"}
DAILY_GMM_REGIMES = _REGIME | _double_fields("regime_p0", "regime_p1", "regime_p2")
DAILY_HMM_REGIMES = _REGIME | _double_fields(
    "p_regime_0", "p_regime_1", "p_regime_2", *HMM_FEATURES
)
CURRENT_REGIMES = (
    _PANEL
    | {
        "model_id": "bigint",
        "observed_at": "timestamp_ntz",
        "n_rows": "bigint",
        "regime": "int",
    }
    | _double_fields("p_regime_0", "p_regime_1", "p_regime_2")
)
