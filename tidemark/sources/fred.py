"""Build FRED request URLs and decode observation and metadata payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    max_by,
    posexplode,
    when,
)

from tidemark.functions.dates import parse_day
from tidemark.functions.money import units_multiplier
from tidemark.functions.numbers import parse_number
from tidemark.functions.payloads import (
    variant_to_string,
    parse_json_object,
    null_if_empty,
)
from tidemark.functions.urls import with_query
from tidemark.operators.history import parse_valid_observations
from tidemark.sources.connections import (
    NO_RESPONSE,
    OK,
    Endpoint,
    get_successful_responses,
)

SERIES_KEY = ("panel_id", "series_id")

# Public API endpoints, with their timeouts and retry policies.
SERIES_URL = "https://api.stlouisfed.org/fred/series"
OBSERVATIONS_URL = "https://api.stlouisfed.org/fred/series/observations"
OBSERVATIONS_ENDPOINT = Endpoint(
    "fred_responses",
    SERIES_KEY,
    timeout_seconds=30,
    max_attempts=5,
    pause_seconds=2,
    needs_api_key=True,
)
METADATA_ENDPOINT = Endpoint(
    "fred_metadata", SERIES_KEY, timeout_seconds=30, needs_api_key=True
)


def _build_requests(
    entries: DataFrame, base_url: str, **query_params: Column
) -> DataFrame:
    url = with_query(
        lit(base_url), series_id=col("series_id"), file_type=lit("json"), **query_params
    )
    return entries.withColumns({"url": url, "accept_header": lit(None).cast("string")})


def build_observation_requests(plan: DataFrame) -> DataFrame:
    """Add each series' observations request URL, covering `request_start` to `request_end`."""
    return _build_requests(
        plan,
        OBSERVATIONS_URL,
        observation_start=col("request_start"),
        observation_end=col("request_end"),
    )


def build_metadata_requests(entries: DataFrame) -> DataFrame:
    """Add each series' metadata request URL."""
    return _build_requests(entries, SERIES_URL)


def decode_observations(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per valid observation, with its array index."""
    body = parse_json_object(
        "payload", "struct<observations:array<struct<date:string,value:string>>>"
    )
    exploded_df = get_successful_responses(responses, OBSERVATIONS_ENDPOINT).select(
        "response_id",
        posexplode(body["observations"]).alias("obs_position", "element"),
        *SERIES_KEY,
    )
    return parse_valid_observations(
        exploded_df,
        ["response_id", "obs_position", *SERIES_KEY],
        parse_day(col("element.date")),
        parse_number(col("element.value")),
    )


def decode_units(metadata: DataFrame) -> DataFrame:
    """Return each series' units and multiplier to millions from its latest valid response.

    Unknown units are left unconverted and flagged as `unrecognized`.
    """
    body = parse_json_object("payload", "struct<seriess:array<struct<units:variant>>>")
    parsed_df = metadata.withColumn(
        "body", when(col("http_status") == OK, body)
    ).select(
        *SERIES_KEY,
        when(isnotnull("body"), col("response_id")).alias("readable_id"),
        variant_to_string(get("body.seriess", 0)["units"]).alias("units"),
    )
    latest_df = parsed_df.groupBy(*SERIES_KEY).agg(
        max_by("units", "readable_id").alias("units"),
        coalesce(F.max("readable_id"), lit(NO_RESPONSE)).alias("response_id"),
    )
    multiplier = units_multiplier(col("units"))
    return latest_df.select(
        *SERIES_KEY,
        "units",
        coalesce(multiplier, lit(1.0)).alias("multiplier"),
        (null_if_empty("units").isNotNull() & multiplier.isNull()).alias(
            "unrecognized"
        ),
        "response_id",
    )
