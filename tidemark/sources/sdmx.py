"""Build ECB, BIS and IMF request URLs and decode SDMX-JSON and IMF compact responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    forall,
    get,
    isnotnull,
    posexplode,
    split,
    struct,
    transform,
    try_variant_get,
    upper,
    when,
    zip_with,
)

from tidemark.functions.dates import parse_period
from tidemark.functions.numbers import parse_number
from tidemark.functions.payloads import (
    variant_to_array,
    parse_json_object,
    null_if_empty,
)
from tidemark.functions.urls import escape_path, with_query
from tidemark.operators.history import parse_valid_observations
from tidemark.sources.connections import Endpoint, get_successful_responses

ENTRY_KEY = ("entry_id",)
SERIES_KEY = (*ENTRY_KEY, "series_key")
DATA_ENDPOINT = Endpoint("sdmx_responses", ENTRY_KEY, timeout_seconds=60)

# Base URL of each provider's public data API.
SERVICE_URLS = {
    "ECB": "https://data-api.ecb.europa.eu/service/data",
    "BIS": "https://stats.bis.org/api/v1/data",
    "IMF": "https://dataservices.imf.org/REST/SDMX_JSON.svc/CompactData",
}

# SDMX-JSON providers, media type and recognized time dimension IDs.
SDMX_JSON_PROVIDERS = ("ECB", "BIS")
SDMX_JSON_MEDIA_TYPE = "application/vnd.sdmx.data+json;version=1.0.0-wd"
TIME_DIMENSIONS = ("TIME_PERIOD", "TIME", "PERIOD")

# Attributes that make up the series key in the IMF compact format.
IMF_DIMENSIONS = ("FREQ", "REF_AREA", "INDICATOR")

_DIMENSIONS_SCHEMA = "array<struct<id:string,values:array<struct<id:string>>>>"
_SDMX_JSON_SCHEMA = f"""struct<
    dataSets:array<struct<series:map<string,struct<observations:map<string,variant>>>>>,
    structure:struct<dimensions:struct<series:{_DIMENSIONS_SCHEMA},observation:{_DIMENSIONS_SCHEMA}>>>"""
_IMF_COMPACT_SCHEMA = "struct<CompactData:struct<DataSet:struct<Series:variant>>>"
_ID_COLUMNS = ("response_id", "obs_position", "entry_id", "series_key")


def build_request_path() -> Column:
    """Build the unescaped `<flow>/<request_key>` path."""
    return concat_ws("/", "flow", "request_key")


def build_data_requests(plan_df: DataFrame) -> DataFrame:
    """Add the URL and Accept header to request each entry from `request_start` to `request_end`.

    Bounds that come from the catalog are sent verbatim, since not every flow accepts daily periods.
    """

    def format_bound(side: str) -> Column:
        request_date = col(f"request_{side}")
        is_catalog_bound = request_date == col(f"catalog_{side}")
        return when(is_catalog_bound, col(f"{side}_period")).otherwise(
            request_date.cast("string")
        )

    provider = col("provider")
    base_url = coalesce(
        *(when(provider == name, url) for name, url in SERVICE_URLS.items())
    )
    resource_url = concat_ws("/", base_url, escape_path(build_request_path()))
    return plan_df.withColumns(
        {
            "request_path": build_request_path(),
            "url": with_query(
                resource_url,
                startPeriod=format_bound("start"),
                endPeriod=format_bound("end"),
            ),
            "accept_header": when(
                provider.isin(*SDMX_JSON_PROVIDERS), SDMX_JSON_MEDIA_TYPE
            ),
        }
    )


def _parse_index(text: Column) -> Column:
    return when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def _resolve_series_key(positional_key: Column, dimensions: Column) -> Column:
    """Map a positional key like `0:2:0` to dimension values, which are stable across responses."""
    value_ids = zip_with(
        split(positional_key, ":"),
        dimensions,
        lambda position, dimension: get(dimension["values"], _parse_index(position))[
            "id"
        ],
    )
    return when(forall(value_ids, isnotnull), array_join(value_ids, ".")).otherwise(
        positional_key
    )


def decode_sdmx_json(responses: DataFrame) -> DataFrame:
    """Return one row per valid observation in the first dataset of each ECB or BIS response."""
    sdmx_json_df = responses.filter(upper("provider").isin(*SDMX_JSON_PROVIDERS))
    parsed_df = get_successful_responses(sdmx_json_df, DATA_ENDPOINT).withColumn(
        "body", parse_json_object("payload", _SDMX_JSON_SCHEMA)
    )
    time_dimensions = F.filter(
        "body.structure.dimensions.observation",
        lambda dimension: dimension["id"].isin(*TIME_DIMENSIONS),
    )
    messages_df = parsed_df.select(
        "response_id",
        "entry_id",
        get(time_dimensions, 0)["values"]["id"].alias("periods"),
        col("body.structure.dimensions.series").alias("dimensions"),
        get("body.dataSets", 0)["series"].alias("all_series"),
    )
    series_df = messages_df.select(
        "*", explode("all_series").alias("name", "series")
    ).withColumn("series_key", _resolve_series_key(col("name"), col("dimensions")))
    observations_df = series_df.select(
        "*", explode("series.observations").alias("index", "member")
    )
    raw_value = coalesce(
        try_variant_get("member", "$[0]", "string"),
        try_variant_get("member", "$", "string"),
    )
    return parse_valid_observations(
        observations_df.withColumn("obs_position", _parse_index(col("index"))),
        _ID_COLUMNS,
        parse_period(get("periods", "obs_position")),
        parse_number(raw_value),
    )


def _build_imf_fields_ddl(*names: str) -> str:
    return ",".join(f"`@{name}`:string,{name}:string" for name in names)


def _get_imf_attribute(element: Column, name: str) -> Column:
    return coalesce(null_if_empty(element[f"@{name}"]), null_if_empty(element[name]))


def _extract_imf_observations(series: Column) -> Column:
    series_key = concat_ws(
        ".", *(_get_imf_attribute(series, name) for name in IMF_DIMENSIONS)
    )
    observations = variant_to_array(
        series["Obs"], f"struct<{_build_imf_fields_ddl('TIME_PERIOD', 'OBS_VALUE')}>"
    )
    return transform(
        observations,
        lambda obs: struct(series_key.alias("series_key"), obs.alias("element")),
    )


def decode_imf_compact(responses: DataFrame) -> DataFrame:
    """Return one row per valid IMF observation, numbered across all series in its response."""
    dataset = parse_json_object("payload", _IMF_COMPACT_SCHEMA)["CompactData"][
        "DataSet"
    ]
    imf_df = responses.filter(upper("provider") == "IMF")
    messages_df = get_successful_responses(imf_df, DATA_ENDPOINT).withColumn(
        "series", dataset["Series"]
    )
    series = variant_to_array(
        col("series"), f"struct<{_build_imf_fields_ddl(*IMF_DIMENSIONS)},Obs:variant>"
    )
    all_observations = flatten(transform(series, _extract_imf_observations))
    observations_df = messages_df.select(
        "response_id",
        "entry_id",
        posexplode(all_observations).alias("obs_position", "obs"),
    ).select("*", "obs.*")
    return parse_valid_observations(
        observations_df,
        _ID_COLUMNS,
        parse_period(_get_imf_attribute(col("element"), "TIME_PERIOD")),
        parse_number(_get_imf_attribute(col("element"), "OBS_VALUE")),
    )


def decode_observations(responses: DataFrame) -> DataFrame:
    """Decode each response using its provider's format. Unsupported providers are skipped."""
    return decode_sdmx_json(responses).unionByName(decode_imf_compact(responses))
