"""DuckDB reference queries for the `providers` jobs, defined over the input tables."""

from tidemark.plans.fragments_sql import (
    parse_date,
    parse_period_start,
    parse_period_end,
    first_row_per_key,
    parse_number,
    parse_period,
)

_JSON_BODY_EXPR = r"""CASE WHEN http_status = 200 AND json_valid(payload)
                  AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END"""


def _with_json_body(table: str) -> str:
    return f"SELECT *, {_JSON_BODY_EXPR} AS body FROM (SELECT DISTINCT * FROM {table})"


def _filter_valid_observations(query: str) -> str:
    return (
        f"SELECT * FROM ({query}) WHERE obs_date IS NOT NULL AND obs_value IS NOT NULL"
    )


def _as_json_list(expr: str) -> str:
    return f"if(json_type({expr}) = 'OBJECT', [{expr}], json_extract({expr}, '$[*]'))"


def _extract_attribute(element: str, name: str) -> str:
    candidates = (
        f"""nullif(({element} ->> '$."{key}"'), '')""" for key in (f"@{name}", name)
    )
    return f"coalesce({', '.join(candidates)})"


CATALOG_VALIDATION_RESULTS = """
SELECT entry_id, panel_id, reject_reason IS NULL AS accepted, reject_reason FROM (
    SELECT *, CASE
        WHEN panel_id NOT IN (SELECT panel_id FROM fred_catalog) THEN 'no_fred_series'
        WHEN coalesce(provider, '') = '' THEN 'missing_provider'
        WHEN coalesce(flow, '') = '' THEN 'missing_flow'
        WHEN coalesce(request_key, '') = '' THEN 'missing_key'
        WHEN upper(provider) NOT IN ('ECB', 'BIS', 'IMF') THEN 'unknown_provider'
    END AS reject_reason FROM sdmx_catalog)
"""

ACCEPTED_ENTRIES = f"""
SELECT *, coalesce(nullif(dataset_name, ''), provider || '_' || flow) AS dataset,
       {parse_period_start("start_period")} AS first_day, {parse_period_end("end_period")} AS last_day
FROM sdmx_catalog WHERE entry_id IN (SELECT entry_id FROM ({CATALOG_VALIDATION_RESULTS}) WHERE accepted)
"""

FRED_REQUESTS = f"""
SELECT *, coalesce(request_start <= request_end, true) AS is_due FROM (
    SELECT panel_id, series_id, last_date,
           coalesce(last_date + 1, {parse_date("start_date")}) AS request_start,
           {parse_date("end_date")} AS request_end
    FROM fred_catalog LEFT JOIN (
        SELECT panel_id, series_id, max(obs_date) AS last_date
        FROM fred_observations WHERE isfinite(obs_value) GROUP BY ALL
    ) USING (panel_id, series_id))
"""

_TYPED_SDMX = _filter_valid_observations(f"""
    SELECT obs_id, entry_id, series_key,
           {parse_period("period_text")} AS obs_date, {parse_number("value_text")} AS obs_value
    FROM sdmx_observations""")

SDMX_HISTORY = f"""
SELECT * EXCLUDE (obs_id)
FROM ({first_row_per_key(_TYPED_SDMX, "entry_id, series_key, obs_date", "obs_id DESC")})
"""

SDMX_REQUESTS = f"""
SELECT entry_id, upper(provider) AS provider, dataset, flow || '/' || request_key AS request_path,
       coalesce(behind + 1, first_day) AS request_start, last_day AS request_end
FROM ({ACCEPTED_ENTRIES}) LEFT JOIN (
    SELECT entry_id, min(last_date) AS behind FROM (
        SELECT entry_id, series_key, max(obs_date) AS last_date FROM ({SDMX_HISTORY}) GROUP BY ALL
    ) GROUP BY ALL
) USING (entry_id)
"""

FRED_FETCH_OUTCOMES = f"""
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY panel_id, series_id ORDER BY response_id) AS attempt
    FROM ({_with_json_body("fred_responses")})
), good AS (SELECT * FROM tries WHERE attempt <= 5 AND body IS NOT NULL)
SELECT panel_id, series_id, coalesce(attempt, 5)::INT AS attempts,
       attempt IS NOT NULL AS succeeded, response_id, payload
FROM fred_catalog
LEFT JOIN ({first_row_per_key("FROM good", "panel_id, series_id", "attempt")}) USING (panel_id, series_id)
"""

UNITS_FETCH_OUTCOMES = f"""
SELECT panel_id, series_id, body IS NOT NULL AS succeeded
FROM fred_catalog
LEFT JOIN ({first_row_per_key(_with_json_body("fred_metadata"), "panel_id, series_id", "response_id")})
USING (panel_id, series_id) WHERE series_id IN ('WALCL', 'RRPONTSYD', 'WTREGEN')
"""

SDMX_FETCH_OUTCOMES = f"""
SELECT entry_id, upper(e.provider) AS provider, flow || '/' || request_key AS request_path,
       CASE WHEN upper(e.provider) <> 'IMF'
            THEN 'application/vnd.sdmx.data+json;version=1.0.0-wd' END AS accept_header,
       response_id IS NOT NULL AS succeeded, response_id, payload
FROM ({ACCEPTED_ENTRIES}) e LEFT JOIN (
    SELECT * FROM ({first_row_per_key(_with_json_body("sdmx_responses"), "entry_id", "response_id")})
    WHERE body IS NOT NULL
) USING (entry_id)
"""

DECODED_FRED = _filter_valid_observations(f"""
    SELECT response_id, (place - 1)::INT AS obs_position, panel_id, series_id,
           {parse_date("(element ->> '$.date')")} AS obs_date,
           {parse_number("(element ->> '$.value')")} AS obs_value
    FROM (
        SELECT response_id, panel_id, series_id,
               unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM (SELECT *, json_extract(body, '$.observations[*]') AS elements
              FROM ({_with_json_body("fred_responses")})))""")

DECODED_SDMX_JSON = _filter_valid_observations(
    rf"""
    WITH messages AS (
        SELECT response_id, entry_id, (body -> '$.dataSets[0].series') AS all_series,
               json_extract(body, '$.structure.dimensions.series[*]') AS dimensions,
               json_extract_string(list_filter(
                   json_extract(body, '$.structure.dimensions.observation[*]'),
                   lambda d: (d ->> 'id') IN ('TIME_PERIOD', 'TIME', 'PERIOD')
               )[1], '$.values[*].id') AS periods
        FROM ({_with_json_body("sdmx_responses")}) WHERE upper(provider) IN ('ECB', 'BIS')
    ), series AS (
        SELECT * EXCLUDE (all_series), unnest(json_keys(all_series)) AS name,
               unnest(json_extract(all_series, '$.*')) AS content FROM messages
    ), named AS (
        SELECT *, list_transform(string_split(name, ':'), lambda part, k:
            CASE WHEN regexp_full_match(part, '\d+') THEN
            json_extract_string(dimensions[k], '$.values[*].id')[try_cast(part AS INT) + 1] END
        ) AS ids FROM series
    ), members AS (
        SELECT response_id, entry_id, periods,
               if(list_count(ids) = len(ids) AND len(ids) = len(dimensions),
                  array_to_string(ids, '.'), name) AS series_key,
               unnest(json_keys(content, '$.observations')) AS place,
               unnest(json_extract(content, '$.observations.*')) AS member FROM named
    ), texts AS (
        SELECT *, periods[try_cast(place AS INT) + 1] AS period_text,
               if(json_type(member) = 'ARRAY', member ->> '$[0]', member ->> '$') AS value_text
        FROM members WHERE regexp_full_match(place, '\d+')
    )
    SELECT response_id, try_cast(place AS INT) AS obs_position, entry_id, series_key,
           {parse_period("period_text")} AS obs_date, {parse_number("value_text")} AS obs_value FROM texts"""
)

DECODED_IMF = _filter_valid_observations(
    f"""
    WITH messages AS (
        SELECT response_id, entry_id,
               {_as_json_list("(body -> '$.CompactData.DataSet.Series')")} AS all_series
        FROM ({_with_json_body("sdmx_responses")}) WHERE upper(provider) = 'IMF'
    ), series AS (
        SELECT *, {_as_json_list("(content -> '$.Obs')")} AS elements FROM (
            SELECT response_id, entry_id, unnest(all_series) AS content,
                   generate_subscripts(all_series, 1) AS series_no FROM messages)
    ), observations AS (
        SELECT response_id, entry_id, series_no,
               concat_ws('.', {_extract_attribute("content", "FREQ")}, {_extract_attribute("content", "REF_AREA")},
                         {_extract_attribute("content", "INDICATOR")}) AS series_key,
               unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM series
    ), texts AS (
        SELECT *, {_extract_attribute("element", "TIME_PERIOD")} AS period_text,
               {_extract_attribute("element", "OBS_VALUE")} AS value_text,
               row_number() OVER (PARTITION BY response_id ORDER BY series_no, place) AS n
        FROM observations
    )
    SELECT response_id, (n - 1)::INT AS obs_position, entry_id, series_key,
           {parse_period("period_text")} AS obs_date, {parse_number("value_text")} AS obs_value FROM texts"""
)

_VALID_METADATA = (
    f"SELECT * FROM ({_with_json_body('fred_metadata')}) WHERE body IS NOT NULL"
)

SERIES_UNITS = f"""
WITH latest AS (
    SELECT panel_id, series_id, CASE WHEN json_type(body, '$.seriess[0].units') = 'VARCHAR'
                                THEN body ->> '$.seriess[0].units' END AS units
    FROM ({first_row_per_key(_VALID_METADATA, "panel_id, series_id", "response_id DESC")})
), scaled AS (
    SELECT *, CASE WHEN units ILIKE '%billions%' THEN 1000 WHEN units ILIKE '%millions%' THEN 1
                   WHEN units ILIKE '%thousands%' THEN 0.001 END::DOUBLE AS factor FROM latest
)
SELECT panel_id, series_id, units, coalesce(factor, 1) AS multiplier,
       coalesce(units, '') <> '' AND factor IS NULL AS unrecognized
FROM (SELECT DISTINCT panel_id, series_id FROM fred_metadata)
LEFT JOIN scaled USING (panel_id, series_id)
"""
