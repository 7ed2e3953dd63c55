"""Tests for downloading and decoding provider responses. All payloads are synthetic."""

import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    day,
    fred_payload,
    make_input_table,
    collect_sorted_rows,
    write_inputs,
)
from tidemark.errors import DownloadError, InputError
from tidemark.plans import ingest, providers
from tidemark.sources import fred, sdmx
from tidemark.sources.connections import LiveProviders, http_get
from tidemark.sources.lake import Lake

# Test placeholder; not a valid key for any provider.
FAKE_API_KEY = "made-up-key"


def create_response_df(spark, table_name, payload, **columns):
    row = {"response_id": 1, "http_status": 200, "payload": payload, **columns}
    return spark.createDataFrame(make_input_table(table_name, [row, row]))


def test_fred_decoding_preserves_positions_and_zero_values(spark):
    payload = fred_payload(
        (day(8), 0), (day(5), "."), ("2024-02-30", 1), (day(3), " .75 ")
    )
    decoded_df = fred.decode_observations(
        create_response_df(spark, "fred_responses", payload)
    )
    expected = [(0, day(8), 0.0), (3, day(3), 0.75)]
    assert (
        collect_sorted_rows(decoded_df, "obs_position", "obs_date", "obs_value")
        == expected
    )


def test_decoders_keep_valid_rows_despite_duplicate_json_key_and_malformed_element(
    spark,
):
    def corrupt_payload(payload, old, new):
        return '{"a":1,"a":2,' + payload[1:].replace(old, new)

    payload = corrupt_payload(fred_payload((day(1), 5)), "[", "[7,")
    decoded_df = fred.decode_observations(
        create_response_df(spark, "fred_responses", payload)
    )
    assert collect_sorted_rows(decoded_df, "obs_position", "obs_value") == [(1, 5)]
    payload = corrupt_payload('{"seriess": [{"units": "Billions"}]}', "]", ",7]")
    decoded_df = fred.decode_units(create_response_df(spark, "fred_metadata", payload))
    assert collect_sorted_rows(decoded_df, "units") == [("Billions",)]
    payload = corrupt_payload(make_sdmx_message(), '"BB"}', '"BB"},7')
    decoded_df = sdmx.decode_observations(
        create_response_df(spark, "sdmx_responses", payload, provider="ECB")
    )
    assert collect_sorted_rows(decoded_df, "obs_value") == [(1.5,), (2.5,), (4,), (7,)]


def make_sdmx_message():
    months = [{"id": f"2024-0{month}"} for month in (1, 2, 3)]
    dimensions = {
        "series": [{"id": "REF_AREA", "values": [{"id": "AA"}, {"id": "BB"}]}],
        "observation": [{"id": "TIME_PERIOD", "values": months}],
    }
    series = {
        "0": {"observations": {"0": [1.5, 0], "1": [None], "2": 2.5}},
        "1": {"observations": {"0": [], "1": ["7"], "3": [9], "-1": [9]}},
        "2": {"observations": {"0": [4]}},
    }
    return json.dumps(
        {"structure": {"dimensions": dimensions}, "dataSets": [{"series": series}]}
    )


def test_sdmx_series_keys_are_built_from_dimension_values(spark):
    responses_df = create_response_df(
        spark, "sdmx_responses", make_sdmx_message(), provider="bis"
    )
    assert collect_sorted_rows(
        sdmx.decode_observations(responses_df), "series_key", "obs_date", "obs_value"
    ) == [
        ("2", date(2024, 1, 1), 4.0),
        ("AA", date(2024, 1, 1), 1.5),
        ("AA", date(2024, 3, 1), 2.5),
        ("BB", date(2024, 2, 1), 7.0),
    ]


def test_imf_observations_decode_from_array_or_single_object(spark):
    quarters = [
        {"@TIME_PERIOD": "2024-Q1"},
        {"@TIME_PERIOD": "2024-Q2", "@OBS_VALUE": 0},
    ]
    series = [
        {"@FREQ": "Q", "@REF_AREA": "AA", "Obs": quarters},
        {"REF_AREA": "BB", "Obs": {"TIME_PERIOD": "2024-Q3", "OBS_VALUE": "4"}},
    ]
    payload = json.dumps({"CompactData": {"DataSet": {"Series": series}}})
    decoded_df = sdmx.decode_observations(
        create_response_df(spark, "sdmx_responses", payload, provider="Imf")
    )
    assert collect_sorted_rows(
        decoded_df, "obs_position", "series_key", "obs_date", "obs_value"
    ) == [
        (1, "Q.AA", date(2024, 4, 1), 0.0),
        (2, "BB", date(2024, 7, 1), 4.0),
    ]


@pytest.fixture
def catalogs(tmp_path):
    date_range = {"start_date": "2024-01-01", "end_date": "2024-12-31"}
    fred_catalog = [
        {"panel_id": panel_id, "series_id": "FLAKY", **date_range}
        for panel_id in (1, 2)
    ]
    fred_catalog.append({"panel_id": 1, "series_id": "DOWN"})
    request = {"panel_id": 1, "flow": "F", "request_key": "A+B", "start_period": "2024"}
    sdmx_catalog = [
        {"entry_id": 1, "provider": "ecb", **request},
        {"entry_id": 2, "provider": "IMF", **request},
    ]
    return write_inputs(
        tmp_path / "inputs", fred_catalog=fred_catalog, sdmx_catalog=sdmx_catalog
    )


@pytest.fixture
def journal(tmp_path):
    """Path of the file where Spark tasks log every request and sleep call."""
    return tmp_path / "journal"


@pytest.fixture
def live(journal):
    """Offline provider stubs: FLAKY succeeds on the third attempt; DOWN and IMF always fail."""
    fred_body = fred_payload((day(1), 1), (day(2), 2))
    sdmx_body = make_sdmx_message()

    def log_call(line):
        with journal.open("a") as file:
            file.write(f"{line}\n")

    def fake_transport(url, headers, timeout):
        log_call(f"{url} {headers} {timeout}")
        if "DOWN" in url or "imf" in url:
            raise OSError(f"cannot reach {url}")
        if "ecb" in url:
            return 200, sdmx_body
        if "observations" not in url:
            return (
                500 if "RRPONTSYD" in url else 200
            ), '{"seriess": [{"units": "Billions"}]}'
        attempts = journal.read_text().count(url)
        return {1: (429, f"too many requests for {url}"), 2: (200, "{")}.get(
            attempts, (200, fred_body)
        )

    return LiveProviders(
        FAKE_API_KEY,
        2,
        fake_transport,
        sleep=lambda seconds: log_call(f"pause {seconds}"),
    )


def test_fetch_fred_retries_and_deduplicates_urls_across_panels(
    spark, catalogs, live, journal
):
    fetched_df = providers.fetch_fred(spark, catalogs, connection=live)
    assert collect_sorted_rows(
        fetched_df, "panel_id", "series_id", "attempts", "succeeded"
    ) == [
        (1, "DOWN", 5, False),
        (1, "FLAKY", 3, True),
        (2, "FLAKY", 3, True),
    ]
    query = "series_id=FLAKY&file_type=json&observation_start=2024-01-01&observation_end=2024-12-31"
    lines = journal.read_text().splitlines()
    assert (
        lines.count(f"{fred.OBSERVATIONS_URL}?{query}&api_key={FAKE_API_KEY} {{}} 30")
        == 3
    )
    assert lines.count("pause 2") == 6 and len(lines) == 14


def test_fetch_sdmx_does_not_retry_or_send_api_key(spark, catalogs, live, journal):
    fetched_df = providers.fetch_sdmx(spark, catalogs, connection=live)
    assert collect_sorted_rows(fetched_df, "provider", "succeeded") == [
        ("ECB", True),
        ("IMF", False),
    ]
    accept_header = {"Accept": sdmx.SDMX_JSON_MEDIA_TYPE}
    assert sorted(journal.read_text().splitlines()) == [
        f"{sdmx.SERVICE_URLS['ECB']}/F/A+B?startPeriod=2024 {accept_header} 60",
        f"{sdmx.SERVICE_URLS['IMF']}/F/A+B?startPeriod=2024 {{}} 60",
    ]


@pytest.fixture
def three_panels(tmp_path):
    """Catalogs where panel 1 has an unreachable series and panel 3 has a failing units request."""
    panel_series = [
        (1, "WALCL"),
        (1, "DOWN"),
        (2, "WALCL"),
        (3, "WALCL"),
        (3, "RRPONTSYD"),
    ]
    sdmx_entry = {
        "entry_id": 7,
        "panel_id": 2,
        "provider": "ecb",
        "flow": "F",
        "request_key": "A+B",
    }
    fred_catalog = [
        {"panel_id": panel_id, "series_id": series_id}
        for panel_id, series_id in panel_series
    ]
    return write_inputs(
        tmp_path / "inputs", fred_catalog=fred_catalog, sdmx_catalog=[sdmx_entry]
    )


def test_live_ingest_skips_panels_with_failures_and_never_persists_api_key(
    spark, three_panels, live, tmp_path
):
    root = tmp_path / "lake"
    with pytest.raises(DownloadError, match="2 requests failed"):
        ingest.ingest_live_providers(spark, three_panels, str(root), live)

    lake = Lake(spark, str(root))
    assert collect_sorted_rows(
        lake.ingest_log.read(), "panel_id", "entry_key", "status", "rows_new"
    ) == [
        (1, "DOWN", "failed", None),
        (1, "WALCL", "held", None),
        (2, "7", "loaded", 4),
        (2, "WALCL", "loaded", 2),
        (3, "RRPONTSYD", "failed", None),
        (3, "WALCL", "held", None),
    ]
    assert collect_sorted_rows(lake.fred_bronze.read(), "panel_id", "obs_value") == [
        (2, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(lake.series_units.read(), "panel_id", "multiplier") == [
        (2, 1000)
    ]
    assert set(
        collect_sorted_rows(lake.sdmx_bronze.read(), "provider", "request_key")
    ) == {("ECB", "A+B")}
    failed_df = spark.read.parquet(str(root / "reports/failed_requests"))
    expected = [("fred", "DOWN"), ("units", "RRPONTSYD")]
    assert collect_sorted_rows(failed_df, "request_kind", "entry_key") == expected
    file_contents = [
        str(pq.read_table(file).to_pylist()) for file in root.rglob("*.parquet")
    ]
    assert any("too many requests" in text for text in file_contents)
    assert not any(FAKE_API_KEY in text for text in [*file_contents, repr(live)])


def test_fetch_fred_requires_api_key(spark, catalogs, live):
    with pytest.raises(InputError, match="FRED_API_KEY"):
        providers.fetch_fred(spark, catalogs, connection=replace(live, api_key=""))


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.get_header("Accept"), timeout) == ("text/json", 7)
        raise urllib.error.HTTPError(
            request.full_url, 429, "slow down", {}, io.BytesIO(b"later")
        )

    assert http_get("data:,%EF%BB%BF{}", {}, 7)[1] == "{}"
    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://example.org", {"Accept": "text/json"}, 7) == (429, "later")
