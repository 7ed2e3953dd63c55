"""Edge-case rows for every input table. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import json
from datetime import date, datetime
from itertools import count
from math import inf, nan
from pathlib import Path

import numpy as np

from tests.support import day, fred_payload, minute, read_input, write_inputs
from tidemark.operators.liquidity import REQUIRED_SERIES
from tidemark.sources.inputs import INPUT_SCHEMAS
from tidemark.sources.schemas import GMM_FEATURES

# Negative IDs avoid collisions with the shared test data.
PANEL = -1
OVERFLOWING_PANEL = -2
INCOMPLETE_PANEL = -3
LOADED_AT = datetime(2024, 7, 1)

# Falls in the hour skipped by daylight saving time in the test time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

HMM = {
    "centers": [0.0] * 4,
    "scales": [1.0] * 4,
    "start_probs": [0.2, 0.3, 0.5],
    "transitions": [[0.9, 0.1, 0.0], [0.05, 0.9, 0.05], [0.0, 0.2, 0.8]],
    "means": [[-1.0] * 4, [1.0] * 4, [0.0] * 4],
    "variances": [[0.5] * 4, [1.0] * 4, [0.25] * 4],
}
GMM = {
    "centers": [0.0] * 6,
    "scales": [1.0] * 6,
    "weights": [2.0, 3.0, 5.0],
    "means": [[-1.0] * 6, [1.0] * 6, [90.0] * 6],
    "covariances": [(np.eye(6) + 0.3).tolist()] * 3,
}


def _numbered(
    id_column: str, columns: str, rows: list[tuple], **constants
) -> list[dict]:
    """Build records with sequential IDs in arrival order, then append a duplicate of the first."""
    records = [
        {id_column: row_id, **dict(zip(columns.split(), row)), **constants}
        for row_id, row in zip(count(-100_000), rows)
    ]
    return [*records, records[0]]


def _fred_observations() -> list[dict]:
    rows = [
        (PANEL, series_id, day(n), 100.0 + index + n % 3)
        for index, series_id in enumerate(REQUIRED_SERIES)
        for n in range(1 + index, 70, 1 + index)
    ]
    rows += [
        (PANEL, "WALCL", day(9), value) for value in (1.0, 2.0, nan, inf, -inf, None)
    ]
    rows += [
        (PANEL, "WALCL", obs_date, 5.0)
        for obs_date in (None, date(1500, 3, 1), date(1969, 12, 31))
    ]
    rows += [
        (PANEL, series_id, day(20), 7.0)
        for series_id in ("walcl", "WALCL ", "", "a/b=%c", "ü")
    ]
    rows += [
        (PANEL, "DEXJPUS", day(30), 0.0),
        (PANEL, "RRPONTSYD", date(2300, 1, 1), -0.0),
    ]
    rows += [
        (PANEL, "LARGE_AND_FLAT", day(n), 1e12 + (n > 280) * n / 8) for n in range(300)
    ]
    rows += [
        (OVERFLOWING_PANEL, series_id, day(n), (-1) ** n * 1.7e308)
        for series_id in REQUIRED_SERIES
        for n in (1, 2, 3)
    ]
    rows += [
        (INCOMPLETE_PANEL, "WALCL", day(1), 1.0),
        (INCOMPLETE_PANEL, "WTREGEN", day(1), nan),
    ]
    return _numbered(
        "obs_id", "panel_id series_id obs_date obs_value", rows, loaded_at=LOADED_AT
    )


def _fred_catalog() -> list[dict]:
    date_ranges = {
        "WALCL": ("2024-1-1", ""),
        "WTREGEN": ("2030-01-01", str(day(80))),
        "RRPONTSYD": (None, "2024-02-30"),
        "NEW": (str(day(75)), str(day(90))),
        "UNANSWERED": (str(day(2)), str(day(1))),
    }
    return [
        {
            "panel_id": PANEL,
            "series_id": series_id,
            "start_date": start,
            "end_date": end,
        }
        for series_id, (start, end) in date_ranges.items()
    ]


def _fred_responses() -> list[dict]:
    valid = fred_payload(*((day(n), n) for n in (60, 75, 75, 80, 81, 91)))
    mixed_types = [
        5,
        None,
        "x",
        [],
        {},
        {"date": str(day(85)), "value": 1e2},
        {"date": 1, "value": {}},
    ]
    malformed = [
        None,
        "",
        "null",
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid + valid,
        "{}",
    ]
    malformed += [
        valid.replace('"', "'"),
        '{"observations": {"date": "2024-05-01", "value": "1"}}',
    ]
    rows = [
        (series_id, "full", 200, valid)
        for series_id in ("WALCL", "WTREGEN", "NEW", "UNLISTED")
    ]
    rows += [
        ("NEW", "incremental", 200, json.dumps({"observations": mixed_types}, indent=2))
    ]
    rows += [("WALCL", "incremental", 200, fred_payload((day(75), -1), (day(69), 0)))]
    rows += [("WTREGEN", "full", status, valid) for status in (500, None)]
    rows += [("RRPONTSYD", "full", 200, payload) for payload in malformed]
    columns = "series_id load_kind http_status payload"
    return _numbered("response_id", columns, rows, panel_id=PANEL, fetched_at=LOADED_AT)


def _fred_metadata() -> list[dict]:
    def make_payload(units: object) -> str:
        return json.dumps({"seriess": [{"units": units}, {"units": "Thousands"}]})

    rows = [
        (PANEL, "WALCL", 200, make_payload("Thousands of BILLIONS")),
        (PANEL, "WALCL", 200, make_payload("Millions")[:-1]),
        (PANEL, "WALCL", 503, make_payload("Millions")),
        (PANEL, "WTREGEN", 200, make_payload("Billions")),
        (PANEL, "WTREGEN", 200, '{"seriess": []}'),
        (PANEL, "RRPONTSYD", 200, make_payload("Millones")),
        (PANEL, "DEXUSEU", 200, make_payload(1000)),
        (PANEL, "DEXJPUS", 200, '{"seriess": ["Billions"]}'),
        (PANEL, "walcl", None, None),
        (OVERFLOWING_PANEL, "WALCL", 200, make_payload("billions")),
    ]
    columns = "panel_id series_id http_status payload"
    return _numbered("response_id", columns, rows, fetched_at=LOADED_AT)


def _sdmx_catalog() -> list[dict]:
    columns = "panel_id provider flow request_key dataset_name start_period end_period".split()
    rows = [
        (PANEL, "ecb", "F", "A+B..C", "", "2023-02", "2024"),
        (PANEL, "Imf", "F", "K", None, "2023-Q1", "2024-02"),
        (PANEL, " ECB", "F", "K", "padded", None, None),
        (PANEL, "BIS", "", None, None, None, None),
        (INCOMPLETE_PANEL, None, "F", "K", None, None, None),
    ]
    return [
        {"entry_id": -n, **dict(zip(columns, row))} for n, row in enumerate(rows, 1)
    ]


def _sdmx_observations() -> list[dict]:
    periods = [
        "2023",
        " 2023-01 ",
        "2023-Q1",
        "2022-12-31T23:00:00-05:00",
        "2023-Q5",
        "2023-02-29",
    ]
    periods += [
        "2023-03-01 00:30:00+01:00",
        "2023-W07",
        "2023-01-01T24:00:00",
        "2023\n",
        None,
    ]
    values = [
        "1e3",
        ".5",
        "5.",
        "+7",
        "1e999",
        "12d",
        "0x10",
        "1 2",
        "٣",
        "\t1",
        "",
        None,
    ]
    rows = [(-1, "A.X", period, str(n)) for n, period in enumerate(periods)]
    rows += [(-1, "B.X", str(2000 + n), value) for n, value in enumerate(values)]
    return _numbered("obs_id", "entry_id series_key period_text value_text", rows)


def _sdmx_responses() -> list[dict]:
    def make_dimension(name: str, *value_ids: str) -> dict:
        return {"id": name, "values": [{"id": value_id} for value_id in value_ids]}

    observations = {
        "0": [1.5, 0],
        "1": 2,
        "2": ["7"],
        "3": [None],
        "-1": [1],
        "9": [1],
        "x": [1],
    }
    series = {
        key: {"observations": observations} for key in ("0:0", "1:0", "5:0", "0", "a:b")
    }
    periods = make_dimension("TIME", "2023", "2024-Q1", "2024-01", "2025")
    dimensions = {
        "series": [make_dimension("AREA", "A", "B"), make_dimension("KIND", "X")],
        "observation": [make_dimension("OTHER"), periods],
    }
    data_sets = [{"series": series | {"1:1": 5, "0:1": {}}}, {"series": series}]
    message = json.dumps(
        {"dataSets": data_sets, "structure": {"dimensions": dimensions}}
    )
    zero_obs = {"@TIME_PERIOD": "", "TIME_PERIOD": "2024-02", "@OBS_VALUE": 0}
    imf_series = [
        {"@FREQ": "Q", "INDICATOR": "I", "Obs": [None, zero_obs, 3]},
        "x",
        {"Obs": zero_obs},
    ]
    rows = [(-1, "ecb", message), (-1, "BIS", message[:-2]), (-3, "OECD", message)]
    rows += [
        (-2, "imf", json.dumps({"CompactData": {"DataSet": {"Series": content}}}))
        for content in (None, imf_series[0], imf_series)
    ]
    constants = {"load_kind": "full", "http_status": 200, "fetched_at": LOADED_AT}
    return _numbered("response_id", "entry_id provider payload", rows, **constants)


def _ingest_log() -> list[dict]:
    base_row = {
        "ts_utc": DST_GAP_TIMESTAMP,
        "panel_id": PANEL,
        "provider": "FRED",
        "file_path": "bronze",
    }
    return [
        base_row | {"dataset": "WALCL", "rows_loaded": 3},
        base_row | {"dataset": "WALCL", "rows_new": 1, "rows_total": 71},
        base_row | {"dataset": "GONE", "rows_loaded": 0},
        base_row | {"dataset": "WTREGEN", "rows_new": 0},
        base_row | {"dataset": "WTREGEN", "rows_loaded": 9, "provider": "fred"},
    ]


def _intraday_quotes() -> list[dict]:
    values = [None, nan, 0.0, 1.0, inf, None, -0.0, 1.7e308, -1.7e308]
    rows = [("dexuseu", minute(n), value) for n, value in enumerate(values)]
    rows += [
        ("dexuseu", minute(3), nan),
        ("dexuseu", None, 1.0),
        ("dexuseu", DST_GAP_TIMESTAMP, 2.0),
    ]
    rows += [("NEVER_QUOTED", minute(0), None)]
    rows += [("PEGGED", minute(n), 7.8) for n in range(300)]
    return _numbered("quote_id", "series_id quoted_at obs_value", rows)


def make_feature_rows(panel_id: int, values: np.ndarray) -> list[dict]:
    """Build a panel's feature rows at one-minute intervals."""
    return [
        {"panel_id": panel_id, "observed_at": minute(n), **dict(zip(GMM_FEATURES, row))}
        for n, row in enumerate(values)
    ]


def _regime_features() -> list[dict]:
    noise = np.random.default_rng(0).normal(size=(40, 6))
    with_anomalies = noise.copy()
    with_constant_feature = noise.copy()
    with_anomalies[[0, 7, 20], [4, 2, 5]] = nan, inf, -inf
    with_anomalies[[1, 30], 0] = 1e4, -300
    with_constant_feature[:, 1] = 0.1
    panels = [
        with_anomalies,
        with_constant_feature,
        np.full((5, 6), 0.7),
        noise[:1],
        noise[:2],
        noise[:3],
        noise,
    ]
    return [
        row
        for n, values in enumerate(panels, 1)
        for row in make_feature_rows(-n, values)
    ]


def _hmm_models() -> list[dict]:
    invalid_overrides = [
        {"start_probs": [0.5, 0.5]},
        {"start_probs": [0.5, 0.5, None]},
        {"start_probs": [1.5, -0.5, 0.0]},
        {"start_probs": [nan, 0.5, 0.5]},
        {"transitions": [[0.5] * 3] * 3},
        {"transitions": [None] * 3},
        {"scales": [0.0] * 4},
        {"means": None},
        {"variances": [[inf] * 4] * 3},
    ]
    models = [{"panel_id": -7, **HMM, **override} for override in invalid_overrides]
    models += [{"panel_id": -1, **HMM, "start_probs": [0.0, 0.0, 1.0]}] * 2
    models += [{"panel_id": panel_id, **HMM} for panel_id in (-2, -3, -4, -5, -6, -99)]
    return [{"model_id": -n, **model} for n, model in enumerate(models, 1)]


def _gmm_models() -> list[dict]:
    asymmetric = (np.eye(6) + np.eye(6, k=1) / 9).tolist()
    invalid_covariances = {-5: [asymmetric] * 3, -7: [np.ones((6, 6)).tolist()] * 3}
    return [
        {
            "panel_id": panel_id,
            **GMM,
            "covariances": invalid_covariances.get(panel_id, GMM["covariances"]),
        }
        for panel_id in range(-8, 0)
    ]


def copy_with_edge_case_rows(source_dir: str, target_dir: Path) -> str:
    """Copy the input tables from `source_dir` to `target_dir`, appending the edge-case rows."""
    edge_case_rows = {
        "fred_catalog": _fred_catalog(),
        "fred_responses": _fred_responses(),
        "fred_metadata": _fred_metadata(),
        "fred_observations": _fred_observations(),
        "sdmx_catalog": _sdmx_catalog(),
        "sdmx_responses": _sdmx_responses(),
        "sdmx_observations": _sdmx_observations(),
        "ingest_log": _ingest_log(),
        "intraday_quotes": _intraday_quotes(),
        "regime_features": _regime_features(),
        "hmm_models": _hmm_models(),
        "gmm_models": _gmm_models(),
    }
    tables = {
        name: read_input(source_dir, name) + edge_case_rows[name]
        for name in INPUT_SCHEMAS
    }
    return write_inputs(target_dir, **tables)
