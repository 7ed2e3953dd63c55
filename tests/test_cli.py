import json
from functools import partial
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pandas as pd
import pytest

from tests.support import day
from tidemark import cli
from tidemark.models import hmm
from tidemark.sources.connections import LiveProviders

ROOT = Path(__file__).parents[1]

pytestmark = pytest.mark.usefixtures("spark")


def test_job_runs_standalone_and_prints_rows(inputs, lake_root, capsys):
    assert (
        cli.main(["build-net-liquidity", "--inputs", inputs, "--lake", lake_root]) == 0
    )
    assert "net_liquidity_usa_millions" in capsys.readouterr().out
    assert len(pd.read_parquet(f"{lake_root}/silver/net_liquidity"))
    assert "Millones" in set(
        pd.read_parquet(f"{lake_root}/reports/unrecognized_units").units
    )


def make_fake_transport(num_days):
    """Return a fake HTTP transport that serves `num_days` days of synthetic random walks."""
    dates = [str(day(day_of_year)) for day_of_year in range(1, num_days + 1)]

    def transport(url, headers, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        if "/observations" not in url:
            return 200, '{"seriess": [{"units": "Billions of Dollars"}]}'
        steps = np.random.default_rng(list(query["series_id"].encode())).normal(
            size=num_days
        )
        observations = [
            {"date": obs_date, "value": value}
            for obs_date, value in zip(dates, 1000 + steps.cumsum())
            if obs_date >= query.get("observation_start", "")
        ]
        return 200, json.dumps({"observations": observations})

    return transport


def test_quick_start_requires_only_example_catalogs(lake_root, tmp_path, monkeypatch):
    path_args = ["--inputs", str(ROOT / "examples/inputs"), "--lake", lake_root]
    for job, num_days in (("first-build", 300), ("weekly-update", 307)):
        # Dummy API key, not a real credential.
        fake_providers = partial(
            LiveProviders, "made-up-key", transport=make_fake_transport(num_days)
        )
        monkeypatch.setattr(cli, "LiveProviders", fake_providers)
        assert cli.main([job, *path_args, "--live"]) == 0
        assert len(pd.read_parquet(f"{lake_root}/models/regimes_hmm")) == num_days - 252

    assert (
        cli.main(
            ["latest-net-liquidity", *path_args, "--output", str(tmp_path / "latest")]
        )
        == 0
    )
    latest = pd.read_parquet(tmp_path / "latest")
    assert (
        latest.obs_date.max() == day(307)
        and latest.walcl.between(900_000, 1_100_000).all()
    )


def test_example_catalogs_are_valid(lake_root, tmp_path):
    path_args = ["--inputs", str(ROOT / "examples/inputs"), "--lake", lake_root]
    assert (
        cli.main(["validate-catalog", *path_args, "--output", str(tmp_path / "result")])
        == 0
    )
    assert list(pd.read_parquet(tmp_path / "result").accepted) == [True]


def test_missing_input_logs_error_and_exits_nonzero(tmp_path, lake_root, caplog):
    assert (
        cli.main(["train-regimes-hmm", "--inputs", str(tmp_path), "--lake", lake_root])
        == 1
    )
    assert "regime_features.parquet does not exist" in caplog.text


def test_partially_written_feature_table_fails_job(inputs, lake_root, caplog):
    Path(lake_root, "features/liquidity").mkdir(parents=True)
    assert cli.main(["train-regimes-gmm", "--inputs", inputs, "--lake", lake_root]) == 1
    assert "only partly written" in caplog.text


def test_cli_options_map_to_job_arguments():
    command = (
        "weekly-update --inputs in --lake out --live --concurrency 2 --lookback-days 9"
    )
    command += " --restarts 3 --min-variance 0.5"
    assert cli.get_job_arguments(cli.build_parser().parse_args(command.split())) == {
        "input_dir": "in",
        "lake_root": "out",
        "connection": LiveProviders(concurrency=2),
        "lookback_days": 9,
        "include_gmm": False,
        "settings": hmm.Settings(restarts=3, min_variance=0.5),
    }
    command = "hmm-compare-settings --inputs in --lake out --compare 2,1,0.1,0.2 3,10,0.01,0.001"
    configs = cli.get_job_arguments(cli.build_parser().parse_args(command.split()))[
        "compared"
    ]
    assert configs == [hmm.Settings(2, 1, 0.1, 0.2), hmm.Settings()]


def test_failed_request_is_logged_and_exits_nonzero(inputs, lake_root, caplog):
    assert cli.main(["ingest-checked", "--inputs", inputs, "--lake", lake_root]) == 1
    assert "requests failed" in caplog.text
    assert "failed" in set(pd.read_parquet(f"{lake_root}/manifests/ingest_log").status)


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text()
    assert [name for name in cli.jobs() if f"`{name}`" not in readme] == []
