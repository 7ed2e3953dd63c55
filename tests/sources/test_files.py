from datetime import UTC, date, datetime, timedelta

import pandas as pd
import pytest

from tests.support import collect_sorted_rows, write_inputs
from tidemark.errors import InputError
from tidemark.sources.ingest_log import IngestLog
from tidemark.sources.inputs import InputReader


def test_input_error_names_missing_table_or_columns(spark, tmp_path):
    pd.DataFrame({"panel_id": [1]}).to_parquet(tmp_path / "fred_observations.parquet")
    reader = InputReader(spark, str(tmp_path))
    with pytest.raises(InputError, match="fred_metadata.parquet does not exist"):
        reader.read("fred_metadata")
    with pytest.raises(InputError, match="lacks the columns obs_date, obs_value"):
        reader.read("fred_observations", ["panel_id", "obs_value", "obs_date"])


def test_reads_csv_catalog_without_optional_columns(spark, tmp_path):
    (tmp_path / "fred_catalog.csv").write_text("series_id,panel_id\nWALCL,1\n")
    assert collect_sorted_rows(
        InputReader(spark, str(tmp_path)).read("fred_catalog")
    ) == [(1, "WALCL", None, None)]
    write_inputs(tmp_path, fred_catalog=[])
    assert InputReader(spark, str(tmp_path)).read("fred_catalog").isEmpty()


def test_ingest_log_append_is_idempotent_and_accepts_varying_schemas(spark, tmp_path):
    log = IngestLog(spark, str(tmp_path / "log"))
    assert log.read().isEmpty()
    full_load_df = spark.sql(
        "select '2024-03-10T02:30:00.000001+00:00' as ts_utc, 5 as rows_loaded"
    )
    log.append(full_load_df, "full")
    log.append(spark.sql("select 2 as rows_new, 'A' as dataset"), "increment")
    log.append(full_load_df, "full")

    full_row, incremental_row = collect_sorted_rows(
        log.read(), "ts_utc", "dataset", "rows_loaded", "rows_new", "batch"
    )
    assert full_row == (datetime(2024, 3, 10, 2, 30, 0, 1), None, 5, None, "full")
    assert incremental_row[1:] == ("A", None, 2, "increment")
    assert abs(incremental_row[0].replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=10
    )


def write_series_file(directory, series_id, unit="ns", drop_columns=()):
    timestamps = pd.to_datetime(
        ["1969-12-31 12:00", "2024-01-02 00:00", "2024-01-02 23:00"], utc=True
    )
    pdf = pd.DataFrame(
        {
            "date": timestamps.as_unit(unit),
            "value": [1.0, 2.0, 3.0],
            "series_id": series_id,
        }
    )
    directory.mkdir(exist_ok=True)
    pdf.drop(columns=list(drop_columns)).to_parquet(directory / f"{series_id}.parquet")
    return str(directory)
