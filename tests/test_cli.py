"""Tests for the command-line interface."""

import uuid
from pathlib import Path

import pytest

from postbag.cli import main
from postbag.sources.tables import load, table_path
from postbag.sources.versions import VersionedTable
from tests.support import to_multiset, march_utc, values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("postbag.cli.start_session", lambda settings: spark)


def test_plan_parameters_are_exposed_as_cli_options(spark, odd_folder, tmp_path):
    instants_args = ["--instants", "2025-03-06", "2025-03-11T02:00+02:00"]
    main(["table_as_of", odd_folder, *instants_args, "--output", f"{tmp_path}/result"])
    assert set(values(spark.read.parquet(f"{tmp_path}/result"), "as_of")) == {
        march_utc(6),
        march_utc(11),
    }


def test_load_and_export_table_round_trip(spark, odd_folder, tmp_path):
    table = f"test_{uuid.uuid4().hex}"
    main(["load_table", table_path(odd_folder, "account_export"), table])
    main(["export_table", table, "account_id,row_no", str(tmp_path), "--ranges", "3"])
    exported_df = VersionedTable(spark, str(tmp_path)).read()
    assert to_multiset(exported_df) == to_multiset(
        load(spark, odd_folder, "account_export")
    )
