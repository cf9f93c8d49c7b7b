"""Tests for the CLI, run against the shared test SparkSession."""

import json

import pytest

from meterhouse import cli
from meterhouse.catalog import get_all_queries
from meterhouse.lake.layout import Lake
from meterhouse.sources.files import LockHeldError
from tests.support import data_files


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_list_shows_every_query_with_description(run):
    output = run("list")
    assert all(f"  {name}: " in output for name in get_all_queries())


@pytest.mark.parametrize(
    "command", [["compact"], ["backfill", "2024-03-01", "2024-03-01"], ["expire"]]
)
def test_maintenance_fails_while_writer_lock_is_held(spark, run, tmp_path, command):
    with Lake(spark, str(tmp_path)).sole_writer(), pytest.raises(LockHeldError):
        run(command[0], tmp_path, *command[1:])
