"""Tests for the command-line interface."""

from unittest import mock

import pytest

from mizzle import cli
from tests.tables import column, make_message, stored, write_part, write_tables


@pytest.fixture(autouse=True)
def test_session(spark):
    with mock.patch.object(cli, "build_session", return_value=spark):
        yield


def test_report_is_written_and_printed(odd_dir, output, capsys):
    options = ["--score-names", "f1_score", "recall_score", "--show", "1"]
    cli.main(["score_table", "--input", odd_dir, "--output", output.path, *options])
    assert set(column(stored(output / "result"), "score_name")) == {
        "f1_score",
        "recall_score",
    }
    assert "train_val_score" in capsys.readouterr().out


def test_grouped_options_are_passed_to_job(tmp_path, output):
    data_dir = write_tables(tmp_path, station_messages=[make_message(1, 0)])
    write_part(data_dir, "station_messages", [make_message(2, 1)])
    path_args = ["--input", data_dir, "--output", output.path]
    cli.main(["stream_intake", *path_args, "--files-per-batch", "1"])
    assert (output / "readings").numbers("part=") == [1, 2]


def test_stateful_job_requires_output_directory(capsys):
    with pytest.raises(SystemExit):
        cli.main(["retrain_and_deploy", "--input", "tables"])
    assert "--output" in capsys.readouterr().err
