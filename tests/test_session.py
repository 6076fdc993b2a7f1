"""Tests for shared folder resolution and the CLI."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from playlist_engine import cli
from playlist_engine.session import resolve_output_folder, get_shared_folder
from tests.support import assert_rows, document_row, track


def fake_session(master: str, checkpoint_dir: str | None = None) -> Mock:
    spark = Mock()
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_output_defaults_to_unique_subfolder_of_shared_folder():
    spark = fake_session("yarn", "hdfs:///shared/")
    folders = {resolve_output_folder(spark, None, "result") for _ in range(2)}
    assert len(folders) == 2
    assert all(folder.startswith("hdfs:///shared/result-") for folder in folders)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session(master))


def test_local_mode_falls_back_to_temporary_folder():
    spark = fake_session("local[2]")
    folder = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_cli_passes_options_and_writes_result(spark, data_dir_of, tmp_path):
    tracks = [
        document_row(track(f"t{n}", artists=["ada"], popularity=n)) for n in range(3)
    ]
    data_dir = data_dir_of(track_docs=tracks)
    cli.main(["artist_top_tracks", data_dir, "--k", "1", "--result", f"{tmp_path}/top"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/top"), [("ada", 1, "t2", None, None, 2)]
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
