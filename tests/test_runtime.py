"""Tests for shared storage, configuration and the CLI."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from keepline import cli
from keepline.catalog import JOBS
from keepline.runtime import choose_split_count, get_shared_folder
from keepline.sources import files
from keepline.sources.workspace import Workspace


def test_workspaces_get_unique_roots_under_checkpoint_dir(spark):
    first = Workspace.configured(spark)
    second = Workspace.configured(spark)
    assert (
        first.root.startswith(f"file:{spark.conf.get('spark.checkpoint.dir')}/")
        and first.root != second.root
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_output_path_can_be_overridden_per_table(workspace, configure):
    configure("spark.keepline.path.silver", "/elsewhere")
    assert (workspace.path("silver"), workspace.path("gold")) == (
        "/elsewhere",
        f"{workspace.root}/gold",
    )


def test_split_count_is_bounded(spark):
    assert [choose_split_count(spark, n_rows) for n_rows in (0, 100, 10**15)] == [
        1,
        1,
        32,
    ]


def test_control_files_are_never_overwritten(spark, tmp_path):
    path = f"{tmp_path}/new/marker"
    files.create_json(spark, path, {"text": "é"})
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, {})
    assert files.read_json(spark, path) == {"text": "é"}


def test_cli_lists_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_docs_list_every_job():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^- \*\*`(\w+)`", text, re.MULTILINE) == list(JOBS)


@pytest.mark.parametrize("foreign", ["notes.txt", "other_table/part-0.parquet"])
def test_overwrite_rejects_non_table_directory(
    spark, workspace, configure, tmp_path, foreign
):
    unrelated_file = tmp_path / "home" / foreign
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("precious")
    configure("spark.keepline.path.silver", tmp_path / "home")
    with pytest.raises(FileExistsError, match="no part of a table"):
        workspace.overwrite("silver", spark.range(1))
    assert unrelated_file.read_text() == "precious"


def test_overwrite_replaces_output_of_interrupted_write(spark, workspace):
    table_dir = Path(workspace.path("silver"))
    (table_dir / "_temporary").mkdir(parents=True)
    (table_dir / "part-00000.parquet").touch()
    assert workspace.overwrite("silver", spark.range(3)).count() == 3
