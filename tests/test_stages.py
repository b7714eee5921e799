"""Tests for the staged workflow, the CLI and the shared folder."""

import shutil
from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, run_sql_definition
from tillwatch import cli, workspace


def test_cli_lists_and_runs_jobs_and_reports_errors(
    spark, awkward_dir, tmp_path, capsys
):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.JOBS)

    assert cli.main(["job", "class_balance", awkward_dir, str(tmp_path)]) == 0
    output_df = spark.read.parquet(str(tmp_path / "class_balance"))
    assert_same_rows(output_df, run_sql_definition(awkward_dir, "class_balance"))

    assert cli.main(["stages", awkward_dir, str(tmp_path), "--only", "training"]) == 1
    assert "before training" in capsys.readouterr().err


def test_saved_model_labels_new_users_without_training_data(
    spark, awkward_dir, tmp_path
):
    train_dir, data_dir, pred_dir = (
        str(tmp_path / name) for name in ("trained", "new", "labelled")
    )
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns("train_*", "model_*")
    )
    assert (
        cli.main(
            ["job", "train_and_label_users", awkward_dir, train_dir, "--max-rounds=2"]
        )
        == 0
    )
    command = ["job", "label_users_with_saved_model", data_dir, pred_dir]
    assert cli.main([*command, f"--model={train_dir}/model"]) == 0
    reader = spark.read.option("header", True)
    assert_same_rows(
        reader.csv(f"{pred_dir}/predictions"), reader.csv(f"{train_dir}/predictions")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_output_dirs_are_unique_and_under_shared_folder(spark):
    first_dir, second_dir = (
        workspace.resolve_job_folder(spark, "job") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(workspace.shared_folder(spark))
