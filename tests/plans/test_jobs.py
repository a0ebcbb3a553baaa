"""Tests for the standalone jobs and their CLI."""

import json

import pytest

from foldwright import cli
from foldwright.operators.schema import SchemaError
from foldwright.sources.runs import Run
from tests.helpers import read_csv_rows, write_files


def run_command(capsys, *args: object) -> dict:
    cli.main(" ".join(map(str, args)).split())
    return json.loads(capsys.readouterr().out)


def test_preprocessing_rerun_replaces_previous_output(spark, shop, tmp_path, capsys):
    command = (
        f"fill-encode-scale --train {shop.train} --test {shop.test} --output {tmp_path}"
    )
    column_args = "--target Price --id Key --ignore Tier"
    report = run_command(capsys, command, column_args)
    assert report["shapes"] == {"train": [300, 4], "test": [40, 3]}
    assert report["columns"] == {
        "Name": ["Name_0", "Name_1", "Name_2"],
        "Volume_l": ["Volume_l"],
    }
    run_command(capsys, command, column_args, "--no-encode --no-scale")
    train_df = Run.require(spark, str(tmp_path)).read("train")
    assert tuple(
        train_df.selectExpr("count(*)", "max(Name)", "min(Volume_l)").first()
    ) == (
        300,
        "missing",
        -1,
    )


@pytest.mark.parametrize("name", cli.JOB_REGISTRY)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.parse_args([name, "--help"])
    assert name in capsys.readouterr().out


@pytest.mark.training
@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "options, reported",
    [
        ("--target Price --ignore Tier --objective regression", {"rmse", "mae"}),
        (
            "--target Tier --ignore Price --objective multiclass",
            {"accuracy", "mean_loss", "confusion", "classes"},
        ),
    ],
)
def test_single_model_job_supports_regression_and_multiclass(
    shop, tmp_path, capsys, options, reported
):
    io_args = f"--train {shop.train} --test {shop.test} --output {tmp_path} --id Key"
    report = run_command(
        capsys, "single-model", io_args, options, "--trials 1 --fix trees=1"
    )
    assert set(report["validation"]) == reported
    assert set(report["missing_values"]) == {"Name", "Volume (l.)"}
    assert len(read_csv_rows(tmp_path / "submissions" / "submission1.csv")) == 40


@pytest.mark.usefixtures("spark")
def test_blend_files_handles_mixed_layouts_and_rejects_invalid_inputs(tmp_path, capsys):
    files = {
        "truth.csv": "id,Price\n30,3\n10,1\n20,2\n",
        "in/oof_a/1.csv": 'id,note,Price\n20,5" wide,3\n30,,4\n10,,2\n',
        "in/oof_b/1.csv": "0\n0\n1\n2\n",
        "in/test_a/1.csv": "id,Price\n8,20\n7,10\n",
        "in/test_b/1.csv": "guess,id\n30,7\n40,8\n",
        "in/oof_apart/1.csv": "id,Price\n10,1\n",
        "in/test_apart/1.csv": "id,Price\n9,1\n",
        "in/oof_vague/1.csv": "id,low,high\n10,1,2\n",
        "in/test_vague/1.csv": "id,Price\n7,1\n",
    }
    root = write_files(tmp_path, files)
    command = f"blend-files --predictions {root}/in --truth {root}/truth.csv --output {root}/out"
    report = run_command(capsys, command, "--target Price --models a b")
    predictions = {
        row["id"]: float(row["Price"])
        for row in read_csv_rows(report["submission"]["path"])
    }
    assert predictions == pytest.approx({"7": 20, "8": 30})
    with pytest.raises(SystemExit, match="Nothing was submitted"):
        run_command(capsys, command, "--target Price --models a apart")
    with pytest.raises(SchemaError, match="oof_vague/1.csv"):
        run_command(capsys, command, "--target Price --models a vague")
    assert len(list(tmp_path.glob("out/ensemble/*"))) == 1
