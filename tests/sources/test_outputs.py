import pytest
from foldwright.runtime import map_concurrently
from foldwright.sources.runs import Run, run_stage


def test_run_lookup_ignores_unfinished_runs(spark, tmp_path):
    output_dir = str(tmp_path / "out put")
    first_run = Run.start(spark, output_dir)
    first_run.write("rows", spark.range(2))
    assert Run.latest(spark, output_dir) is None
    first_run.finish({"answer": 42})
    Run.start(spark, output_dir).write("rows", spark.range(9))
    latest_run = Run.require(spark, output_dir)
    assert (latest_run.report, latest_run.read("rows").count()) == ({"answer": 42}, 2)


def test_concurrent_runs_get_unique_directories(spark, tmp_path):
    runs = map_concurrently(spark, lambda _: Run.start(spark, str(tmp_path)), range(20))
    assert len({run.path for run in runs}) == 20


def test_stage_is_reused_only_when_resuming_with_same_inputs(spark, tmp_path):
    def run_and_get_path(seed: int, resume: bool) -> str:
        run = run_stage(
            spark, str(tmp_path), lambda _: {}, inputs={"seed": seed}, resume=resume
        )
        return run.path

    paths = [
        run_and_get_path(1, True),
        run_and_get_path(1, True),
        run_and_get_path(1, False),
        run_and_get_path(2, True),
    ]
    assert [int(path.split("-")[-2]) for path in paths] == [1, 1, 2, 3]
