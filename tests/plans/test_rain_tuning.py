import csv

import pytest

from foldwright import cli
from foldwright.operators.weather import MEASUREMENTS


@pytest.mark.training
def test_rain_tuning_uses_all_multiline_records(spark, tmp_path):
    with open(tmp_path / "train.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["id", "station", "day", *MEASUREMENTS, "rainfall"])
        for i in range(100):
            writer.writerow(
                [i, "north\nfield", i + 1, *[i % 7 + 0.5] * len(MEASUREMENTS), i % 2]
            )
    command = f"rain-tuning --train {tmp_path}/train.csv --output {tmp_path}/out"
    options = "--multi-line --cv-modes stratified --trials 1 --fix trees=1 max_depth=1"
    job, job_kwargs = cli.parse_args(f"{command} {options}".split())
    report = job(spark, **job_kwargs).report

    assert [source["count"] for source in report["malformed_records"]] == [0]
    assert (
        sum(split["val_rows"] for split in report["modes"]["stratified"]["splits"])
        == 100
    )
