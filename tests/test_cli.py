import re
from pathlib import Path

import pytest

from planloom import cli
from planloom.registry import get_all_jobs
from tests.support import get_reference_rows


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == list(get_all_jobs())


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(get_all_jobs())


def test_run_writes_result_to_new_directory(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "out")
    cli.main(
        ["run", "plan_rejects", data_dir, "--output", output_dir, "--format", "json"]
    )
    assert spark.read.json(output_dir).count() == len(
        get_reference_rows(data_dir, "plan_rejects")
    )


@pytest.mark.parametrize(
    "arguments",
    [["run", "no_such_job", "."], ["run", "cars_job", ".", "--conf", "oops"]],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
