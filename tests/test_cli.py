from datetime import date

import pytest

from panelkit.cli import main
from panelkit.jobs import JOBS
from panelkit.sources.workspace import Workspace


def test_lists_all_jobs_with_descriptions(capsys):
    main([])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)


def test_runs_job_with_options_and_writes_result(spark, odd_dir, tmp_path):
    main(
        [
            "period_roles",
            "--data",
            odd_dir,
            "--out",
            str(tmp_path),
            "--cutoff",
            "2018-10-01",
        ]
    )
    result_df = Workspace.open(spark, tmp_path).table("results/period_roles").read()
    assert {row.month for row in result_df.where("period_role = 'lead'").collect()} == {
        date(2018, 11, 1)
    }


def test_rejects_unsupported_job_option(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["null_report", "--data", odd_dir, "--cutoff", "2018-10-01"])
    assert "null_report does not take --cutoff" in capsys.readouterr().err
