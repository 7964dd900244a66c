"""Run a job from the command line, or list the jobs when none is named."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from panelkit.campaign import Campaign
from panelkit.jobs import JOBS
from panelkit.session import get_session
from panelkit.sources.workspace import Workspace

# Maps job parameter names to CLI flags, for options that only some jobs accept.
_JOB_OPTIONS = {
    "export_dir": "--export",
    "footer_lines": "--footer-lines",
    "campaign": "--cutoff",
    "expected_clients": "--expect",
    "model_dir": "--model",
    "scoring_month": "--scoring-month",
}


def _parse_campaign(text: str) -> Campaign:
    try:
        return Campaign(date.fromisoformat(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_stage_counts(text: str) -> dict[str, int]:
    return {
        stage: int(count)
        for stage, count in (pair.split("=") for pair in text.split(","))
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelkit", description=__doc__)
    parser.add_argument("job", nargs="?", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", metavar="DIR", help="folder with the input tables")
    parser.add_argument(
        "--out",
        metavar="DIR",
        help="folder for the result and other outputs; by default a new one",
    )
    parser.add_argument("--master", help="Spark master, unless started by spark-submit")
    parser.add_argument(
        "--show", type=int, default=10, metavar="N", help="rows of the result to print"
    )

    def add_job_option(parameter: str, **kwargs) -> None:
        parser.add_argument(_JOB_OPTIONS[parameter], dest=parameter, **kwargs)

    add_job_option(
        "export_dir",
        metavar="DIR",
        help="export files to read instead of the table export_lines",
    )
    add_job_option(
        "footer_lines",
        type=int,
        metavar="N",
        help="lines to skip at the end of each export file",
    )
    add_job_option(
        "campaign",
        type=_parse_campaign,
        metavar="YYYY-MM-01",
        help="the campaign's last training month",
    )
    add_job_option(
        "expected_clients",
        type=_parse_stage_counts,
        metavar="STAGE=N,...",
        help="clients expected in the funnel",
    )
    add_job_option(
        "model_dir",
        metavar="DIR",
        help="score with the model in this earlier output, without training",
    )
    add_job_option(
        "scoring_month",
        type=date.fromisoformat,
        metavar="YYYY-MM-01",
        help="the month to score clients at",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return
    if args.data is None:
        parser.error("a job needs --data")

    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    if unsupported_flags := [
        _JOB_OPTIONS[name] for name in options if name not in job_params
    ]:
        parser.error(f"{args.job} does not take {', '.join(unsupported_flags)}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("panelkit").setLevel(logging.INFO)
    spark = get_session(args.master)
    workspace = Workspace.open(spark, args.out, args.job)
    if "out_dir" in job_params:
        options["out_dir"] = workspace.root.path
    result = workspace.write_table(
        f"results/{args.job}", job(spark, args.data, **options)
    )
    if args.show:
        result.show(args.show)
