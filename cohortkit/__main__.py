"""Run one job: ``python -m cohortkit JOB DATA_DIR [--out OUT_DIR]``."""

import argparse
import inspect
from collections.abc import Sequence

from cohortkit.jobs import discover_jobs
from cohortkit.session import build_session
from cohortkit.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="cohortkit")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--out", help="the output folder; by default a new shared one"
        )
    args = parser.parse_args(argv)

    spark, job = build_session(), jobs[args.job]
    out = OutputFolder.for_job(spark, args.out, args.job)
    job_kwargs = (
        {"out_dir": out.path} if "out_dir" in inspect.signature(job).parameters else {}
    )
    out.table("result", job(spark, args.data_dir, **job_kwargs)).show()
    print(f"Outputs are in {out.path}")


if __name__ == "__main__":
    main()
