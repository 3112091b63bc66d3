"""Command-line interface for corpus jobs. Run `python -m starwharf.llm`, or pass this file to spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from starwharf.llm import jobs
from starwharf.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "starwharf.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the folder of tables"
        )
        subparser.add_argument(
            "--result", required=True, help="a new Parquet folder for the job's report"
        )
        if "out_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--out-dir", required=True, help="where the job keeps its files"
            )
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    result_path = options.pop("result")
    job(build_session(), **options).write.parquet(result_path)


if __name__ == "__main__":
    main()
