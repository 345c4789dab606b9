"""Run a job from the command line: ``python -m lotledger run_annual_load --data DIR --root DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from lotledger.catalog import discover_jobs
from lotledger.session import build_session
from lotledger.workspace import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, or list the available jobs if none is given."""
    catalog = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="lotledger", description="Spark jobs for published property sales."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=catalog,
        metavar="JOB",
        help="leave out to list the jobs",
    )
    parser.add_argument("--data", help="the folder of the input tables")
    parser.add_argument(
        "--root", help="the folder that the job writes its zones and reports to"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    args = parser.parse_args(argv)

    if not args.job:
        for name, job in catalog.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = catalog[args.job]
    job_params = dict(args.set) | ({"root": args.root} if args.root else {})
    if unknown_params := job_params.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown_params))}")
    if not args.data and not job_params.keys() & {
        "pages",
        "folder",
        "harvest",
        "published",
    }:
        parser.error(
            "--data is needed unless pages, folder, harvest or published names the input"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotledger").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_space(spark):
        result = job(spark, args.data, **job_params)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
