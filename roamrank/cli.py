"""Command-line interface to list and run jobs, generate CSV inputs and run the batch pipeline."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace
from itertools import groupby

from roamrank import report
from roamrank.functions.hashing import SEED
from roamrank.jobs import find_jobs
from roamrank.model import ALSSettings
from roamrank.operators import profile, splits, tuning
from roamrank.plans.batch_run import RunOptions, run_batch
from roamrank.plans.generation import generate_inputs
from roamrank.session import create_session
from roamrank.sources import csv_files
from roamrank.sources.outputs import Output, output_table

# CSV inputs have no timestamps, so the latest-rating split is not available.
_CSV_SPLITS = ("hash", "random")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except argparse.ArgumentError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roamrank", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument(
        "job", choices=find_jobs(), metavar="JOB", help="a name from the list"
    )
    describe = commands.add_parser(
        "describe", parents=[job_args], help="explain one job"
    )
    describe.set_defaults(command=_describe_job)

    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    common_args = argparse.ArgumentParser(add_help=False, parents=[spark_args])
    common_args.add_argument(
        "--out", help="folder for all outputs; without it, none are kept"
    )
    common_args.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )

    run = commands.add_parser(
        "run", parents=[job_args, common_args], help="run one job"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--model", help="a saved model to use instead of the factor tables"
    )
    run.add_argument(
        "--every", help="keep a streaming job running at this interval: '1 minute'"
    )
    run.set_defaults(command=_run_job)

    generate = commands.add_parser(
        "generate", parents=[spark_args], help="write synthetic inputs"
    )
    generate.add_argument(
        "--out", required=True, help="folder for ratings_csv and catalog_csv"
    )
    generate.add_argument(
        "--travelers", type=_parse_positive_int, default=60, help="default: 60"
    )
    generate.add_argument(
        "--destinations", type=_parse_positive_int, default=35, help="default: 35"
    )
    generate.add_argument("--seed", type=int, default=SEED, help=f"default: {SEED}")
    generate.set_defaults(command=_generate_data)

    paths = commands.add_parser(
        "paths", parents=[spark_args], help="list an output's folders"
    )
    paths.add_argument(
        "output", help="one output of a job, such as out/recommendations"
    )
    paths.add_argument(
        "--superseded", action="store_true", help="those that no longer count"
    )
    paths.set_defaults(command=_print_paths)

    defaults = RunOptions()
    batch = commands.add_parser(
        "batch", parents=[common_args], help="train and recommend from CSV"
    )
    batch.add_argument("--ratings", required=True, help="CSV with userId,destId,rating")
    batch.add_argument("--catalog", required=True, help="CSV with destId,name")
    batch.add_argument(
        "--split", choices=_CSV_SPLITS, default="hash", help="how to hold out rows"
    )
    batch.add_argument(
        "--mllib-blocks",
        type=_parse_positive_int,
        default=0,
        help="train with MLlib instead",
    )
    batch.add_argument(
        "--num-recs",
        type=_parse_positive_int,
        default=defaults.num_recs,
        help="list length",
    )
    batch.add_argument(
        "--exclude-seen", action="store_true", help="suggest only unrated places"
    )
    batch.add_argument(
        "--travelers",
        type=int,
        nargs="+",
        default=defaults.sample_travelers,
        help="whose history and suggestions to report",
    )
    batch.set_defaults(command=_run_batch)
    return parser


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"not a positive whole number: {text}")
    return int(text)


def _list_jobs(_: argparse.Namespace) -> None:
    jobs = find_jobs()
    width = max(map(len, jobs))
    for topic, names in groupby(jobs, key=lambda name: jobs[name].topic):
        print(topic)
        for name in names:
            print(f"  {name:{width}}  {jobs[name].summary}")


def _describe_job(args: argparse.Namespace) -> None:
    print(find_jobs()[args.job].description)


def _run_job(args: argparse.Namespace) -> None:
    job = find_jobs()[args.job]
    if args.every and not (args.out and "every" in job.options):
        raise argparse.ArgumentError(None, "--every needs a streaming job and --out")
    if args.model and "model_dir" not in job.options:
        raise argparse.ArgumentError(None, f"{args.job} does not read a model")
    spark = create_session(args.master)
    cli_options = {"out_dir": args.out, "every": args.every, "model_dir": args.model}
    result = job.run(
        spark, args.data, **{name: cli_options[name] for name in job.options}
    )
    if args.out:
        result = output_table(spark, args.out, "result").replace(result)
    print(report.render(args.job, result, args.show))


def _generate_data(args: argparse.Namespace) -> None:
    spark = create_session(args.master)
    ratings_path, _ = generate_inputs(
        spark, args.travelers, args.destinations, args.out, args.seed
    )
    print(
        report.render(
            "Generated", profile.overview(csv_files.read_ratings(spark, ratings_path))
        )
    )


def _print_paths(args: argparse.Namespace) -> None:
    output = Output(create_session(args.master), args.output)
    for path in output.superseded_paths() if args.superseded else output.paths():
        print(path)


def _run_batch(args: argparse.Namespace) -> None:
    options = RunOptions(
        split=splits.METHODS[args.split],
        default=ALSSettings(mllib_blocks=args.mllib_blocks),
        grid=[
            replace(params, mllib_blocks=args.mllib_blocks)
            for params in tuning.DEFAULT_GRID
        ],
        num_recs=args.num_recs,
        exclude_seen=args.exclude_seen,
        sample_travelers=args.travelers,
    )
    result = run_batch(
        create_session(args.master), args.ratings, args.catalog, args.out, options
    )
    sorted_recs = result.recommendations.orderBy("user_id", "rank")
    print(report.render("Recommendations", sorted_recs, args.show))
