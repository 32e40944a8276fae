"""Command-line interface for the corpus jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from roamrank import report
from roamrank.llm.queries import JOBS
from roamrank.session import create_session
from roamrank.sources.outputs import output_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    spark = create_session(args.master)
    job = JOBS[args.job]
    options = {"out_dir": args.out, "tokenizer_dir": args.tokenizers}
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result = job(spark, args.data, **kwargs)
    if args.out:
        result = output_table(spark, args.out, "result").replace(result)
    print(report.render(args.job, result, args.show))


def _build_parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="roamrank.llm",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--out", help="folder for all outputs; without it, none are kept"
    )
    parser.add_argument(
        "--tokenizers", help="folder of vocabularies (default: $TOKENIZER_DIR)"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    return parser
