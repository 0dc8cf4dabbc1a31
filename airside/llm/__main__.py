"""Run a built-in corpus job: ``python -m airside.llm JOB CORPUS [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from airside.llm.jobs import JOBS
from airside.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m airside.llm",
        description="Prepare a text corpus for training.",
        epilog="\n".join(
            f"{name:27}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument("corpus", help="folder of Parquet tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(), args.corpus)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
