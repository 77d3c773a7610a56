"""Command line: ``python -m ratewise JOB DATA_DIR [--out FOLDER] [--show N]``.

Runs one job from :mod:`ratewise.jobs` over a folder of line tables or text files. Jobs that write text
outputs (reports, cleaned files, quarantines) write into ``--out`` (a new folder); the result
DataFrame is written as Parquet to ``--result`` when given, else ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from ratewise import jobs
from ratewise.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratewise", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the inputs as *_lines.parquet or *_lines.txt")
    parser.add_argument("--out", help="new folder for the job's text output")
    parser.add_argument("--stopword-method", choices=["inline", "join"], default="inline",
                        help="join: for more than 20,000 stop words, in jobs that keep words in order")
    parser.add_argument("--result", help="write the result DataFrame here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --result is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    given = {"stopword_method": args.stopword_method} | ({"out_dir": args.out} if args.out else {})
    kwargs = {k: v for k, v in given.items() if k in inspect.signature(fn).parameters}
    df = fn(spark, args.data_dir, **kwargs)
    if args.result:
        df.write.mode("errorifexists").parquet(args.result)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
