"""Run one job by name over a folder of input tables.

    python -m vitrina <job> <tables_folder> [--show N] [--out PATH]

Prints the first rows (default 20), or writes the result as Parquet to ``--out``.
``python -m vitrina --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from vitrina import jobs
from vitrina.session import build_session


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
            and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])
            and inspect.signature(fn).return_annotation not in ("str", str)}


def main() -> None:
    parser = argparse.ArgumentParser(prog="vitrina")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(available())))
        return
    spark = build_session()
    df = available()[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
