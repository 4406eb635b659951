"""Command line: ``python -m aeroplex COMMAND --data DIR --out DIR [filters]``.

COMMAND is one of pagerank, numVertices, numEdges, inDegree, outDegree,
degree, triangle, triplets (the analysis commands), or ``requests`` to run
every logged request. ``--data`` holds the parquet tables; ``--out``
receives the JSON exports.
"""

from __future__ import annotations

import argparse

from aeroplex.plans.commands import run_command, run_requests
from aeroplex.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aeroplex")
    parser.add_argument("command")
    parser.add_argument("--data", required=True, help="folder with <table>.parquet files")
    parser.add_argument("--out", required=True, help="folder for the exports")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    for name in ("year", "month", "day_of_month", "day_of_week", "state", "distance"):
        parser.add_argument(f"--{name.replace('_', '-')}", dest=name, default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "requests":
        run_requests(spark, args.data, args.out).show(truncate=False)
        return
    params = {k: getattr(args, k) for k in ("year", "month", "day_of_month", "day_of_week", "state", "distance")
              if getattr(args, k) is not None}
    result = run_command(spark, args.data, args.command, args.out, **params)
    if isinstance(result, int):
        print(result)


if __name__ == "__main__":
    main()
