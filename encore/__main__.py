"""Command line: ``python -m encore etl ...`` runs the load-and-build job over
raw files; ``python -m encore report NAME --data DIR`` runs a report over a
data folder of Parquet tables and writes or shows its rows."""

from __future__ import annotations

import argparse

from encore.plans import activity, approximate, catalog, etl, exploration, graphs, layout, listening, loads, ml, profiling, similarity, star_jobs, star_queries, stored_star
from encore.session import build_session

_MODULES = (star_jobs, star_queries, activity, catalog, profiling, loads, etl, exploration, layout, approximate, graphs, ml, listening, similarity, stored_star)


def report_jobs() -> dict:
    jobs = {}
    for mod in _MODULES:
        for name in dir(mod):
            if name.endswith("_job") and not name.startswith("_") and callable(getattr(mod, name)):
                jobs[name[: -len("_job")]] = getattr(mod, name)
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("etl", help="load raw JSON and build the star tables")
    run.add_argument("--log-prefix", required=True)
    run.add_argument("--song-prefix", required=True)
    run.add_argument("--database", required=True)
    run.add_argument("--location", required=True)
    run.add_argument("--mode", choices=["overwrite", "append"], default="overwrite")
    run.add_argument("--run-id")
    run.add_argument("--strict", action="store_true", help="store nothing and fail if any record or row is rejected")
    rep = sub.add_parser("report", help="run one report over a data folder")
    rep.add_argument("name", choices=sorted(report_jobs()))
    rep.add_argument("--data", required=True)
    rep.add_argument("--output", help="write the rows as Parquet here instead of showing them")
    stored = sub.add_parser("stored-report", help="answer the four star reports from the tables that etl stored")
    stored.add_argument("--location", required=True, help="the location given to etl")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "etl":
        etl.run_star_etl_from_files(
            spark, args.log_prefix, args.song_prefix, args.database, args.location, args.mode, args.run_id, args.strict
        ).show(truncate=False)
        return
    if args.command == "stored-report":
        root, _, database = args.location.rstrip("/").rpartition("/")
        stored_star.report_from_stored_star(spark, database, root or "/").show(truncate=False)
        return
    df = report_jobs()[args.name](spark, args.data)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
