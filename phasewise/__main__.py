"""Command-line jobs, for ``spark-submit`` or ``python -m phasewise``.

``reports``: parse trace lines once and write the eighteen text reports::

    python -m phasewise reports --text 'traces/*.csv' --output out/ --patterns 1 2 3 4
    python -m phasewise reports --lines data/phase_lines.parquet --output out/

``load``: add trace text files to a typed table, each line once however often its
file is delivered, and count its phases and bad lines::

    python -m phasewise load --text 'traces/*.csv' --table phases/ --trace 7
    python -m phasewise load --text traces/ --table phases/ --files files.csv

``feed``: process the feed files that have arrived in a folder (exactly once,
resuming from the pipeline's checkpoint) and print the running top jobs::

    python -m phasewise feed --folder incoming/ --pipeline state/
"""

from __future__ import annotations

import argparse
import sys

from phasewise.session import build_session


def _reports(args: argparse.Namespace) -> int:
    from phasewise.plans.trace_reports import run_analysis, run_reports
    from phasewise.sources.lines import read_trace_text

    spark = build_session(args.master)
    lines = read_trace_text(spark, args.text) if args.text else spark.read.parquet(args.lines)
    if args.only:
        print(run_analysis(spark, args.only, lines, args.output, wanted=args.patterns))
        return 0
    for path in run_reports(spark, lines, args.output, wanted=args.patterns):
        print(path)
    return 0


def _load(args: argparse.Namespace) -> int:
    from phasewise.plans.ingest import LINE_KEY, TRACE_LINE_KEY, load_phase_lines, load_trace_text, loaded_bad_lines, loaded_phases
    from phasewise.sources.lines import read_numbered_text

    spark = build_session(args.master)
    key = TRACE_LINE_KEY if args.files else LINE_KEY
    if args.files:
        files = spark.read.schema("path string, trace_id bigint, file_name string").csv(args.files, header=True)
        load_trace_text(spark, args.text, files, args.table)
    else:
        load_phase_lines(spark, read_numbered_text(spark, args.text, args.trace), args.table)
    print(f"phases: {loaded_phases(spark, args.table, key).count()}")
    loaded_bad_lines(spark, args.table, key).groupBy("reason").count().orderBy("reason").show()
    return 0


def _feed(args: argparse.Namespace) -> int:
    from phasewise.streaming.feed import FeedLayout, run_feed, top_jobs_view

    spark = build_session(args.master)
    layout = run_feed(spark, args.folder, args.glob, FeedLayout(args.pipeline) if args.pipeline else None)
    top_jobs_view(spark, layout).orderBy("rank").show(truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="phasewise", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("reports", help="write the eighteen trace reports")
    src = rep.add_mutually_exclusive_group(required=True)
    src.add_argument("--text", help="trace text files: a file, folder or glob")
    src.add_argument("--lines", help="a Parquet line table (trace_id, file_name, line_no, line)")
    rep.add_argument("--output", required=True, help="folder for the reports; must not exist")
    rep.add_argument("--patterns", nargs="+", default=["1", "2", "3", "4"], help="pattern ids of the time-slot search")
    rep.add_argument("--only", default=None, help="write just this report (its name) to --output")
    rep.set_defaults(run=_reports)

    ld = sub.add_parser("load", help="add trace text files to a typed table")
    ld.add_argument("--text", required=True, help="trace text files: a file, folder or glob")
    ld.add_argument("--table", required=True, help="folder of the table; made by the first load")
    owner = ld.add_mutually_exclusive_group()
    owner.add_argument("--trace", type=int, default=None, help="trace id of these files")
    owner.add_argument("--files", default=None, help="CSV file with a header: path, trace_id and file_name of each text file")
    ld.set_defaults(run=_load)

    fd = sub.add_parser("feed", help="process the arrived feed files once")
    fd.add_argument("--folder", required=True, help="folder the feed's Parquet files arrive in")
    fd.add_argument("--glob", default=None, help="only files matching this name pattern")
    fd.add_argument("--pipeline", default=None, help="folder for the checkpoint and tables")
    fd.set_defaults(run=_feed)

    args = parser.parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
