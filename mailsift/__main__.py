"""Command line: ``python -m mailsift extract|clean|extract-then-clean ...``."""

from __future__ import annotations

import argparse
import json

from mailsift.plans import pipelines
from mailsift.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mailsift", description=__doc__)
    parser.add_argument("--master", default=None, help="Spark master; default: as configured")
    sub = parser.add_subparsers(dest="job", required=True)
    ex = sub.add_parser("extract", help="raw-message CSV files to features and an audit copy")
    ex.add_argument("src")
    ex.add_argument("out")
    ex.add_argument("audit")
    cl = sub.add_parser("clean", help="a CSV table to a cleaned table and a missing-value report")
    cl.add_argument("src")
    cl.add_argument("out")
    cl.add_argument("report")
    cl.add_argument("--encoding", default="ISO-8859-1")
    ec = sub.add_parser("extract-then-clean", help="raw-message CSV files to a cleaned feature table")
    ec.add_argument("src")
    ec.add_argument("out")
    ec.add_argument("report")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "extract":
        print(json.dumps(pipelines.extract_pipeline(spark, args.src, args.out, args.audit)))
    elif args.job == "clean":
        print(pipelines.clean_pipeline(spark, args.src, args.out, args.report, encoding=args.encoding))
    else:
        print(pipelines.extract_then_clean_pipeline(spark, args.src, args.out, args.report))


if __name__ == "__main__":
    main()
