"""Command line for the end-to-end jobs, for ``spark-submit`` or ``python -m tidewater``.

    python -m tidewater ingest-mapped --feed PATH --catalog C --database D --table T \\
        --checkpoint DIR [--plugin-class CLASS] [--option key=value ...]
    python -m tidewater ingest-positional --feed PATH --warehouse DIR --database D \\
        --table T --checkpoint DIR
    python -m tidewater word-count --lines DIR --out DIR [--checkpoint DIR]

The session comes from the cluster configuration; ``spark.checkpoint.dir``
should name a folder every executor sees.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidewater.plans import jobs


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for p in pairs:
        key, sep, value = p.partition("=")
        if not sep:
            raise SystemExit(f"--option needs key=value, got {p!r}")
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="job", required=True)

    m = sub.add_parser("ingest-mapped", help="stream the feed into a table of a named catalog")
    m.add_argument("--feed", required=True)
    m.add_argument("--catalog", required=True)
    m.add_argument("--database", required=True)
    m.add_argument("--table", required=True)
    m.add_argument("--checkpoint", required=True)
    m.add_argument("--plugin-class")
    m.add_argument("--option", action="append", default=[])

    p = sub.add_parser("ingest-positional", help="stream the feed into a path-warehouse table")
    p.add_argument("--feed", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--database", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)

    w = sub.add_parser("word-count", help="count the words of text files into (word,n) lines")
    w.add_argument("--lines", required=True)
    w.add_argument("--out", required=True)
    w.add_argument("--checkpoint")
    w.add_argument("--per-record", action="store_true", help="one updated count per token; needs a checkpoint")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    if args.job == "ingest-mapped":
        name = jobs.ingest_mapped_job(spark, args.feed, args.catalog, args.database, args.table, args.checkpoint,
                                      options=_options(args.option), plugin_class=args.plugin_class)
        print(name)
    elif args.job == "ingest-positional":
        print(jobs.ingest_positional_job(spark, args.feed, args.warehouse, args.database, args.table,
                                         args.checkpoint))
    else:
        jobs.word_count_job(spark, args.lines, args.out, checkpoint=args.checkpoint, per_record=args.per_record)


if __name__ == "__main__":
    main()
