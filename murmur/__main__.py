"""Command line: run one batch job over a data folder.

    python -m murmur incremental-run --data DIR --store DIR [--crawl-id 1] [--run-ts ISO]
    python -m murmur replay --data DIR --store DIR
    python -m murmur report NAME --data DIR --out DIR [--category C] [--label L] [--start ISO]
    python -m murmur stream --messages DIR --data DIR --store DIR --checkpoint DIR [--once]

`--store` is the versioned comments table; on its first use it starts from
the folder's comments table. Results and run reports are written, never
printed whole.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from murmur.operators.wordlists import WordLists
from murmur.plans import ingest, reports
from murmur.session import get_session, shared_dir
from murmur.sources.messages import read_message_stream
from murmur.sources.table_store import TableStore
from murmur.sources.tables import Tables
from murmur.streaming.ingest import start_stream_ingest


def _utc(text: str) -> dt.datetime:
    """An ISO-8601 time, UTC unless it has an offset."""
    ts = dt.datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def _store(spark, tables: Tables, root: str, granularity: str) -> TableStore:
    store = TableStore(spark, root, granularity=granularity)
    if store.version() is None:
        store.import_table(tables.comments)
    return store


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="murmur")
    sub = parser.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("incremental-run", help="apply one landed crawl to the table")
    run.add_argument("--data", required=True)
    run.add_argument("--store", required=True)
    run.add_argument("--crawl-id", type=int, default=1)
    run.add_argument("--run-ts", help="ISO-8601 run time, UTC unless it has an offset "
                                      "(default: when the crawl landed)")
    run.add_argument("--refresh", action="store_true", help="refresh known comments too")
    run.add_argument("--reports", help="folder for quarantine and summaries")
    run.add_argument("--granularity", choices=["month", "day"], default="month",
                     help="partitioning of the stored table")
    rep = sub.add_parser("replay", help="apply every landed crawl in order")
    rep.add_argument("--data", required=True)
    rep.add_argument("--store", required=True)
    rep.add_argument("--reports")
    rep.add_argument("--granularity", choices=["month", "day"], default="month")
    out = sub.add_parser("report", help="write one report as parquet")
    out.add_argument("name")
    out.add_argument("--data", required=True)
    out.add_argument("--out", required=True)
    out.add_argument("--category", help="only comments of this category")
    out.add_argument("--label", help="only comments with this sentiment label")
    out.add_argument("--start", type=_utc, help="only comments published from this ISO-8601 time on")
    live = sub.add_parser("stream", help="merge a folder of landed topic messages as they arrive")
    for name in ("messages", "data", "store", "checkpoint"):
        live.add_argument(f"--{name}", required=True)
    live.add_argument("--quarantine", help="folder for messages that fail validation")
    live.add_argument("--granularity", choices=["month", "day"], default="day")
    live.add_argument("--once", action="store_true", help="stop when all landed messages are merged")
    args = parser.parse_args(argv)

    spark = get_session()
    if args.cmd == "report":
        filters = {k: v for k in ("category", "label", "start") if (v := getattr(args, k)) is not None}
        getattr(reports, args.name)(spark, args.data, **filters).write.mode("errorifexists").parquet(args.out)
        return 0
    tables = Tables(spark, args.data)
    store = _store(spark, tables, args.store, args.granularity)
    if args.cmd == "stream":
        start_stream_ingest(
            spark, read_message_stream(spark, args.messages), store, tables.lexicon,
            WordLists.from_table(tables.word_lists), args.checkpoint, args.quarantine,
            {"availableNow": True} if args.once else None).awaitTermination()
        return 0
    report_dir = args.reports or shared_dir(spark, "run-reports")
    if args.cmd == "incremental-run":
        ts = _utc(args.run_ts) if args.run_ts else None
        result = ingest.run_crawl(spark, tables, store, args.crawl_id, ts, args.refresh,
                                  report_dir)
        print(f"committed table version {result.version}; reports in {report_dir}")
        return 0
    crawls = sorted(r.crawl_id for r in
                    tables.comment_pages.select("crawl_id").distinct().collect()
                    if r.crawl_id is not None)
    for c in crawls:
        result = ingest.run_crawl(spark, tables, store, c, report_dir=report_dir)
        print(f"crawl {c}: committed table version {result.version}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
