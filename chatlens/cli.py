"""Command line: run the live job, the batch ranking job, or a named query.

    python -m chatlens live --root /shared/chat \\
        --source kafka --option kafka.bootstrap.servers=broker:9092 --option subscribe=chat \\
        --rocksdb --archive-by-day --files-per-trigger 8 [--no-decode-once]
    python -m chatlens batch --messages /shared/chat/archive/messages --serving-root /shared/chat/serving
    python -m chatlens batch-archive --root /shared/chat
    python -m chatlens query top_words --tables /data/tables --out /data/out/top_words

Outside spark-submit, size the session with ``--master`` and ``--conf``, for example
``python -m chatlens --master 'local[8]' --conf spark.driver.memory=8g live ...``.
"""

from __future__ import annotations

import argparse

from chatlens.plans import batch, queries, streams
from chatlens.session import build_session
from chatlens.sources.wire import read_wire_stream
from chatlens.streaming import live


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _named_query(name: str):
    for module in (queries, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="chatlens", description=__doc__.split("\n")[0])
    parser.add_argument("--master", help="Spark master when not launched by spark-submit, e.g. local[8]")
    parser.add_argument("--conf", action="append", help="Spark setting key=value, e.g. spark.driver.memory=8g")
    sub = parser.add_subparsers(dest="command", required=True)

    p_live = sub.add_parser("live", help="stream topic records into serving tables and the archive")
    p_live.add_argument("--root", required=True, help="shared folder for serving tables, archive and checkpoints")
    p_live.add_argument("--source", default="kafka", choices=["kafka", "parquet", "text"])
    p_live.add_argument("--path", help="folder of records for parquet or text sources")
    p_live.add_argument("--option", action="append", help="source option key=value")
    p_live.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    p_live.add_argument("--rocksdb", action="store_true", help="keep streaming state in RocksDB")
    p_live.add_argument("--archive-by-day", action="store_true", help="lay the archive out by event day")
    p_live.add_argument("--files-per-trigger", type=int, help="bound on files each trigger adds to a serving table")
    p_live.add_argument("--decode-once", action=argparse.BooleanOptionalAction, default=True,
                        help="read and decode the topic once; aggregates stream from the message archive")

    p_batch = sub.add_parser("batch", help="rank archived messages into the batch serving tables")
    p_batch.add_argument("--messages", required=True, help="message archive (Parquet)")
    p_batch.add_argument("--serving-root", required=True)
    p_batch.add_argument("--mode", default="append", choices=["append", "overwrite"])

    p_arch = sub.add_parser("batch-archive", help="rank the live job's windowed archive")
    p_arch.add_argument("--root", required=True, help="the live job's --root")
    p_arch.add_argument("--mode", default="append", choices=["append", "overwrite"])
    p_arch.add_argument("--first-day", help="first event day to rank (yyyy-MM-dd), on a dated archive")
    p_arch.add_argument("--last-day", help="last event day to rank (yyyy-MM-dd), on a dated archive")

    p_query = sub.add_parser("query", help="run one named query and write its rows as Parquet")
    p_query.add_argument("name")
    p_query.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    p_query.add_argument("--out", required=True, help="new folder for the rows (must not exist)")

    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name=f"chatlens-{args.command}", conf=_options(args.conf))

    if args.command == "live":
        trigger = {"availableNow": True} if args.available_now else None
        cfg = live.LiveConfig(
            args.root,
            state_store="rocksdb" if args.rocksdb else None,
            archive_by_day=args.archive_by_day,
            decode_once=args.decode_once,
            serving_files_per_trigger=args.files_per_trigger,
        )
        if trigger:
            cfg = cfg.all_triggers(trigger)
        records = read_wire_stream(spark, args.path, args.source, **_options(args.option))
        live.await_all(live.start_live(spark, records, cfg))
    elif args.command == "batch":
        batch.run_batch(spark.read.parquet(args.messages), args.serving_root, args.mode)
    elif args.command == "batch-archive":
        cfg = live.LiveConfig(args.root)
        ranked = batch.rank_archive(spark, cfg.archive(""), args.first_day, args.last_day)
        batch.write_rankings(ranked, f"{args.root}/serving", args.mode)
    elif args.command == "query":
        _named_query(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
