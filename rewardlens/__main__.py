"""Command line: load files into a store, compute the stored reports, or run one job.

    python -m rewardlens load --store DIR --campaign F --reward-campaign F \
        --reward-transaction F --http-log F --mapping F
    python -m rewardlens reports --store DIR [--start 2019-08-01 --end 2019-08-30]
    python -m rewardlens job NAME --data DIR --out DIR
"""

from __future__ import annotations

import argparse
import sys

from rewardlens.session import build_session


def _job_names() -> list[str]:
    from rewardlens.plans import jobs
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job") and callable(getattr(jobs, n)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rewardlens")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="validate five delivered files and replace the stored tables")
    load.add_argument("--store", required=True)
    for flag in ("campaign", "reward-campaign", "reward-transaction", "http-log", "mapping"):
        load.add_argument(f"--{flag}", required=True)

    reports = sub.add_parser("reports", help="compute the three reports from a store and store them")
    reports.add_argument("--store", required=True)
    reports.add_argument("--start", default="2019-08-01")
    reports.add_argument("--end", default="2019-08-30")

    job = sub.add_parser("job", help="run one job over a folder of Parquet sources, write Parquet")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--data", required=True)
    job.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session("rewardlens", master=args.master)
    from rewardlens.sources.store import TableStore
    if args.command == "load":
        from rewardlens.plans.load import LoadRejected, load_all, read_raw_files, read_raw_text
        paths = {"campaign": args.campaign, "reward_campaign": args.reward_campaign,
                 "reward_transaction": args.reward_transaction, "http_log": args.http_log,
                 "reward_campaign_relationship": args.mapping}
        try:
            load_all(TableStore(spark, args.store), read_raw_files(spark, paths), raw=read_raw_text(spark, paths))
        except LoadRejected as rejected:
            print(rejected, file=sys.stderr)
            return 2
    elif args.command == "reports":
        from rewardlens.plans.reports import run_reports
        store = TableStore(spark, args.store)
        for table, rows in run_reports(store, store, args.start, args.end):
            print(f"{table}\t{rows}")
    else:
        from rewardlens.plans import jobs
        getattr(jobs, f"{args.name}_job")(spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
