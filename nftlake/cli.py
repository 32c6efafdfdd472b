"""Run one job from the command line, for example under ``spark-submit``.

    spark-submit nftlake/cli.py token_value_change /data/nft --out /data/results/value_change

The job runs over the table folder; its result is written as Parquet to
``--out`` when given, otherwise its row count is printed.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from nftlake.plans import analytics, daily_ingestion, jobs
from nftlake.session import build_session
from nftlake.streaming import ingest as ingest_streams
from nftlake.streaming import market as market_streams

MODULES = (jobs, analytics, daily_ingestion, market_streams, ingest_streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example token_value_change")
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet here")
    args = parser.parse_args(argv)
    spark = build_session(f"nftlake-{args.job}")
    result = find_job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
