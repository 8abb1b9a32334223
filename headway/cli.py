"""Command line: run a reporting job over a folder of feed tables.

    python -m headway.cli trips-per-hour  DATA_DIR OUT.csv
    python -m headway.cli stop-frequency  DATA_DIR OUT.csv [--span 15] [--service 1]
    python -m headway.cli unmatched-stops DATA_DIR OUT.csv
    python -m headway.cli zone-costing    DATA_DIR OUT_DIR
    python -m headway.cli daily-cost      DATA_DIR OUT_DIR [--by zone route] [--hourly-cost 120] [--day-types 1 2] [--routes ...]
    python -m headway.cli yearly-cost     DATA_DIR OUT_DIR [the same options]
    python -m headway.cli ingest          'ARCHIVES_GLOB' OUT_DIR
"""

from __future__ import annotations

import argparse

from headway.plans import exports
from headway.session import build_session


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="headway")
    p.add_argument("job", choices=["trips-per-hour", "stop-frequency", "unmatched-stops", "zone-costing",
                                   "daily-cost", "yearly-cost", "ingest"])
    p.add_argument("source")
    p.add_argument("target")
    p.add_argument("--span", type=int, default=60)
    p.add_argument("--service", default="1")
    p.add_argument("--by", nargs="*", choices=["zone", "route", "day_type"], default=["zone"])
    p.add_argument("--hourly-cost", type=float, default=100)
    p.add_argument("--day-types", nargs="+", default=["1"])
    p.add_argument("--routes", nargs="+")
    args = p.parse_args(argv)
    report = {"by": args.by, "hourly_cost": args.hourly_cost, "day_types": args.day_types, "routes": args.routes}
    spark = build_session()
    if args.job == "trips-per-hour":
        print(exports.export_trips_per_hour(spark, args.source, args.target))
    elif args.job == "stop-frequency":
        print(exports.export_stop_frequency(spark, args.source, args.target, args.span, args.service))
    elif args.job == "unmatched-stops":
        print(exports.export_unmatched_stops(spark, args.source, args.target))
    elif args.job == "zone-costing":
        print(exports.run_zone_costing(spark, args.source, args.target))
    elif args.job == "daily-cost":
        print(exports.export_daily_cost(spark, args.source, args.target, **report))
    elif args.job == "yearly-cost":
        print(exports.export_yearly_cost(spark, args.source, args.target, **report))
    else:
        from headway.sources.ingest import ingest_feed_archives
        ingest_feed_archives(spark, args.source, args.target).show(1_000_000, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
