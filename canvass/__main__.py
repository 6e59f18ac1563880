"""Command line: run a cleaning job, the warehouse build, or one analysis.

    python -m canvass clean-long   --data ROOT --output PATH
    python -m canvass clean-wide   --data ROOT --output PATH [--source partylist_returns]
    python -m canvass warehouse    --data ROOT --path PATH [--database canvass]
    python -m canvass refresh      --new FILES --path PATH [--database canvass]
    python -m canvass analysis     NAME --data ROOT [--output PATH] [--show 20]
    python -m canvass ask          NAME --database canvass --data ROOT [--show 20]
    python -m canvass list

Analyses write Parquet to --output, or print the first rows. ``ask`` runs a
question against a stored warehouse (built by ``warehouse``); --data names
the folder that holds the region lookup.
"""

from __future__ import annotations

import argparse
import sys

from canvass.plans import (
    contests,
    jobs,
    machines,
    places,
    profile,
    quality,
    reconcile,
    regions,
    stored,
    timeline,
    warehouse,
)
from canvass.session import build_session
from canvass.sources import tables

ANALYSES = {
    name: getattr(module, name)
    for module, names in (
        (
            contests,
            (
                "senate_rankings", "partylist_rankings", "partylist_rankings_all_modes",
                "senate_winners", "qualified_parties", "seat_summary", "top_candidates",
                "stack_candidate_totals", "senate_results_report", "partylist_results_report",
                "wide_totals",
            ),
        ),
        (
            profile,
            (
                "row_counts", "column_profile", "geo_distinct_counts", "distinct_regions",
                "precincts_per_region", "rows_per_position", "precinct_coverage",
                "distinct_precincts_per_region", "sample_per_position", "preview_rows",
            ),
        ),
        (
            quality,
            (
                "negative_rows", "negative_measure_count", "turnout_violations",
                "votes_exceed_voters", "unknown_regions", "missing_regions",
                "validation_report", "inconsistent_totals", "duplicate_groups",
                "duplicate_samples", "dedup_report", "null_candidate_names",
            ),
        ),
        (
            reconcile,
            ("long_totals", "reconcile_totals", "suggest_name_matches", "mismatch_summary", "candidate_display_names"),
        ),
        (
            regions,
            (
                "regional_votes", "regional_breakdown", "strongest_region", "region_ranking",
                "region_labels", "turnout_by_region", "mean_regional_turnout",
                "regional_vote_share", "region_candidate_totals", "top_candidates_by_region",
                "list_candidates",
            ),
        ),
        (
            warehouse,
            (
                "stage_results", "stage_ballots", "senate_votes_long", "partylist_votes_long",
                "dim_precinct", "dim_candidate", "fact_votes", "fact_ballots", "overview_stats",
                "coverage_by_region", "check_not_null", "check_unique", "orphan_keys",
                "warehouse_audit",
            ),
        ),
        (
            places,
            (
                "local_race_results", "results_by_place", "machine_registry", "vote_gap_breakdown",
                "political_families", "estimate_final_totals",
            ),
        ),
        (machines, ("returns_audit", "machine_outliers", "ticket_affinity")),
        (timeline, ("canvass_timeline", "result_history", "coverage_by_span")),
        (jobs, ("load_region_boundaries",)),
    )
    for name in names
}


# Questions for a stored warehouse; those marked True need the region lookup.
STORED_QUESTIONS = {
    "regional_votes": True,
    "regional_breakdown": True,
    "strongest_region": True,
    "region_ranking": True,
    "overview_stats": False,
    "list_candidates": False,
    "senate_winners": False,
    "qualified_parties": False,
    "seat_summary": False,
    "senate_results_report": False,
    "partylist_results_report": False,
    "candidate_support": False,
    "dashboard_charts": True,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="canvass", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("clean-long", help="clean the long results and write them")
    p.add_argument("--data", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("clean-wide", help="clean one wide source and write it by voting mode")
    p.add_argument("--data", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--source", default=tables.SENATE_RETURNS, choices=tables.WIDE_SOURCES)
    p = sub.add_parser("warehouse", help="build, store and test the warehouse")
    p.add_argument("--data", required=True)
    p.add_argument("--path", required=True, help="folder to keep the warehouse in")
    p.add_argument("--database", default="canvass")
    p = sub.add_parser("refresh", help="add newly scraped results to a stored warehouse")
    p.add_argument("--new", required=True, help="Parquet files of the new long results")
    p.add_argument("--path", required=True, help="folder the warehouse was built in")
    p.add_argument("--database", default="canvass")
    p = sub.add_parser("analysis", help="run one named analysis")
    p.add_argument("name", choices=sorted(ANALYSES))
    p.add_argument("--data", required=True)
    p.add_argument("--output")
    p.add_argument("--show", type=int, default=20)
    p = sub.add_parser("ask", help="ask a stored warehouse one question")
    p.add_argument("name", choices=sorted(STORED_QUESTIONS))
    p.add_argument("--path", required=True, help="folder the warehouse was built in")
    p.add_argument("--database", default="canvass")
    p.add_argument("--data", required=True)
    p.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the named analyses")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(ANALYSES)))
        return 0
    spark = build_session()
    if args.command == "clean-long":
        _, report = jobs.clean_long_job(tables.precinct_results(spark, args.data), args.output)
        print(
            f"rows before {report.rows_before}, kept {report.rows}, "
            f"removed {report.rows_removed}; schema {report.schema}"
        )
    elif args.command == "clean-wide":
        jobs.clean_wide_job(tables.wide_returns(spark, args.data, args.source), args.output).show()
    elif args.command == "warehouse":
        jobs.build_warehouse(spark, args.data, args.database, args.path).show(truncate=False)
    elif args.command == "refresh":
        jobs.refresh_warehouse_job(spark, spark.read.parquet(args.new), args.path, args.database).show(truncate=False)
    elif args.command == "ask":
        jobs.open_warehouse(spark, args.path, args.database)
        question = getattr(stored, args.name)
        if STORED_QUESTIONS[args.name]:
            df = question(spark, args.database, tables.region_lookup(spark, args.data))
        else:
            df = question(spark, args.database)
        df.show(args.show, truncate=False)
    else:
        df = ANALYSES[args.name](spark, args.data)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
