"""Run one job from the command line.

    python -m terrace <job> <tables_dir> [--out PATH] [--master local[8]] [--show N]

Writes the result as Parquet to ``--out`` (replacing it), or prints its first rows.
"""

from __future__ import annotations

import argparse

from terrace.plans import posts, reports, standings
from terrace.session import build_session
from terrace.streaming import counts, feeds, records, scoring

JOBS = {
    "football_standings": standings.football_standings,
    "completed_matches": standings.completed_matches,
    "team_match_results": standings.team_match_results,
    "match_file_status": standings.match_file_status,
    "skipped_files": standings.skipped_files,
    "load_counts": standings.load_counts,
    "football_league_balance": standings.football_league_balance,
    "football_league_points": standings.football_league_points,
    "standings_history_append": standings.standings_history_append,
    "basketball_standings": standings.basketball_standings,
    "scoring_profile": standings.scoring_profile,
    "venue_splits": standings.venue_splits,
    "playoff_splits": standings.playoff_splits,
    "franchise_history": standings.franchise_history,
    "franchise_code_changes": standings.franchise_code_changes,
    "repair_game_log": standings.repair_game_log,
    "long_term_team_trends": standings.long_term_team_trends,
    "refresh_football_standings": standings.refresh_football_standings,
    "team_strength_ratings": standings.team_strength_ratings,
    "best_seasons": standings.best_seasons,
    "basketball_team_season_detail": standings.basketball_team_season_detail,
    "live_posts_with_record": records.live_posts_with_record,
    "sentiment_mix_after_each_post": posts.sentiment_mix_after_each_post,
    "fan_overlap": reports.fan_overlap,
    "explain_sentiment_spikes": reports.explain_sentiment_spikes,
    "suggest_team_aliases": reports.suggest_team_aliases,
    "parse_post_records": posts.parse_post_records,
    "rejected_post_records": posts.rejected_post_records,
    "clean_post_text": posts.clean_post_text,
    "train_sentiment_scorer": posts.train_sentiment_scorer,
    "calibrate_sentiment_confidence": posts.calibrate_sentiment_confidence,
    "annotator_reliability": posts.annotator_reliability,
    "consensus_post_labels": posts.consensus_post_labels,
    "score_posts_sentiment": posts.score_posts_sentiment,
    "score_raw_post_text": posts.score_raw_post_text,
    "sentiment_label_agreement": posts.sentiment_label_agreement,
    "resolve_team_aliases": posts.resolve_team_aliases,
    "active_topics": posts.active_topics,
    "publish_post_backfill": posts.publish_post_backfill,
    "stamp_post_provenance": posts.stamp_post_provenance,
    "decode_envelopes": posts.decode_envelopes,
    "team_feed_rows": posts.team_feed_rows,
    "tracked_team_posts": posts.tracked_team_posts,
    "dedupe_team_posts": posts.dedupe_team_posts,
    "latest_team_posts": posts.latest_team_posts,
    "recent_sentiment_mix": posts.recent_sentiment_mix,
    "team_sentiment_shares": reports.team_sentiment_shares,
    "team_signals": reports.team_signals,
    "matchday_sentiment": reports.matchday_sentiment,
    "weekly_mentions": reports.weekly_mentions,
    "team_engagement_trend": reports.team_engagement_trend,
    "approx_distinct_fans": reports.approx_distinct_fans,
    "football_top_teams": reports.football_top_teams,
    "basketball_top_teams": reports.basketball_top_teams,
    "football_team_mentions": reports.football_team_mentions,
    "basketball_team_mentions": reports.basketball_team_mentions,
    "football_team_profiles": reports.football_team_profiles,
    "basketball_team_profiles": reports.basketball_team_profiles,
    "football_team_search": reports.football_team_search,
    "basketball_team_search": reports.basketball_team_search,
    "investment_grades": reports.investment_grades,
    "sponsorship_ranking": reports.sponsorship_ranking,
    "team_overview": reports.team_overview,
    "score_post_stream": scoring.score_post_stream,
    "live_team_feed": feeds.live_team_feed,
    "live_sentiment_counts": counts.live_sentiment_counts,
    "stream_dedupe_posts": feeds.stream_dedupe_posts,
    "stream_latest_posts": feeds.stream_latest_posts,
    "stream_recent_sentiment_mix": feeds.stream_recent_sentiment_mix,
    "stream_all_teams_feed": feeds.stream_all_teams_feed,
    "stream_weekly_mentions": counts.stream_weekly_mentions,
    "stream_sentiment_spikes": counts.stream_sentiment_spikes,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m terrace", description="Run one terrace job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"terrace-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
