"""logroll: Spark jobs for RPC service-log metrics.

The library turns raw JSON service logs into per-minute traffic, latency and
error metrics per endpoint, merges metric rows reported by several collectors,
parses season scoring text files into a leaderboard, counts table rows by name,
and converts JSON columns to typed columns and back.  Every job is a
DataFrame-to-DataFrame transform built from Spark's own expressions, so the
same code serves batch backfills and Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
