"""The season-scoring batch job: text lines to a typed table, quarantine, leaderboard.

``score_lines`` holds the raw lines of the scoring files with file name and
line number (``sources.textfiles.read_lines`` produces the same from files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.operators import scoring
from logroll.session import fresh_dir
from logroll.sources.tables import read_table
from logroll.sources.textfiles import read_lines

KEYS = ("src_file", "line_no")


def classified_lines(spark: SparkSession, base: str) -> DataFrame:
    return scoring.classify_score_lines(read_table(spark, base, "score_lines"))


def parse_score_files(spark: SparkSession, paths: "str | list[str]", strict: bool = True) -> DataFrame:
    """The batch job on real text files: typed rows of every line, by file and line number.

    ``strict`` fails on the first bad line; otherwise bad lines are left out
    (``scoring.rejected_scores`` of the same classified lines lists them).
    """
    classified = scoring.classify_score_lines(read_lines(spark, paths))
    if strict:
        return scoring.strict_scores(classified, KEYS)
    return scoring.accepted_scores(classified, KEYS)


def score_parse(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Typed rows of the accepted lines; ``strict`` fails on the first rejected line."""
    classified = classified_lines(spark, base)
    if strict:
        return scoring.strict_scores(classified, KEYS)
    return scoring.accepted_scores(classified, KEYS)


def score_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines that fail strict parsing, with file, line number, raw text and reason."""
    return scoring.rejected_scores(classified_lines(spark, base), KEYS)


def player_season_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accepted lines per player with the ``player:num`` label."""
    return scoring.player_counts(score_parse(spark, base))


def player_career_averages(spark: SparkSession, base: str) -> DataFrame:
    """Seasons, games and per-game averages over each player's career."""
    return scoring.career_averages(score_parse(spark, base))


def leaderboard(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The three players with the most accepted season lines, as ranked labels.

    The labels are printed, and the lines that do not parse go to a quarantine table.
    """
    classified = classified_lines(spark, base)
    scoring.rejected_scores(classified, KEYS).write.parquet(fresh_dir(spark, "score_rejects"))
    board = scoring.leaderboard(scoring.accepted_scores(classified, KEYS), k)
    print_leaderboard(board)
    return board


def print_leaderboard(board: DataFrame) -> list[str]:
    """The labels of a (small, top-k) leaderboard, printed one per line."""
    labels = [r["label"] for r in board.orderBy("rank").collect()]
    for label in labels:
        print(label)
    return labels


def score_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines read, accepted, rejected and blank."""
    classified = classified_lines(spark, base)
    return classified.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(scoring.REASON).isNull()).alias("accepted"),
        F.count_if(F.col(scoring.REASON).isNotNull()).alias("rejected"),
        F.count_if(F.col("line") == "").alias("blank"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

SCORE_LINES_SQL = r"""
WITH split AS (
  SELECT src_file, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM score_lines
), fields AS (
  SELECT *, len(f) AS n,
    regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t5,
    regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t6,
    regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t7,
    regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t8,
    regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t9
  FROM split
), checked AS (
  SELECT *,
    n >= 9
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL
    AND regexp_full_match(t5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(t6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(t7, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(t8, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(t9, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok
  FROM fields
), parsed AS (
  SELECT src_file, line_no, f[1] AS season, f[2] AS player, f[3] AS play_num,
         CAST(f[4] AS INTEGER) AS first_court, CAST(t5 AS DOUBLE) AS time, CAST(t6 AS DOUBLE) AS assists,
         CAST(t7 AS DOUBLE) AS steals, CAST(t8 AS DOUBLE) AS blocks, CAST(t9 AS DOUBLE) AS scores
  FROM checked WHERE coalesce(ok, false)
)
"""

SCORE_PARSE_SQL = SCORE_LINES_SQL + "SELECT * FROM parsed"

SCORE_REJECTS_SQL = SCORE_LINES_SQL + """
SELECT src_file, line_no, line, 'rejected' AS reason FROM checked WHERE NOT coalesce(ok, false)
"""

PLAYER_SEASON_COUNTS_SQL = SCORE_LINES_SQL + """
SELECT player, count(*) AS num, player || ':' || count(*) AS label FROM parsed GROUP BY player
"""

PLAYER_CAREER_AVERAGES_SQL = SCORE_LINES_SQL + """
, lines AS (SELECT DISTINCT * EXCLUDE (src_file, line_no) FROM parsed),
played AS (
  SELECT *, try_cast(play_num AS INTEGER) AS n FROM lines
  WHERE regexp_full_match(play_num, '[0-9]+') AND try_cast(play_num AS INTEGER) IS NOT NULL
)
SELECT player, count(DISTINCT season) AS seasons, CAST(sum(n) AS BIGINT) AS games,
       sum(time * n) / nullif(sum(n), 0) AS avg_time, sum(assists * n) / nullif(sum(n), 0) AS avg_assists,
       sum(steals * n) / nullif(sum(n), 0) AS avg_steals, sum(blocks * n) / nullif(sum(n), 0) AS avg_blocks,
       sum(scores * n) / nullif(sum(n), 0) AS avg_scores
FROM played GROUP BY player
"""

LEADERBOARD_SQL = SCORE_LINES_SQL + """
, counts AS (SELECT player, count(*) AS num FROM parsed GROUP BY player)
SELECT CAST(row_number() OVER (ORDER BY num DESC, player ASC NULLS FIRST) AS INTEGER) AS rank,
       player, num, player || ':' || num AS label
FROM counts QUALIFY rank <= 3
"""

SCORE_FILE_SUMMARY_SQL = SCORE_LINES_SQL + """
SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE coalesce(ok, false)) AS accepted,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) AS rejected,
       count(*) FILTER (WHERE line = '') AS blank
FROM checked GROUP BY src_file
"""
