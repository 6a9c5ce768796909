"""Strict parsing of comma-separated season scoring lines.

A line splits at every comma (no quoting; a double quote is an ordinary
character).  Trailing empty fields are dropped first, so ``a,b,,`` has two
fields.  A line needs at least nine fields; later ones are ignored.  By
position:

* ``season``, ``player``, ``play_num``: text kept exactly (no trimming);
* ``first_court``: an optional sign and ASCII digits, within 32 bits;
* ``time``, ``assists``, ``steals``, ``blocks``, ``scores``: characters up to
  U+0020 (space, tab, carriage return) around the text are ignored, then a
  decimal number (sign, digits, optional fraction and exponent) is required.

Every check is a column expression, so parsing stays inside generated code
and the validity test cannot be pruned away with unused columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logroll.schemas import SCORE_SCHEMA

TEXT_FIELDS = ("season", "player", "play_num")
DECIMAL_FIELDS = ("time", "assists", "steals", "blocks", "scores")
MIN_FIELDS = 9

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
REASON = "reject_reason"


def split_fields(line: Column) -> Column:
    """Fields of a line, trailing empty fields dropped (as Java's ``String.split``)."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def _decimal(text: Column) -> tuple[Column, Column]:
    trimmed = F.regexp_replace(text, _EDGE_CONTROL, "")
    ok = trimmed.rlike(DECIMAL_PATTERN)
    return ok, F.when(ok, trimmed.try_cast("double"))


def classify_score_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the nine typed fields and ``reject_reason`` (NULL when the line is accepted)."""
    fields = split_fields(F.col(line))
    n = F.size(fields)
    part = [F.get(fields, i) for i in range(MIN_FIELDS)]

    first_court_text = part[3]
    first_court = F.when(first_court_text.rlike(INTEGER_PATTERN), first_court_text.try_cast("int"))
    decimals = [_decimal(part[4 + i]) for i in range(len(DECIMAL_FIELDS))]

    reason = F.when(n < MIN_FIELDS, F.concat(F.lit("fewer than nine fields: "), n.cast("string")))
    reason = reason.when(first_court.isNull(), F.lit("first_court is not a 32-bit integer"))
    for name, (ok, _) in zip(DECIMAL_FIELDS, decimals):
        reason = reason.when(~ok, F.lit(f"{name} is not a decimal number"))

    typed = [part[i].alias(TEXT_FIELDS[i]) for i in range(3)]
    typed.append(first_court.alias("first_court"))
    typed += [value.alias(name) for name, (_, value) in zip(DECIMAL_FIELDS, decimals)]
    return lines.select("*", *typed, reason.alias(REASON))


def accepted_scores(classified: DataFrame, keys: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    return classified.filter(F.col(REASON).isNull()).select(*keys, *SCORE_SCHEMA.names)


def rejected_scores(classified: DataFrame, keys: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    return classified.filter(F.col(REASON).isNotNull()).select(*keys, "line", F.col(REASON).alias("reason"))


def strict_scores(classified: DataFrame, keys: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """Accepted rows; the first rejected line fails the job with its file and line number."""
    error = F.raise_error(
        F.concat(
            F.lit("bad scoring line "),
            F.coalesce(F.col(keys[0]).cast("string"), F.lit("?")),
            F.lit(":"),
            F.coalesce(F.col(keys[1]).cast("string"), F.lit("?")),
            F.lit(": "),
            F.col(REASON),
        )
    )
    guarded = [F.when(F.col(REASON).isNotNull(), error).otherwise(F.col(c)).alias(c) for c in SCORE_SCHEMA.names]
    return classified.select(*keys, *guarded)


def player_counts(accepted: DataFrame) -> DataFrame:
    """Accepted lines per exact player text, with the ``player:num`` label."""
    counts = accepted.groupBy("player").agg(F.count("season").alias("num"))
    return counts.select("player", "num", F.format_string("%s:%d", "player", "num").alias("label"))


def career_averages(accepted: DataFrame) -> DataFrame:
    """Seasons, games and per-game averages of each player, weighted by the games of every line.

    Lines whose games are no whole 32-bit number count in nothing, and equal lines count once, whatever
    file they stand in.  A player without any game has NULL averages.
    """
    lines = accepted.select(*SCORE_SCHEMA.names).distinct()
    games = F.when(F.col("play_num").rlike(r"\A[0-9]+\z"), F.col("play_num").try_cast("int"))
    played = lines.withColumn("n", games).where("n is not null")
    averages = [F.try_divide(F.sum(F.col(c) * F.col("n")), F.sum("n")).alias(f"avg_{c}") for c in DECIMAL_FIELDS]
    return played.groupBy("player").agg(F.count_distinct("season").alias("seasons"), F.sum("n").alias("games"), *averages)


def leaderboard(accepted: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` players with the most accepted lines; ties by player text ascending.

    ``orderBy(...).limit(k)`` plans as a top-k (each task keeps only ``k`` rows),
    so the ranking never gathers all players in one place.
    """
    order = [F.desc("num"), F.asc_nulls_first("player")]
    top = player_counts(accepted).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "player", "num", "label")
