"""Landed season schedule payloads: the home team's regular and playoff games."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.dates import parse_iso_date
from transitlens.operators.cleaning import first_row_per_key

HOME_GAME_COLUMNS = ("date", "opponent", "game_type", "season_id")


def extract_home_games(
    pages: DataFrame,
    home_team: str = "MTL",
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """One row per date: the home team's regular-season (2) or playoff (3) game.

    A game repeated across payloads (each season's last game opens the next one)
    gives one row: the one on the lowest page, then earliest in its payload.
    """
    g = pages.select("page_no", F.posexplode("games").alias("pos", "g"))
    date = parse_iso_date(F.col("g.gameDate"))
    keep = (F.col("g.homeTeam.abbrev") == home_team) & F.col("g.gameType").isin(2, 3) & date.isNotNull()
    if start is not None:
        keep = keep & (date >= F.lit(start))
    if end is not None:
        keep = keep & (date <= F.lit(end))
    games = g.where(keep).select(
        "page_no", "pos",
        date.alias("date"),
        F.coalesce(F.col("g.awayTeam.abbrev"), F.lit("")).alias("opponent"),
        F.when(F.col("g.gameType") == 3, "playoffs").otherwise("regular").alias("game_type"),
        F.col("g.season").cast("string").alias("season_id"),
    )
    return first_row_per_key(games, "date", [F.col("page_no"), F.col("pos")],
                             list(HOME_GAME_COLUMNS))


def game_type_counts(games: DataFrame) -> DataFrame:
    """Home-game dates per game type."""
    return games.groupBy("game_type").agg(F.count(F.lit(1)).alias("game_count"))
