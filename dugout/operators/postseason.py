"""Franchises rated by whom they beat in the postseason."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions import labels


def strengths(won: np.ndarray) -> np.ndarray:
    """The strengths that make the games most likely, where ``won[a, b]`` counts the games that ``a`` won against ``b``.

    ``a`` beats ``b`` with probability ``s[a] / (s[a] + s[b])``. Everyone also wins and loses one game against an opponent of
    strength 1, which keeps all strengths finite and comparable. Newton's method finds the logarithms; a step that would lower
    the likelihood is halved.
    """
    games, wins = won + won.T, won.sum(axis=1) + 1
    log = np.zeros(len(won))

    def likelihood(x: np.ndarray) -> float:
        return float(wins @ x - (games * np.logaddexp(x[:, None], x)).sum() / 2 - 2 * np.logaddexp(x, 0).sum())

    while True:
        chance, even = 1 / (1 + np.exp(log - log[:, None])), 1 / (1 + np.exp(-log))
        missing = wins - (games * chance).sum(axis=1) - 2 * even
        if np.abs(missing).max(initial=0) < 1e-9 * wins.max(initial=1):
            return np.exp(log)
        spread = games * chance * (1 - chance)
        step = np.linalg.solve(np.diag(spread.sum(axis=1) + 2 * even * (1 - even)) - spread, missing)
        while likelihood(log + step) < likelihood(log) - 1e-9 * wins.sum():
            step /= 2
        log = log + step


def postseason_strength(series: DataFrame, teams: DataFrame) -> DataFrame:
    """Per historical era and franchise with a postseason series: games won and lost, and strength.

    Repeated series rows count once. Series with a team that is not listed for its season are left out. An era is rated from one
    row per pair of franchises, so its task stays small.
    """
    franchises = teams.where("franchise_id is not null").select("team_id", "year_id", "franchise_id").distinct()
    winner = franchises.toDF("winning_team_id", "year_id", "winner")
    loser = franchises.toDF("losing_team_id", "year_id", "loser")
    met = (
        series.distinct().join(winner, ["winning_team_id", "year_id"]).join(loser, ["losing_team_id", "year_id"])
        .groupBy(labels.baseball_era("year_id").alias("baseball_era"), "winner", "loser")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("winner_wins", "winner_losses")])
    )

    def rate(pairs: pd.DataFrame) -> pd.DataFrame:
        names = np.unique(pairs[["winner", "loser"]].to_numpy(str))
        winners, losers = (np.searchsorted(names, pairs[side].to_numpy(str)) for side in ("winner", "loser"))
        won = np.zeros((len(names), len(names)))
        np.add.at(won, (winners, losers), pairs["winner_wins"])
        np.add.at(won, (losers, winners), pairs["winner_losses"])
        return pd.DataFrame({
            "baseball_era": pairs["baseball_era"].iloc[0],
            "franchise_id": names,
            "games_won": won.sum(axis=1).astype(int),
            "games_lost": won.sum(axis=0).astype(int),
            "strength": strengths(won),
        })

    return met.groupBy("baseball_era").applyInPandas(
        rate, "baseball_era string, franchise_id string, games_won bigint, games_lost bigint, strength double"
    )
