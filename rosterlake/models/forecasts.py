"""Forecasts of scores, prices and match winners.

Each model is trained on data before a cutoff and applied to data on or after it.
To avoid leakage, a row's features use only events strictly before its own timestamp.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.config import TRAINING_CUTOFF
from rosterlake.functions.predicates import all_not_null, is_finite
from rosterlake.functions.weeks import utc_start_of_day
from rosterlake.models.fitting import clip, fit_logistic, fit_linear
from rosterlake.operators.ordering import with_prior_sums
from rosterlake.star.fact import has_week
from rosterlake.star.hierarchy import explode_team_sides
from rosterlake.star.prices import holding_prices
from rosterlake.star.schemas import WEEK
from rosterlake.storage import materialize

# Lower bound on the fair price.
MIN_PRICE = 0.5

# Pseudo-count of average-scoring maps used to smooth a player's form.
_PRIOR_MAPS = 5.0

# Half-life of a map's weight in the recent-form feature.
_HALF_LIFE_DAYS = 120

# Bounds the exponent so that weights stay finite for outlier dates.
_MAX_HALF_LIVES = 400.0

# Pseudo-count added to both a team's wins and its losses.
_PRIOR_RESULTS = 2.0


def forecast_scores(fact: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Return actual and predicted mean scores per player and week.

    Only weeks in which the player's first match is on or after ``cutoff`` are included.
    """
    appearances = _aggregate_appearances(fact.filter(has_week()), *WEEK)
    is_training = F.col("moment") < utc_start_of_day(cutoff)
    weeks = appearances.groupBy("fk_player", *WEEK).agg(
        F.min("moment").alias("moment"),
        (F.sum("points") / F.sum("maps")).alias("actual_avg"),
        _mean_score(is_training).alias("known_avg"),
    )
    baseline = _compute_baseline_score(appearances, cutoff)
    weeks, features = _with_form_features(weeks, appearances, baseline, cutoff)
    predicted = fit_linear(
        weeks.filter(is_training), features, F.col("known_avg"), default=baseline
    )
    return weeks.filter(~is_training).select(
        "fk_player", *WEEK, "actual_avg", predicted.alias("predicted_avg")
    )


def estimate_fair_prices(
    fact: DataFrame, price_feed: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return prices published on or after ``cutoff`` with a fair price predicted from form.

    A ``price`` below ``fair_price`` means the player is underpriced. Prices are excluded if the
    player has no earlier score.
    """
    appearances = _aggregate_appearances(fact)
    price = F.col("price")
    prices = (
        holding_prices(price_feed)
        .withColumnRenamed("published_at", "moment")
        .filter((price > 0) & F.col("moment").isNotNull())
    )
    prices, features = _with_form_features(
        prices, appearances, _compute_baseline_score(appearances, cutoff), cutoff
    )
    prices = prices.filter(F.col("earlier_outings") > 0)
    is_training = F.col("moment") < utc_start_of_day(cutoff)
    train_df = prices.filter(is_training & is_finite(price))
    predicted = fit_linear(train_df, features, price, default=MIN_PRICE)
    return prices.filter(~is_training).select(
        "fk_player",
        *WEEK,
        "price",
        F.greatest(predicted, F.lit(MIN_PRICE)).alias("fair_price")
    )


def forecast_winners(contests: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict team 1's win probability for each match on or after ``cutoff``, played or not."""
    sides = explode_team_sides(contests.filter(all_not_null("scheduled_start")))
    won, wins, losses = map(F.col, ["won", "wins", "losses"])
    team_history = with_prior_sums(
        sides,
        sides,
        ["fk_team"],
        "scheduled_start",
        wins=won.cast("long"),
        losses=(~won).cast("long"),
    )
    sign = F.when(F.col("fk_team") == F.col("team1_id"), 1).otherwise(-1)
    features = {
        "record_lead": F.log((wins + _PRIOR_RESULTS) / (losses + _PRIOR_RESULTS)),
        "experience_lead": F.log1p(wins + losses),
    }
    match_columns = ["match_id", "team1_id", "team2_id", "team1_won"]
    matches = materialize(
        team_history.groupBy(*match_columns, "scheduled_start").agg(
            *(F.sum(sign * feature).alias(name) for name, feature in features.items())
        )
    )
    is_training = F.col("scheduled_start") < utc_start_of_day(cutoff)
    win_prob = fit_logistic(
        matches.filter(is_training), [*map(F.col, features)], F.col("team1_won")
    )
    return matches.filter(~is_training).select(
        *match_columns, win_prob.alias("team1_probability")
    )


def _aggregate_appearances(fact: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate scored ``maps`` and ``points`` per player and match start time (``moment``)."""
    return materialize(
        fact.filter(all_not_null("fantasy_score", "match_start"))
        .groupBy("fk_player", F.col("match_start").alias("moment"), *extra_keys)
        .agg(F.count("*").alias("maps"), F.sum("fantasy_score").alias("points"))
    )


def _mean_score(condition: Column) -> Column:
    is_included = condition & is_finite(F.col("points"))
    return F.sum(F.when(is_included, F.col("points"))) / F.sum(
        F.when(is_included, F.col("maps"))
    )


def _compute_baseline_score(appearances: DataFrame, cutoff: date) -> float:
    return (
        appearances.agg(
            _mean_score(F.col("moment") < utc_start_of_day(cutoff))
        ).first()[0]
        or 0.0
    )


def _with_form_features(
    df: DataFrame, appearances: DataFrame, baseline: float, cutoff: date
) -> tuple[DataFrame, list[Column]]:
    """Return ``df`` with point-in-time player history, plus the derived feature expressions.

    The features are career and recent points above baseline per map, and experience. Weights
    grow with time instead of decaying, so recent form can be computed as a running sum.
    """
    days = F.extract(F.lit("DAY"), F.col("moment") - utc_start_of_day(cutoff))
    weight = F.pow(2.0, clip(days / _HALF_LIFE_DAYS, -_MAX_HALF_LIVES, _MAX_HALF_LIVES))
    maps = F.when(is_finite(F.col("points")), F.col("maps"))
    residual = F.col("points") - baseline * maps
    history = with_prior_sums(
        df,
        appearances,
        ["fk_player"],
        "moment",
        earlier_outings=F.lit(1),
        career_maps=maps,
        career_surplus=residual,
        recent_maps=maps * weight,
        recent_surplus=residual * weight,
    )
    features = [
        F.col("career_surplus") / (F.col("career_maps") + _PRIOR_MAPS),
        F.col("recent_surplus") / (F.col("recent_maps") + _PRIOR_MAPS * weight),
        1 / F.sqrt(F.col("career_maps") + _PRIOR_MAPS),
    ]
    return materialize(history), features
