"""Logistic regression models for the probability that an event converts to the next funnel stage.

Campaigns, channels and pairs are target-encoded with smoothed training rates, so the number of coefficients
stays small regardless of cardinality and unseen values fall back to the higher-level rates.
Training rows use out-of-fold rates to prevent target leakage.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    count_if,
    exp,
    explode,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    pmod,
    sin,
    when,
)

from adfunnel.functions.clock import MICROSECOND, micros_between, to_utc
from adfunnel.functions.funnel import (
    ACTIVATION,
    CLICK,
    IMPRESSION,
    SIGNUP,
    is_event_type,
)
from adfunnel.operators.journeys import event_time_if_type
from adfunnel.operators.skew import prepare_skew_join_lookup
from adfunnel.operators.timeline import Timeline, running_count, running_min
from adfunnel.schemas import PAIR_KEY
from adfunnel.scratch import checkpoint_reliably, rewritten

CLICK_HORIZON = timedelta(minutes=30)
ACTIVATION_HORIZON = timedelta(hours=24)

NUM_FOLDS = 5
SCORING_FOLD = NUM_FOLDS
# Prior standard deviation of a campaign's, channel's or pair's log-odds around the higher-level estimate.
EFFECT_PRIOR_STD = 0.5
# Pseudo-count of clicks that shrinks a user's click propensity towards the average.
USER_PRIOR_CLICKS = 2
# L2 penalty on the standardised coefficients. Its effect decreases as the training set grows.
L2_PENALTY = 10.0
MAX_LOG_ODDS = 12.0


def predict_click_probabilities(
    events: DataFrame, cutoff: datetime, horizon: timedelta = CLICK_HORIZON
) -> DataFrame:
    """Train on impressions before ``cutoff`` and score the remaining impressions.

    In addition to campaign and channel, features include the time of day, the user's historical click
    propensity, and the user's previous impressions and clicks for the campaign.
    """
    # Emit each impression twice: as an example, sorted before all events with the same timestamp, and as history.
    is_fact_values = when(is_event_type(IMPRESSION), lit([False, True])).otherwise(
        lit([True])
    )
    rows = events.filter(is_event_type(IMPRESSION, CLICK)).withColumn(
        "is_fact", explode(is_fact_values)
    )
    impressions, clicks = (
        running_count(col("is_fact") & is_event_type(stage))
        for stage in (IMPRESSION, CLICK)
    )
    timeline = (
        _build_user_timeline(rows, cutoff)
        .look_back(user_seen=impressions, user_clicks=clicks)
        .look_back(
            within=["campaign_id"], campaign_seen=impressions, campaign_clicks=clicks
        )
    )
    examples = Examples.of(
        timeline,
        CLICK,
        horizon,
        ["user_seen", "user_clicks", "campaign_seen", "campaign_clicks"],
    )
    expected_clicks = col("user_seen") * examples.base_rate
    user_click_lift = (col("user_clicks") + USER_PRIOR_CLICKS) / (
        expected_clicks + USER_PRIOR_CLICKS
    )
    hour_angle = hour("ts") * (math.tau / 24)
    features = [
        log(user_click_lift),
        log1p("campaign_seen"),
        log1p("campaign_clicks"),
        sin(hour_angle),
        cos(hour_angle),
    ]
    return _fit_and_score(examples, features).withColumnRenamed("label", "clicked")


def predict_activation_probabilities(
    events: DataFrame, cutoff: datetime, horizon: timedelta = ACTIVATION_HORIZON
) -> DataFrame:
    """Train on signups before ``cutoff`` and score the remaining signups."""
    rows = events.filter(is_event_type(SIGNUP, ACTIVATION)).withColumn(
        "is_fact", is_event_type(ACTIVATION)
    )
    examples = Examples.of(_build_user_timeline(rows, cutoff), ACTIVATION, horizon)
    return _fit_and_score(examples, []).withColumnRenamed("label", "activated")


def _build_user_timeline(rows: DataFrame, cutoff: datetime) -> Timeline:
    """Assign folds and order rows per user. To reduce shuffle size, only examples to be scored keep ``event_id``."""
    event_hash = F.hash("event_id")
    is_scored = col("ts") >= to_utc(cutoff)
    columns = {
        "tie": event_hash,
        "fold": when(is_scored, SCORING_FOLD).otherwise(pmod(event_hash, NUM_FOLDS)),
        "event_id": when(is_scored & ~col("is_fact"), col("event_id")),
    }
    return Timeline.of(rows.withColumns(columns), ["user_id"], ["ts", "is_fact", "tie"])


def _is_training() -> Column:
    return col("fold") != SCORING_FOLD


@dataclass(frozen=True)
class Examples:
    """Labelled rows, with counts of training rows (``trials``) and positive training labels (``successes``)."""

    rows: DataFrame
    trials: int
    successes: int

    @classmethod
    def of(
        cls,
        timeline: Timeline,
        outcome: str,
        horizon: timedelta,
        history_cols: Sequence[str] = (),
    ) -> "Examples":
        """Label each example by whether an ``outcome`` event for the same user and pair follows within ``horizon``."""
        filtered_timeline = timeline.transform(
            lambda df: df.filter(~col("is_fact") | is_event_type(outcome))
        )
        unlabelled = filtered_timeline.look_ahead(
            within=PAIR_KEY, next_outcome=running_min(event_time_if_type(outcome))
        ).rows.filter(~col("is_fact"))
        label = (
            (micros_between("ts", "next_outcome") <= horizon // MICROSECOND)
            .eqNullSafe(True)
            .alias("label")
        )
        rows = checkpoint_reliably(
            unlabelled.select("event_id", "ts", *PAIR_KEY, "fold", label, *history_cols)
        )
        return cls(
            rows,
            *rows.filter(_is_training()).agg(count("*"), count_if("label")).first()
        )

    @property
    def base_rate(self) -> float:
        """Positive rate of the training rows, Laplace-smoothed to avoid 0 and 1."""
        return (self.successes + 1) / (self.trials + 2)


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1 + exp(-least(greatest(log_odds, lit(-MAX_LOG_ODDS)), lit(MAX_LOG_ODDS)))
    )


def _estimate_pair_effects(examples: Examples) -> DataFrame:
    """Estimate out-of-fold channel, campaign and pair effects on the log-odds, per pair and fold."""
    fold_counts = examples.rows.groupBy(*PAIR_KEY, col("fold").alias("own_fold")).agg(
        count_if(_is_training()).alias("trials"),
        count_if(_is_training() & col("label")).alias("successes"),
    )
    is_out_of_fold = col("fold") != col("own_fold")
    effects = out_of_fold_counts = checkpoint_reliably(
        fold_counts.withColumn("fold", explode(lit([*range(NUM_FOLDS), SCORING_FOLD])))
        .groupBy(*PAIR_KEY, "fold")
        .agg(
            *(
                F.sum(when(is_out_of_fold, col(name)).otherwise(0)).alias(name)
                for name in ("trials", "successes")
            )
        )
    )
    prior_trials = 1 / (
        EFFECT_PRIOR_STD**2 * examples.base_rate * (1 - examples.base_rate)
    )
    base_log_odds = _logit(lit(examples.base_rate))

    def estimate_effect(
        successes: Column, trials: Column, prior_log_odds: Column
    ) -> Column:
        return (
            _logit(
                (successes + _sigmoid(prior_log_odds) * prior_trials)
                / (trials + prior_trials)
            )
            - prior_log_odds
        )

    for group_col, name in (
        ("channel", "channel_effect"),
        ("campaign_id", "campaign_effect"),
    ):
        group_effects = out_of_fold_counts.groupBy(group_col, "fold").agg(
            estimate_effect(F.sum("successes"), F.sum("trials"), base_log_odds).alias(
                name
            )
        )
        effects = effects.join(
            prepare_skew_join_lookup(group_effects), [group_col, "fold"]
        )
    pair_effect = estimate_effect(
        col("successes"),
        col("trials"),
        base_log_odds + col("channel_effect") + col("campaign_effect"),
    )
    return effects.select(
        *PAIR_KEY,
        "fold",
        "channel_effect",
        "campaign_effect",
        pair_effect.alias("pair_effect")
    )


def _fit_and_score(examples: Examples, features: Sequence[Column]) -> DataFrame:
    """Fit the model and score the scoring fold. Predict the base rate unless the training set has both classes."""
    features = [
        col("channel_effect"),
        col("campaign_effect"),
        col("pair_effect"),
        *features,
    ]
    features_df = examples.rows.join(
        rewritten(_estimate_pair_effects(examples)), [*PAIR_KEY, "fold"]
    )
    log_odds = _logit(lit(examples.base_rate))
    if 0 < examples.successes < examples.trials:
        feature_vector = array_to_vector(array(*features)).alias("features")
        training_df = features_df.filter(_is_training()).select(
            feature_vector, col("label").cast("double")
        )
        model = LogisticRegression(
            regParam=L2_PENALTY / examples.trials, maxIter=50, tol=1e-4
        ).fit(training_df)
        terms = (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        )
        log_odds = sum(terms, lit(model.intercept))
    return features_df.filter(~_is_training()).select(
        "event_id", *PAIR_KEY, "label", _sigmoid(log_odds).alias("probability")
    )
