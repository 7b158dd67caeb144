"""Tests for models against brute-force reference implementations or holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from random import Random
from statistics import fmean

import numpy as np
import pytest

from adfunnel import schemas
from adfunnel.models import (
    anomalies,
    budget,
    effects,
    forecast,
    markov,
    propensity,
    segments,
)
from adfunnel.queries import models
from adfunnel.queries.snapshot import Snapshot
from tests.builders import (
    parse_utc,
    make_event,
    make_df,
    make_hourly_row,
    make_measures,
    read_snapshot_rows,
)
from tests.compare import assert_same_rows, collect_dicts, run_sql, collect_tuples


def query_pair_counts(data_dir: str) -> dict[tuple[str, str], tuple[int, int]]:
    """Return (impressions, clicks) for each campaign-channel pair with at least one impression."""
    event_counts = Counter(
        (row["campaign_id"], row["channel"], row["event_type"])
        for row in read_snapshot_rows(data_dir, "events")
    )
    return {
        key[:2]: (n, event_counts[(*key[:2], "ad_click")])
        for key, n in event_counts.items()
        if key[2] == "ad_impression"
    }


def brute_force_removal_effects(events: list[dict]) -> list[tuple]:
    start, converted, not_converted = 0, 1, 2
    events_by_user, paths = defaultdict(list), []
    for row in sorted(events, key=lambda row: (row["ts"], row["event_id"])):
        events_by_user[row["user_id"]].append(row)
    for rows in events_by_user.values():
        signup_times = [row["ts"] for row in rows if row["event_type"] == "signup"]
        touchpoints = [
            row for row in rows if row["event_type"] in ("ad_impression", "ad_click")
        ]
        channels = [
            row["channel"]
            for row in touchpoints
            if not signup_times or row["ts"] <= signup_times[0]
        ]
        if channels:
            paths.append(
                [
                    start,
                    *(channel for channel, _ in groupby(channels)),
                    converted if signup_times else not_converted,
                ]
            )
    user_counts = Counter(channel for path in paths for channel in set(path[1:-1]))
    state_index = {
        state: i
        for i, state in enumerate([start, converted, not_converted, *user_counts])
    }
    transition_counts = np.zeros((len(state_index), len(state_index)))
    for source, target in (
        transition for path in paths for transition in pairwise(path)
    ):
        transition_counts[state_index[source], state_index[target]] += 1
    transition_matrix = transition_counts / np.maximum(
        transition_counts.sum(axis=1, keepdims=True), 1
    )

    def compute_conversion_without(state) -> float:
        masked_matrix = transition_matrix * (
            np.arange(len(state_index)) != state_index[state]
        )
        return np.linalg.inv(np.eye(len(state_index)) - masked_matrix)[start, converted]

    removal_effects = {
        channel: float(
            1
            - compute_conversion_without(channel)
            / compute_conversion_without(not_converted)
        )
        for channel in user_counts
    }
    conversions_per_effect = sum(path[-1] == converted for path in paths) / sum(
        removal_effects.values()
    )
    return [
        (
            channel,
            user_counts[channel],
            removal_effects[channel],
            removal_effects[channel] * conversions_per_effect,
        )
        for channel in user_counts
    ]


def test_removal_effects_match_brute_force(spark, data_dir):
    expected = brute_force_removal_effects(read_snapshot_rows(data_dir, "events"))
    assert_same_rows(
        collect_tuples(models.markov_attribution(spark, data_dir)), expected
    )


def test_removal_effects_with_hundreds_of_channels(spark):
    """Each user visits two adjacent channels in a ring, so by symmetry all channels have the same removal effect."""
    steps = [
        ("ad_impression", "10:00", 0),
        ("ad_click", "10:01", 1),
        ("signup", "10:02", 1),
    ]
    rows = [
        make_event(
            event_type,
            ts,
            user_id=str(user),
            channel=str((user + channel_offset) % 300),
        )
        for user in range(300)
        for event_type, ts, channel_offset in steps
    ]
    expected = [(str(channel), 2, 2 / 300, 1.0) for channel in range(300)]
    assert_same_rows(
        collect_tuples(markov.compute_removal_effects(make_df(spark, rows))), expected
    )


def test_removal_effects_with_many_channels_and_very_long_path(spark):
    rng = Random(0)
    paths = [rng.choices(range(70), k=rng.randint(1, 12)) for _ in range(200)] + [
        [0, *[98, 99] * 3000]
    ]
    rows = [
        make_event("signup", "20:00", user_id=str(user))
        for user in range(0, len(paths), 4)
    ]
    for user, path in enumerate(paths):
        timestamps = (
            parse_utc("10:00") + timedelta(seconds=step) for step in range(len(path))
        )
        rows += [
            make_event(ts=ts, user_id=str(user), channel=f"c{channel}")
            for ts, channel in zip(timestamps, path)
        ]
    assert_same_rows(
        collect_tuples(markov.compute_removal_effects(make_df(spark, rows))),
        brute_force_removal_effects(rows),
    )


def test_removal_effects_are_zero_without_signups(spark):
    effects_df = markov.compute_removal_effects(
        make_df(spark, [make_event(), make_event(channel="")])
    )
    assert sorted(collect_tuples(effects_df)) == [
        ("", 1, 0.0, 0.0),
        ("search", 1, 0.0, 0.0),
    ]


@pytest.mark.parametrize(("iterations", "max_inline_channels"), [(20, 1000), (3, 2)])
def test_campaign_and_channel_effects_match_brute_force(
    spark, data_dir, iterations, max_inline_channels
):
    pair_counts = query_pair_counts(data_dir)

    def refit(key_index: int, fixed_effects: dict) -> dict:
        clicks, exposure = Counter(), Counter()
        for pair, (pair_impressions, pair_clicks) in pair_counts.items():
            clicks[pair[key_index]] += pair_clicks
            exposure[pair[key_index]] += (
                pair_impressions * fixed_effects[pair[1 - key_index]]
            )
        return {
            name: clicks[name] / weight if weight else 0.0
            for name, weight in exposure.items()
        }

    campaign_factors = {campaign: 1.0 for campaign, _ in pair_counts}
    for _ in range(iterations):
        channel_rates = refit(1, campaign_factors)
        campaign_factors = refit(0, channel_rates)
    expected = [
        (
            campaign,
            channel,
            n,
            k,
            campaign_factors[campaign],
            channel_rates[channel],
            n * campaign_factors[campaign] * channel_rates[channel],
        )
        for (campaign, channel), (n, k) in pair_counts.items()
    ]
    fitted_df = effects.fit_campaign_channel_effects(
        Snapshot(spark, data_dir).events(), iterations, max_inline_channels
    )
    assert_same_rows(collect_tuples(fitted_df), expected)


def test_channel_prior_likelihood_is_no_worse_than_grid_search(spark, data_dir):
    log_gamma = np.vectorize(math.lgamma)

    def log_likelihood(counts, alpha, beta):
        def log_rising_factorial(x, num_terms):
            return log_gamma(x + num_terms) - log_gamma(x)

        return sum(
            log_rising_factorial(alpha, k)
            + log_rising_factorial(beta, n - k)
            - log_rising_factorial(alpha + beta, n)
            for n, k in counts
        )

    pair_counts = query_pair_counts(data_dir)
    counts_by_prior = defaultdict(list)
    for campaign, channel, n, k, alpha, beta, smoothed_ctr in collect_tuples(
        models.ctr_smoothing(spark, data_dir)
    ):
        impressions, clicks = pair_counts.pop((campaign, channel))
        assert (n, k) == (
            impressions,
            min(clicks, impressions),
        ) and smoothed_ctr == pytest.approx((k + alpha) / (n + alpha + beta))
        counts_by_prior[channel, alpha, beta].append((n, k))
    assert not pair_counts and len(counts_by_prior) == len(
        {channel for channel, *_ in counts_by_prior}
    )
    grid = np.geomspace(1e-3, 1e6, 150)
    for (_, alpha, beta), counts in counts_by_prior.items():
        assert 1e-3 <= min(alpha, beta) and max(alpha, beta) <= 1e6
        assert (
            log_likelihood(counts, alpha, beta)
            >= log_likelihood(counts, grid[:, None], grid).max() - 1e-3
        )


def query_expected_labels(
    data_dir: str, source_type: str, outcome_type: str, horizon: str
) -> list[tuple]:
    sql = f"""
    SELECT event_id, ts, EXISTS (
        FROM raw_events o WHERE o.event_type = '{outcome_type}' AND o.ts BETWEEN s.ts AND s.ts + INTERVAL {horizon}
            AND o.user_id = s.user_id AND o.campaign_id = s.campaign_id AND o.channel = s.channel
    ) FROM raw_events s WHERE event_type = '{source_type}'
    """
    return collect_tuples(run_sql(data_dir, sql))


PROPENSITY_MODEL_CASES = {
    "click": (
        models.click_model,
        models.CLICK_CUTOFF,
        ("ad_impression", "ad_click", "30 MINUTE"),
    ),
    "activation": (
        models.activation_model,
        models.ACTIVATION_CUTOFF,
        ("signup", "activation", "24 HOUR"),
    ),
}


@pytest.mark.parametrize(
    ("name", "least_gain"), [("click", 0.08), ("activation", 0.05)]
)
def test_propensity_model_beats_base_rate_log_loss_on_holdout(
    spark, large_sample_dir, name, least_gain
):
    model, cutoff, label_spec = PROPENSITY_MODEL_CASES[name]
    base_rate = fmean(
        label
        for _, ts, label in query_expected_labels(large_sample_dir, *label_spec)
        if ts < cutoff
    )
    predictions = [row[3:] for row in collect_tuples(model(spark, large_sample_dir))]
    log_loss = -fmean(
        math.log(probability if label else 1 - probability)
        for label, probability in predictions
    )
    baseline_log_loss = -fmean(
        math.log(base_rate if label else 1 - base_rate) for label, _ in predictions
    )
    assert log_loss < (1 - least_gain) * baseline_log_loss


@pytest.mark.parametrize("name", PROPENSITY_MODEL_CASES)
def test_all_holdout_events_are_labelled_and_scored(
    spark, awkward_dir, tiny_pieces, name
):
    model, cutoff, label_spec = PROPENSITY_MODEL_CASES[name]
    expected = [
        (event_id, label)
        for event_id, ts, label in query_expected_labels(awkward_dir, *label_spec)
        if ts >= cutoff
    ]
    predictions = collect_tuples(model(spark, awkward_dir))
    assert sorted(
        (event_id, label) for event_id, _, _, label, _ in predictions
    ) == sorted(expected)
    assert all(0 < probability < 1 for *_, probability in predictions)


def test_click_score_has_no_leakage_from_simultaneous_or_future_events(
    spark, sample_dir
):
    probe_ts = parse_utc("2025-03-16 12:00")
    past_events = [
        row for row in read_snapshot_rows(sample_dir, "events") if row["ts"] < probe_ts
    ]
    probe = past_events[0] | {
        "event_id": "probe",
        "event_type": "ad_impression",
        "ts": probe_ts,
    }
    simultaneous_events = [
        probe | {"event_id": f"a{i}", "event_type": event_type}
        for i, event_type in enumerate(["ad_impression", "ad_click"])
    ]
    future_events = [
        row for row in read_snapshot_rows(sample_dir, "events") if row["ts"] >= probe_ts
    ]

    def score_probe(rows: list[dict]):
        predictions_df = propensity.predict_click_probabilities(
            make_df(spark, rows), models.CLICK_CUTOFF
        )
        return predictions_df.where("event_id = 'probe'").first()

    with_past_only = score_probe([*past_events, probe])
    with_all_events = score_probe(
        [*past_events, probe, *simultaneous_events, *future_events]
    )
    assert (with_past_only.clicked, with_all_events.clicked) == (False, True)
    assert with_past_only.probability == pytest.approx(
        with_all_events.probability, rel=1e-9
    )


def test_propensity_model_scores_with_minimal_training_data(spark):
    events_df = make_df(
        spark,
        [
            make_event("signup", "09:00"),
            make_event("signup", "11:00", campaign_id="unseen"),
        ],
    )
    assert propensity.predict_activation_probabilities(
        events_df, parse_utc("10:00")
    ).first().probability == pytest.approx(1 / 3)


def test_forecast_beats_per_pair_mean_baseline(spark, large_sample_dir):
    history = defaultdict(list)
    for row in read_snapshot_rows(large_sample_dir, "daily"):
        if row["day"] < models.FORECAST_FROM and row["clicks"] is not None:
            history[row["campaign_id"], row["channel"]].append(row["clicks"])
    rows = collect_tuples(models.daily_clicks_forecast(spark, large_sample_dir))
    assert Counter(row[:2] for row in rows) == {
        pair: 7 for pair, daily_clicks in history.items() if len(daily_clicks) >= 7
    }
    eval_rows = [
        (fmean(history[campaign, channel]), predicted, actual)
        for campaign, channel, _, predicted, actual in rows
        if actual is not None
    ]
    total_abs_error = sum(abs(predicted - actual) for _, predicted, actual in eval_rows)
    assert total_abs_error < 0.6 * sum(
        abs(mean - actual) for mean, _, actual in eval_rows
    )


def test_forecast_skips_missing_days_and_has_no_leakage_from_horizon(spark):
    forecast_start = date(2025, 3, 3)

    def make_daily_rows(campaign_id: str, clicks_by_offset: dict) -> list[dict]:
        base_row = make_measures(0, 0, campaign_id=campaign_id)
        return [
            base_row
            | {"day": forecast_start + timedelta(days=offset), "clicks": clicks}
            for offset, clicks in clicks_by_offset.items()
        ]

    rows = make_daily_rows(
        "gappy", dict.fromkeys(range(-42, 0, 3), 50) | {-1: None, 0: 10**9}
    )
    rows += make_daily_rows(
        "idle", dict.fromkeys(range(-90_000, -89_990), 0)
    ) + make_daily_rows("new", dict.fromkeys(range(-6, 3), 5))
    forecasts = collect_tuples(
        forecast.forecast_clicks(make_df(spark, rows, schemas.DAILY), forecast_start)
    )
    assert {
        (campaign, round(clicks, 6)) for campaign, _, _, clicks, _ in forecasts
    } == {("gappy", 50), ("idle", 0)}
    assert [actual for *_, actual in forecasts if actual is not None] == [10**9]


@pytest.mark.parametrize("snapshot", ["large_sample_dir", "awkward_dir"])
def test_segments_are_compact_and_assign_pairs_to_nearest_centroid(
    spark, request, snapshot
):
    segments_pdf = models.campaign_segments(
        spark, request.getfixturevalue(snapshot)
    ).toPandas()
    rates = segments_pdf[["ctr", "click_to_signup", "signup_to_activation"]]
    features = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean()
    assigned_sq_dist = (
        (features - centroids.loc[segments_pdf.segment].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert set(segments_pdf.segment) == set(range(5))
    assert (
        assigned_sq_dist <= nearest_sq_dist + 1e-9
    ).mean() >= 0.99 and assigned_sq_dist.sum() <= 0.5 * (features**2).sum().sum()


@pytest.mark.parametrize(
    ("clicks", "expected"), [([1], 1), ([1, 1, 1], 1), ([1, 1, 5], 2)]
)
def test_clustering_handles_fewer_distinct_points_than_segments(
    spark, clicks, expected
):
    rows = [
        make_measures(n, 10, campaign_id=str(i), day=date(2025, 1, 1))
        for i, n in enumerate(clicks)
    ]
    segment_ids = [
        row["segment"]
        for row in collect_dicts(
            segments.cluster_funnel_segments(make_df(spark, rows, schemas.DAILY))
        )
    ]
    assert len(segment_ids) == len(clicks) and len(set(segment_ids)) == expected


def test_detects_anomalies_despite_daily_and_weekly_seasonality(spark):
    rng, rows = np.random.default_rng(0), []
    for offset in range(24 * 28):
        hour = parse_utc("10:00") + timedelta(hours=offset)
        impressions = int(
            rng.poisson(
                (4000 if 8 <= hour.hour < 20 else 400)
                * (0.4 if hour.weekday() > 4 else 1)
            )
        )
        rows.append(
            make_hourly_row(offset, int(rng.binomial(impressions, 0.05)), impressions)
        )
    night_offset = 24 * 5 + 17
    noon_offset = 24 * 7 + 2
    rows[night_offset] = make_hourly_row(night_offset, 20, 4000, ctr=0.05)
    rows[noon_offset] = rows[noon_offset] | {"ctr": 0.01}
    rows[noon_offset + 24] = rows[noon_offset + 24] | {"cost": Decimal(2000)}
    rows[0] = rows[0] | dict.fromkeys(["impressions", "clicks", "signups"])
    rows.append(make_hourly_row(0, 3, 0, campaign_id="seen once", cost=Decimal(-5)))
    scores = collect_dicts(
        anomalies.score_anomalies(make_df(spark, rows, schemas.HOURLY))
    )
    assert len(scores) == len(rows) and all(
        math.isfinite(row["anomaly_score"]) for row in scores
    )
    assert {
        row["hour"]: row["main_measure"] for row in scores if row["is_anomaly"]
    } == {
        rows[night_offset]["hour"]: "impressions",
        rows[noon_offset]["hour"]: "ctr",
        rows[noon_offset + 24]["hour"]: "cost",
    }


def test_ctr_z_score_does_not_saturate_for_rates_above_one(spark):
    rows = [
        make_hourly_row(offset, {100: 100, 200: 5000}.get(offset, 5), 100)
        for offset in range(24 * 21)
    ]
    z_scores = dict(
        collect_tuples(
            anomalies.score_anomalies(make_df(spark, rows, schemas.HOURLY)).select(
                "hour", "ctr_z"
            )
        )
    )
    assert z_scores[rows[200]["hour"]] > 2 * z_scores[rows[100]["hour"]] > 0


def test_each_hourly_row_gets_one_finite_anomaly_score(spark, data_dir):
    scores = collect_tuples(
        models.learned_anomaly_scores(spark, data_dir).select(
            *schemas.PAIR_HOUR_KEY, "anomaly_score"
        )
    )
    expected_keys = [
        tuple(row[name] for name in schemas.PAIR_HOUR_KEY)
        for row in read_snapshot_rows(data_dir, "hourly")
    ]
    assert sorted(row[:3] for row in scores) == sorted(expected_keys)
    assert all(0 <= score < math.inf for *_, score in scores)


def make_spend_history(campaign_id: str, scale: float, elasticity: float) -> list[dict]:
    rng = Random(0)
    spend_by_day = {
        date(2025, 1, 1) - timedelta(days=days_ago): rng.choice([300, 1000, 3000])
        for days_ago in range(1, 200)
    }
    base_row = make_measures(0, 0, campaign_id=campaign_id)
    return [
        base_row
        | {
            "day": day,
            "total_cost": Decimal(spend),
            "activations": round(scale * spend**elasticity),
        }
        for day, spend in spend_by_day.items()
    ]


def test_budget_reallocation_equalizes_marginal_returns(spark):
    daily_df = make_df(
        spark,
        make_spend_history("flat", 400, 0.3) + make_spend_history("steep", 12, 0.7),
        schemas.DAILY,
    )
    flat, steep = (
        budget.reallocate_budget(daily_df, date(2025, 1, 1))
        .orderBy("campaign_id")
        .collect()
    )
    assert (flat.elasticity, steep.elasticity) == pytest.approx((0.3, 0.7), abs=0.01)
    assert steep.proposed_spend - steep.current_spend == pytest.approx(
        flat.current_spend - flat.proposed_spend
    )
    marginal_returns = [
        row.elasticity * row.expected_activations / row.proposed_spend
        for row in (flat, steep)
    ]
    assert (
        marginal_returns[0] == pytest.approx(marginal_returns[1])
        and steep.proposed_spend > flat.proposed_spend
    )


def test_surplus_budget_is_not_reallocated_when_converting_pairs_are_capped(spark):
    rows = [
        row
        for name, scale in zip("abcde", [10, 0, 0, 0, 0])
        for row in make_spend_history(name, scale, 0.5)
    ]
    allocations = (
        budget.reallocate_budget(make_df(spark, rows, schemas.DAILY), date(2025, 1, 1))
        .orderBy("campaign_id")
        .collect()
    )
    assert [
        row.proposed_spend / row.current_spend for row in allocations
    ] == pytest.approx([1.5, *[0.875] * 4])


def test_trials_recover_elasticities_from_small_counts_and_pool_them_for_untested_pairs(
    spark,
):
    rng = np.random.default_rng(0)
    true_elasticities = {"flat": 0.25, "steep": 0.65}
    cancelled_trial = {"budget": Decimal(250), "spend": Decimal(0), "activations": 0}
    rows = [
        {"campaign_id": name, "channel": "search", "day": date(2024, 12, 1)} | outcome
        for name, elasticity in true_elasticities.items()
        for spend in np.round(100 * 2.5 ** rng.uniform(-1, 1, 5000))
        for activations in [int(rng.poisson(1.5 * (spend / 100) ** elasticity))]
        for outcome in [
            cancelled_trial,
            {
                "budget": Decimal(spend),
                "spend": Decimal(spend),
                "activations": activations,
            },
        ]
    ]
    daily_df = make_df(
        spark,
        [
            row
            for name in [*true_elasticities, "untried"]
            for row in make_spend_history(name, 1, 1.0)
        ],
        schemas.DAILY,
    )
    allocations_df = budget.reallocate_budget(
        daily_df, date(2025, 1, 1), trials=make_df(spark, rows, schemas.BUDGET_TRIAL)
    )
    assert dict(
        collect_tuples(allocations_df.select("campaign_id", "elasticity"))
    ) == pytest.approx(true_elasticities | {"untried": 0.45}, abs=0.05)


@pytest.mark.parametrize(
    "query", [models.budget_reallocation, models.budget_from_trials]
)
def test_reallocation_preserves_total_respects_bounds_and_increases_activations(
    spark, data_dir, query
):
    allocations_pdf = query(spark, data_dir).toPandas()
    assert allocations_pdf.proposed_spend.sum() == pytest.approx(
        allocations_pdf.current_spend.sum(), rel=1e-9
    )
    assert (
        (allocations_pdf.proposed_spend / allocations_pdf.current_spend)
        .between(0.5 - 1e-9, 1.5 + 1e-9)
        .all()
    )
    assert (
        allocations_pdf.expected_activations.sum()
        > allocations_pdf.current_activations.sum()
    )
