"""Generate a small synthetic snapshot of edge cases that still satisfy the tables' data contracts.

Timestamps fall on a coarse grid, so ties and exact window boundaries are common. Keys are skewed: one user, one
event id and one batch each account for about a third of their table.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from adfunnel.functions.funnel import STAGES
from adfunnel.queries.snapshot import LAST_JOB_RUN_TIME, LOG_START_TIME, SNAPSHOT_TIME
from tests.builders import (
    parse_utc,
    make_delivery,
    make_event,
    make_measures,
    make_post,
    write_snapshot,
)

# The last two values sort differently by code point than by UTF-16 code unit.
CAMPAIGNS = [
    "cmp_evergreen_core",
    "cmp_evergreen_core ",
    "",
    'a "b"\\\n/%s',
    "café",
    "café",
    "～",
    "🌱",
]
CHANNELS = ["search", "Search", "", "a > b", "a", "b"]
EVENT_TYPES = [
    *STAGES,
    "ad_impression",
    "ad_impression",
    "ad_click",
    "page_view",
    "Signup",
]
COSTS = [None, "0", "0.25", "-1.5", "0.000001", "999999999999.999999"]
OUTLIER_TIMESTAMPS = [
    "0001-01-08",
    "1582-10-10",
    "1969-12-31 23:59:59.5",
    "1970-01-01",
    "2037-06-01 12:00",
    "9999-12-30",
]
EVENT_AGES_SECONDS = [
    0,
    30,
    60,
    90,
    600,
    1800,
    3600,
    4200,
    7800,
    21600,
    86400,
    90000,
    7 * 86400,
    7 * 86400 + 60,
]
ARRIVAL_DELAYS_MINUTES = [-120, 0, 0, 10, 55, 105, 115, 116, 1440, 1441, 5000]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "17",
    '{"event_id": "x"',
    "{'a': 1}",
    "[{}] x",
    "[1,]",
    "[]",
    "{}",
    "[[]]",
    "[null]",
]
INVALID_VALUES = [
    None,
    7,
    True,
    "",
    "soon",
    [],
    {"a": 1},
    "2025-02-30T00:00:00",
    "NaN",
    4e15,
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    events = [
        _random_event(rng, f"{rng.choice('ab～🌱')}{index}") for index in range(1500)
    ]
    known_ids = [row["event_id"] for row in events[:40]]
    return write_snapshot(
        output_dir,
        events=events,
        single_posts=_random_posts(rng, known_ids, batched=False),
        batch_posts=_random_posts(rng, known_ids, batched=True),
        feed=_random_feed(rng, events),
        hourly=_random_metrics(
            rng,
            "hour",
            [LOG_START_TIME + timedelta(hours=offset) for offset in range(-200, 190)],
        ),
        daily=_random_metrics(
            rng,
            "day",
            [date(2025, 2, 1) + timedelta(days=offset) for offset in range(45)],
        ),
        alerts=[_random_alert(rng, index) for index in range(300)],
        kpi_requests=[_random_kpi_request(rng, index) for index in range(120)],
    )


def _random_pair(rng: Random) -> dict:
    if rng.random() < 0.4:
        return {"campaign_id": CAMPAIGNS[0], "channel": CHANNELS[0]}
    return {"campaign_id": rng.choice(CAMPAIGNS), "channel": rng.choice(CHANNELS)}


def _random_event(rng: Random, event_id: str) -> dict:
    ts = SNAPSHOT_TIME - timedelta(
        seconds=rng.choice(EVENT_AGES_SECONDS),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    return make_event(
        rng.choice(EVENT_TYPES),
        parse_utc(rng.choice(OUTLIER_TIMESTAMPS)) if rng.random() < 0.03 else ts,
        event_id=event_id,
        user_id="" if rng.random() < 0.35 else f"u{rng.randrange(60)}",
        cost=rng.choice(COSTS),
        **_random_pair(rng),
    )


def _random_event_id(rng: Random, known_ids: list[str]) -> str:
    return rng.choice(
        [
            "resent",
            rng.choice(known_ids),
            f"n{rng.randrange(400)}",
            f"n{rng.randrange(900)}",
        ]
    )


def _random_feed(rng: Random, events: list[dict]) -> list[dict]:
    rows = [
        make_delivery(SNAPSHOT_TIME, row, 999, pos)
        for pos, row in enumerate(events[40:60])
    ]
    for pos in range(1200):
        batch_id = 0 if rng.random() < 0.35 else rng.randrange(1, 150)
        row = _random_event(
            rng, _random_event_id(rng, [row["event_id"] for row in events[:40]])
        )
        sent_at = row["ts"] if row["ts"].year == SNAPSHOT_TIME.year else SNAPSHOT_TIME
        row["event_type"] = rng.choice(EVENT_TYPES[:7])
        if batch_id % 7 == 1 and rng.random() < 0.4:
            row |= rng.choice(
                [{rng.choice(list(row)): None}, {"event_type": "signup "}]
            )
        received_at = min(
            sent_at + timedelta(minutes=rng.choice(ARRIVAL_DELAYS_MINUTES)),
            SNAPSHOT_TIME + timedelta(hours=1),
        )
        rows.append(make_delivery(received_at, row, batch_id, pos))
    return rows + rng.sample(rows, 60)


def _random_payload(rng: Random, known_ids: list[str], fault_rate: float) -> dict:
    row = _random_event(rng, _random_event_id(rng, known_ids))
    ts = row["ts"]
    ts_strings = [
        ts.isoformat(),
        ts.replace(tzinfo=None).isoformat(),
        f"{ts:%Y-%m-%dT%H:%M:%S}-08:30",
    ]
    row |= {
        "ts": rng.choice(
            [*ts_strings, int(ts.timestamp()) + 0.25, int(ts.timestamp()) * 1000]
        )
    }
    row |= {
        "event_type": rng.choice(STAGES),
        "cost": rng.choice([0, 1.5, "2.0000005", -3e-3, "1e2"]),
    }
    row |= {"context": {"cost": None}, "Channel": 1}
    if rng.random() < 0.2:
        del row["cost"]
    if rng.random() < fault_rate:
        row[rng.choice(list(row))] = rng.choice(INVALID_VALUES)
    if rng.random() < fault_rate / 3:
        del row[rng.choice(list(row))]
    return row


def _random_posts(rng: Random, known_ids: list[str], batched: bool) -> list[dict]:
    def random_body() -> list | dict:
        if batched:
            return [
                _random_payload(rng, known_ids, 0.05) for _ in range(rng.randrange(8))
            ]
        return _random_payload(rng, known_ids, 0.4)

    bodies = [
        *MALFORMED_BODIES,
        *(json.dumps(random_body(), indent=rng.choice([None, 1])) for _ in range(150)),
    ]
    rng.shuffle(bodies)
    return [
        make_post(body, request_id, SNAPSHOT_TIME - timedelta(hours=rng.randrange(9)))
        for request_id, body in enumerate(bodies)
    ]


def _random_metrics(rng: Random, period_column: str, periods: list) -> list[dict]:
    rows = []
    for campaign_id in CAMPAIGNS[:5]:
        for channel in CHANNELS[:3]:
            density = (
                0.9
                if (campaign_id, channel) == (CAMPAIGNS[0], CHANNELS[0])
                else rng.choice([0.02, 0.3, 0.8])
            )
            for period in (period for period in periods if rng.random() < density):
                row = make_measures(
                    rng.choice([0, 20, 21, 30, 70]),
                    rng.choice([0, 50, 1000, 1000, 1000]),
                )
                row |= {
                    "campaign_id": campaign_id,
                    "channel": channel,
                    period_column: period,
                }
                row |= {
                    "signups": rng.choice([0, 5, 10]),
                    "activations": rng.choice([0, 2, 4]),
                }
                row |= {
                    "click_to_signup": rng.choice([0, 0.1, 0.07]),
                    "signup_to_activation": rng.random(),
                }
                if rng.random() < 0.2:
                    row[
                        rng.choice(
                            [
                                "impressions",
                                "clicks",
                                "signups",
                                "activations",
                                "total_cost",
                            ]
                        )
                    ] = None
                rows.append(row)
    return rows


def _random_alert(rng: Random, index: int) -> dict:
    hour = LOG_START_TIME - timedelta(
        hours=rng.choice([1, 2, 3, 5, 6, 24, 25, 26, 100])
    )
    return {
        "alert_id": f"{rng.choice('ab～🌱')}{index}",
        "triggered_at": hour + timedelta(minutes=rng.choice([60, 75])),
        **_random_pair(rng),
        "hour": hour,
        "metric": rng.choice(["ctr_drop", "ctr_drop", "CTR_DROP"]),
        "current_value": rng.random() / 50,
        "baseline_value": rng.choice([0.0, -0.1, 0.03, 0.1, 1.9, 5.0]),
        "threshold_value": rng.choice([0.25, 0.3]),
        "message": "made up",
        "resolved_at": rng.choice([None, None, hour, SNAPSHOT_TIME]),
    }


def _random_kpi_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": LAST_JOB_RUN_TIME
        - timedelta(minutes=rng.choice([0, 10, 70, 1450, 3000])),
        "campaign_id": _random_pair(rng)["campaign_id"],
        "lookback_hours": rng.choice(
            [None, -(2**31), 0, 1, 2, 24, 168, 169, 2**31 - 1]
        ),
    }
