"""Test JSON request validation. The invalid request bodies are synthetic."""

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from adfunnel import schemas
from adfunnel.functions.funnel import STAGES
from adfunnel.operators import requests
from tests.builders import parse_utc, make_df, make_post
from tests.compare import collect_dicts, collect_tuples

VALID_JSON_FIELDS = {
    "event_id": '"e1"',
    "ts": '"2025-01-01T10:00:00Z"',
    "event_type": '"ad_click"',
    "user_id": '"u"',
    "campaign_id": '"A"',
    "channel": '"search"',
}

# Each case is (field, raw JSON value, expected parsed value).
ACCEPTED_CASES = [
    ("ts", '"2025-01-01T12:30:00+02:00"', parse_utc("10:30")),
    ("ts", '"2025-01-01T00:30:00-23:15"', parse_utc("23:45")),
    ("ts", '"2025-01-01T10:30:00"', parse_utc("10:30")),
    ("ts", '"2025-01-01T10:30:00.99999999999Z"', parse_utc("10:30:00.999999")),
    ("ts", '"2024-02-29T00:00:00.5"', parse_utc("2024-02-29 00:00:00.5")),
    ("ts", '"0001-01-01T00:00:00Z"', parse_utc("0001-01-01")),
    ("ts", '"9999-12-31T23:59:59.999999"', parse_utc("9999-12-31 23:59:59.999999")),
    ("ts", "1735725600", parse_utc("10:00")),
    ("ts", "1735725600.9999999", parse_utc("10:00:00.999999")),
    ("ts", "1735725600123.4569", parse_utc("10:00:00.123456")),
    ("ts", "1.7357256e9", parse_utc("10:00")),
    ("ts", "20000000000", parse_utc("2603-10-11 11:33:20")),
    ("ts", "-20000000000", parse_utc("1336-03-23 12:26:40")),
    ("ts", "-20000000001", parse_utc("1969-05-14 12:26:39.999")),
    ("ts", "20000000001", parse_utc("1970-08-20 11:33:20.001")),
    ("ts", "0", parse_utc("1970-01-01")),
    ("ts", "-1.5", parse_utc("1969-12-31 23:59:58.5")),
    ("cost", None, Decimal(0)),
    ("cost", "-2", Decimal(-2)),
    ("cost", '"1.5"', Decimal("1.5")),
    ("cost", '"+.5e1"', Decimal(5)),
    ("cost", "0.0000005", Decimal("0.000001")),
    ("cost", "-25e-7", Decimal("-0.000003")),
    ("cost", "0.000000499999999999999999", Decimal(0)),
    ("cost", "1e-300", Decimal(0)),
    ("cost", "999999999999.9999994", Decimal("999999999999.999999")),
    ("campaign_id", '""', ""),
    ("campaign_id", r'" café \"🌱\"\n"', ' café "🌱"\n'),
    ("user_id", '"17"', "17"),
    ("user_id", '"null"', "null"),
]

# Raw JSON values that fail validation, keyed by field.
INVALID_VALUES_BY_FIELD = {
    "ts": [
        *(
            '"soon"',
            '"2025"',
            '"2025-01-01"',
            '"2025-01-01 10:00:00"',
            '"2025-01-01T10:00"',
            '"1735725600"',
        ),
        *(
            '"2025-02-29T10:00:00"',
            '"2025-01-01T24:00:00"',
            '"2025-01-01T10:00:60"',
            '"0000-12-31T23:00:00-02:00"',
        ),
        *(
            '"2025-01-01T10:00:00+24:00"',
            '"2025-01-01T10:00:00+0200"',
            r'"2025-01-01T10:00:00Z\n"',
        ),
        *('"9999-12-31T23:00:00-02:00"', "true", "1e15", "1e400", "-1e14", "[1]"),
    ],
    "cost": [
        '"abc"',
        '"NaN"',
        '"Infinity"',
        '""',
        '"0,75"',
        '"١٢"',
        '"1e999999999"',
        "true",
        "[1]",
        "1e12",
        "1e400",
    ],
    "event_type": [
        '"Signup"',
        '"purchase"',
        r'"signup\n"',
        '" signup"',
        '["signup"]',
        "1",
    ],
    "user_id": ["17", "1.5", "true", '["u"]', '{"id": "u"}'],
}
REJECTED_CASES = [
    *(
        (field, raw, "invalid")
        for field, raw_values in INVALID_VALUES_BY_FIELD.items()
        for raw in raw_values
    ),
    *((field, "null", "null") for field in schemas.EVENT.names),
    *((field, None, "missing") for field in VALID_JSON_FIELDS),
    ("cost", "999999999999.9999995", "invalid"),
]


def make_request_body(**overrides: str | None) -> str:
    fields = {
        name: raw
        for name, raw in (VALID_JSON_FIELDS | overrides).items()
        if raw is not None
    }
    return "{" + ", ".join(f'"{name}": {raw}' for name, raw in fields.items()) + "}"


def make_posts_df(spark, bodies):
    return make_df(
        spark,
        [make_post(body, request_id) for request_id, body in enumerate(bodies)],
        schemas.POST,
    )


def test_accepted_formats_parse_to_typed_values(spark):
    checked_df = requests.check_single_posts(
        make_posts_df(
            spark,
            [make_request_body(**{field: raw}) for field, raw, _ in ACCEPTED_CASES],
        )
    )
    events = {
        row["request_id"]: row
        for row in collect_dicts(requests.extract_accepted_events(checked_df))
    }
    actual = [
        (field, raw, events.get(request_id, {}).get(field))
        for request_id, (field, raw, _) in enumerate(ACCEPTED_CASES)
    ]
    assert actual == ACCEPTED_CASES


def test_validation_errors_report_field_and_reason(spark):
    checked_df = requests.check_single_posts(
        make_posts_df(
            spark,
            [make_request_body(**{field: raw}) for field, raw, _ in REJECTED_CASES],
        )
    )
    errors = sorted(
        collect_tuples(
            requests.explode_validation_errors(
                requests.get_rejected_requests(checked_df)
            )
        )
    )
    assert [
        (field, REJECTED_CASES[request_id][1], reason)
        for request_id, _, field, reason in errors
    ] == REJECTED_CASES
    assert requests.extract_accepted_events(checked_df).isEmpty()


def test_reports_all_validation_errors_for_a_request(spark):
    checked_df = requests.check_single_posts(
        make_posts_df(
            spark,
            [make_request_body(user_id=None, User_ID='"u"', ts="null", cost='"x"')],
        )
    )
    errors = collect_tuples(
        requests.explode_validation_errors(
            requests.get_rejected_requests(checked_df)
        ).select("field", "reason")
    )
    assert errors == [("ts", "null"), ("user_id", "missing"), ("cost", "invalid")]


def test_body_must_be_exactly_one_json_object(spark):
    valid_body = make_request_body()
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        valid_body[:-1],
        valid_body + " x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        valid_body + "]",
    ]
    bodies += [
        f"[{valid_body}]",
        json.dumps(valid_body),
        valid_body.replace('"', "'"),
        make_request_body(cost="NaN"),
        valid_body[:-1] + ",}",
        valid_body + ",1]",
    ]
    errors_df = requests.explode_validation_errors(
        requests.get_rejected_requests(
            requests.check_single_posts(make_posts_df(spark, bodies))
        )
    )
    assert sorted(collect_tuples(errors_df)) == [
        (request_id, -1, "body", "malformed") for request_id in range(len(bodies))
    ]


def test_ignores_unknown_fields_and_uses_last_duplicate_key(spark):
    body = (
        "\n "
        + make_request_body(Cost='"x"', context='{"cost": 9, "cost": null}', cost="1")[
            :-1
        ]
        + ', "cost": 2}\r\n'
    )
    (event,) = collect_dicts(
        requests.extract_accepted_events(
            requests.check_single_posts(make_posts_df(spark, [body]))
        )
    )
    assert event["cost"] == 2


def reference_parse_event(body: str) -> tuple | None:
    """Parse a request body into a typed event using the standard library, or return None if it is invalid."""
    try:
        payload = json.loads(body, parse_float=Decimal, parse_int=Decimal)
        ts = payload["ts"]
        cost = Decimal(payload.get("cost", 0)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        if isinstance(ts, Decimal):
            event_time = parse_utc("1970-01-01") + timedelta(
                microseconds=int(ts * (1000 if abs(ts) > 2e10 else 1_000_000))
            )
        else:
            iso_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
            event_time = datetime.fromisoformat(re.fullmatch(iso_pattern, ts)[0])
            event_time = (
                event_time.astimezone(timezone.utc)
                if event_time.tzinfo
                else event_time.replace(tzinfo=timezone.utc)
            )
        event_id, *string_values = (
            payload[name]
            for name in ("event_id", "event_type", "user_id", "campaign_id", "channel")
        )
    except (ValueError, KeyError, TypeError, ArithmeticError):
        return None
    is_valid = (
        all(isinstance(value, str) for value in (event_id, *string_values))
        and string_values[0] in STAGES
        and abs(cost) < 1e12
    )
    return (event_id, event_time, *string_values, cost) if is_valid else None


def test_fuzzed_bodies_match_reference_parser(spark):
    rng, bodies = Random(0), []
    valid_values_by_field = {
        name: [raw for field, raw, _ in ACCEPTED_CASES if field == name]
        for name in ("ts", "cost")
    }
    for _ in range(30_000):
        body = make_request_body(
            **{
                name: rng.choice(raw_values)
                for name, raw_values in valid_values_by_field.items()
            }
        )
        position = rng.randrange(len(body) + 1)
        mutation = rng.choice(["", *'019.-+e:,"\\[]{} \n\tTZ'])
        bodies.append(body[:position] + mutation + body[position + rng.randrange(2) :])
    accepted_df = requests.extract_accepted_events(
        requests.check_single_posts(make_posts_df(spark, bodies))
    )
    events_by_body = {
        bodies[request_id]: tuple(event)
        for request_id, *event in collect_tuples(
            accepted_df.drop("kind", "received_at", "pos")
        )
    }
    assert len(events_by_body) > 1000
    assert [
        (body, events_by_body.get(body))
        for body in bodies
        if events_by_body.get(body) != reference_parse_event(body)
    ] == []


@pytest.fixture(scope="module")
def checked_batches(spark):
    duplicate_batch = f"[{make_request_body(cost='1')}, {make_request_body(cost='2')}]"
    valid_element = make_request_body(event_id='"e2"')
    invalid_batch = f"[{valid_element}, null, [], {make_request_body(ts=None)}, {json.dumps(make_request_body())}]"
    return requests.check_batch_posts(
        make_posts_df(
            spark,
            [
                duplicate_batch,
                invalid_batch,
                "[]",
                make_request_body(),
                duplicate_batch + "]",
                '"[]"',
            ],
        )
    )


def test_receipts_count_submitted_events(checked_batches):
    assert sorted(
        collect_tuples(requests.receipts(checked_batches).drop("received_at"))
    ) == [
        (0, True, 2, 0, 2),
        (1, False, 5, 4, 0),
        (2, True, 0, 0, 0),
        (3, False, None, None, 0),
        (4, False, None, None, 0),
        (5, False, None, None, 0),
    ]


def test_invalid_element_rejects_batch_and_deduplication_keeps_first_event(
    checked_batches,
):
    events_df = requests.deduplicate_accepted_events(
        requests.extract_accepted_events(checked_batches)
    )
    assert collect_tuples(events_df.select("event_id", "cost")) == [("e1", 1)]


def test_batch_elements_are_classified_independently(checked_batches):
    elements_df = requests.classify_batch_elements(checked_batches).filter(
        "request_id BETWEEN 1 AND 3"
    )
    assert sorted(
        collect_tuples(elements_df.select("request_id", "pos", "status", "event_id"))
    ) == [
        (1, 0, "valid", "e2"),
        *((1, pos, "invalid", None) for pos in range(1, 5)),
        (2, -1, "empty", None),
        (3, -1, "malformed", None),
    ]


def test_deduplication_prefers_single_request_over_batch_with_same_arrival_time(spark):
    single_df = requests.check_single_posts(
        make_df(spark, [make_post(make_request_body(cost="1"), 9)], schemas.POST)
    )
    batch_df = requests.check_batch_posts(
        make_df(spark, [make_post(f"[{make_request_body(cost='2')}]", 1)], schemas.POST)
    )
    assert (
        requests.deduplicate_accepted_events(
            requests.extract_accepted_events(batch_df.unionByName(single_df))
        )
        .first()
        .cost
        == 1
    )
