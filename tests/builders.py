"""Factories for small test rows and tables."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adfunnel import schemas
from adfunnel.queries.snapshot import TABLE_NAMES

SNAPSHOT_SCHEMAS = {
    "events": schemas.EVENT,
    "single_posts": schemas.POST,
    "batch_posts": schemas.POST,
    "feed": schemas.DELIVERY,
    "hourly": schemas.HOURLY,
    "daily": schemas.DAILY,
    "alerts": schemas.ALERT,
    "kpi_requests": schemas.KPI_REQUEST,
    "trials": schemas.BUDGET_TRIAL,
}

_id_counter = count()


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2025-01-01 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-01-01 {text}"
    ).replace(tzinfo=timezone.utc)


def _to_timestamp(value: str | datetime | None) -> datetime | None:
    return parse_utc(value) if isinstance(value, str) else value


def make_event(
    event_type: str | None = "ad_impression",
    ts: str | datetime | None = "10:00",
    **fields,
) -> dict:
    row = {
        "event_id": f"e{next(_id_counter):07}",
        "user_id": "u",
        "campaign_id": "A",
        "channel": "search",
        "cost": 0,
    }
    row |= {"event_type": event_type, "ts": _to_timestamp(ts), **fields}
    return row | {"cost": None if row["cost"] is None else Decimal(row["cost"])}


def make_delivery(
    received_at: str | datetime, event: dict, batch_id: int | None = None, pos: int = 0
) -> dict:
    batch_id = next(_id_counter) if batch_id is None else batch_id
    return {
        **event,
        "batch_id": batch_id,
        "pos": pos,
        "received_at": _to_timestamp(received_at),
    }


def make_post(
    body: str | None, request_id: int = 1, received_at: str | datetime = "12:00"
) -> dict:
    return {
        "request_id": request_id,
        "received_at": _to_timestamp(received_at),
        "body": body,
    }


def make_measures(clicks: int, impressions: int, **fields) -> dict:
    row = {
        "campaign_id": "A",
        "channel": "search",
        "impressions": impressions,
        "clicks": clicks,
    }
    row |= {
        "signups": 0,
        "activations": 0,
        "cost": Decimal(clicks),
        "total_cost": Decimal(clicks),
    }
    row |= {
        "ctr": clicks / impressions if impressions else 0.0,
        "click_to_signup": 0.0,
        "signup_to_activation": 0.0,
    }
    return row | fields


def make_hourly_row(
    hours_after_ten: int, clicks: int, impressions: int, **fields
) -> dict:
    return make_measures(
        clicks,
        impressions,
        hour=parse_utc("10:00") + timedelta(hours=hours_after_ten),
        **fields,
    )


def alert(hours_after_ten: int, **fields) -> dict:
    hour = parse_utc("10:00") + timedelta(hours=hours_after_ten)
    row = {
        "alert_id": f"a{next(_id_counter)}",
        "triggered_at": hour + timedelta(hours=1),
        "hour": hour,
    }
    row |= {
        "campaign_id": "A",
        "channel": "search",
        "metric": "ctr_drop",
        "message": "",
        "resolved_at": None,
    }
    return (
        row
        | {"current_value": 0.01, "baseline_value": 0.1, "threshold_value": 0.3}
        | fields
    )


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.EVENT
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(
    path: Path, rows: Iterable[dict], schema: StructType = schemas.EVENT
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_snapshot(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a snapshot and return its path. Omitted tables are written empty."""
    for table, schema in SNAPSHOT_SCHEMAS.items():
        write_rows(
            output_dir / f"{TABLE_NAMES[table]}.parquet", tables.get(table, []), schema
        )
    return str(output_dir)


def read_snapshot_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{TABLE_NAMES[table]}.parquet").to_pylist()
