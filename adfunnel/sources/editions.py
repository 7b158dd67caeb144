"""Publish a set of exports atomically, so that readers never see a mix of versions.

An output directory has a fixed number of slots, reused round-robin. A new version overwrites the oldest slot and is
committed by writing its manifest last, with the next version number. The highest-numbered version is current.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from adfunnel.files import Location
from adfunnel.sources.exports import export_parquet
from adfunnel.sources.lease import leased

# Three slots let a reader finish reading its version even if the next one is published in the meantime.
NUM_VERSION_SLOTS = 3
MANIFEST_FILE = "_EDITION.json"


@dataclass(frozen=True)
class Edition:
    shelf: Location
    number: int
    as_of: datetime

    def write(self, name: str, df: DataFrame) -> None:
        export_parquet(df, self.shelf.path, name)

    def read(self, name: str) -> DataFrame:
        return self.shelf.spark.read.parquet((self.shelf / name).path)


def get_current_version(output: Location) -> Edition | None:
    versions = filter(
        None,
        (
            _read_manifest(_get_slot_dir(output, number))
            for number in range(NUM_VERSION_SLOTS)
        ),
    )
    return max(versions, key=lambda version: version.number, default=None)


@contextmanager
def next_edition(output: Location, as_of: datetime) -> Iterator[Edition]:
    """Yield the next version for writing and commit it if the block exits without an error."""
    with leased(output):
        current = get_current_version(output)
        number = current.number + 1 if current else 0
        version = Edition(_get_slot_dir(output, number), number, as_of)
        yield version
        (version.shelf / MANIFEST_FILE).write_bytes(
            json.dumps({"number": number, "as_of": as_of.isoformat()}).encode()
        )


def _get_slot_dir(output: Location, number: int) -> Location:
    return output / f"shelf-{number % NUM_VERSION_SLOTS}"


def _read_manifest(slot_dir: Location) -> Edition | None:
    """Return the version committed in a slot, or None if its manifest is missing or truncated."""
    content = (
        (slot_dir / MANIFEST_FILE).read_bytes()
        if (slot_dir / MANIFEST_FILE).exists()
        else b""
    )
    if not content.endswith(b"}"):
        return None
    manifest = json.loads(content)
    return Edition(
        slot_dir, manifest["number"], datetime.fromisoformat(manifest["as_of"])
    )
