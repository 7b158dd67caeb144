"""A lease-based exclusive write lock on a directory, shared across threads, processes and machines.

A writer first creates its own lease directory and then checks for other leases. If two writers race, at least one
sees the other and backs off. A lease expires unless its heartbeat is renewed, so a crashed writer blocks the others
only until the TTL elapses. Heartbeats are compared using file system timestamps.
"""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from adfunnel.files import Location, OwnFolder

logger = logging.getLogger(__name__)

LEASE_DIR = "_leases"
HEARTBEAT_FILE = "alive"
LEASE_TTL_CONF = "spark.adfunnel.leaseSeconds"
DEFAULT_LEASE_TTL_SECONDS = 120
RENEWALS_PER_TTL = 8
MAX_BACKOFF_SECONDS = 0.5


class LeaseLostError(RuntimeError):
    """The lease expired while the writer was stalled, so another writer may have acquired it. Rerun the job."""


class Lease:
    """A writer's lease, renewed by a background heartbeat thread until it is released or expires."""

    def __init__(self, folder: Location):
        self._all = folder / LEASE_DIR
        self._expiry = float(
            folder.spark.conf.get(LEASE_TTL_CONF, str(DEFAULT_LEASE_TTL_SECONDS))
        )
        self._own = OwnFolder.create(self._all, "writer")
        self._withdrawn = threading.Event()
        self._renew()
        self._renewer = threading.Thread(target=self._keep_alive, daemon=True)
        self._renewer.start()

    def is_alone(self) -> bool:
        mtimes = {
            path.split("/")[-2]: ts
            for path, ts in self._all.modification_times(f"*/{HEARTBEAT_FILE}").items()
        }
        now = mtimes.pop(self._own.name)
        return all(now - ts > 1000 * self._expiry for ts in mtimes.values())

    def confirm(self) -> None:
        if self._has_lapsed():
            raise LeaseLostError(f"the lease {self._own.path} was not renewed in time")

    def withdraw(self) -> None:
        self._withdrawn.set()
        self._renewer.join()
        self._own.remove()

    def _has_lapsed(self) -> bool:
        return time.monotonic() - self._renewed_at >= self._expiry

    def _renew(self) -> None:
        started_at = time.monotonic()
        (self._own / HEARTBEAT_FILE).write_bytes(b"")
        self._renewed_at = started_at

    def _keep_alive(self) -> None:
        while (
            not self._withdrawn.wait(self._expiry / RENEWALS_PER_TTL)
            and not self._has_lapsed()
        ):
            self._renew()


_held_leases: dict[tuple[int, str], Lease] = {}


def holds_lease(folder: Location) -> bool:
    """Return whether the current thread holds the lease on ``folder``."""
    return (threading.get_ident(), folder.path) in _held_leases


@contextmanager
def leased(folder: Location) -> Iterator[None]:
    """Wait to acquire the lease on ``folder`` and hold it for the ``with`` block. Reentrant within a thread."""
    lease_key = (threading.get_ident(), folder.path)
    if lease_key in _held_leases:
        _held_leases[lease_key].confirm()
        yield
        return
    while not (lease := Lease(folder)).is_alone():
        lease.withdraw()
        logger.debug("Waiting for another writer of %s", folder.path)
        time.sleep(random.uniform(0, MAX_BACKOFF_SECONDS))
    _held_leases[lease_key] = lease
    try:
        yield
        lease.confirm()
    finally:
        _held_leases.pop(lease_key).withdraw()
