"""Registry of all snapshot queries, keyed by name."""

import inspect

from adfunnel.queries import (
    alerts,
    estimates,
    ingest,
    models,
    reports,
    rollups,
    streams,
    users,
)

QUERIES = {
    name: function
    for module in (ingest, rollups, reports, alerts, users, streams, estimates, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
