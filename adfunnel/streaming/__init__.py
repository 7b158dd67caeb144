"""Structured Streaming jobs.

``ingest`` and ``dashboard`` write the event log. ``intake`` validates and deduplicates the raw delivery feed into a
directory shared by the metric, alert and conversion streams. All three modules build on ``arrivals``.

Every ``start_*`` function returns a running query that resumes from its checkpoint. Without an ``interval``, it
processes the available data and stops; with one, such as "2 seconds", it keeps running.
"""
