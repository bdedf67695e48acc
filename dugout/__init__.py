"""dugout: baseball game analytics as Spark DataFrame jobs.

Landed schedule, box-score and weather payloads become season-partitioned tables;
trailing calendar windows, as-of joins and lookups turn them into one feature row
per game; Spark MLlib trains, gates and publishes a home-win model that scores a
day's games for a report.
"""

from dugout.session import build_session

__all__ = ["build_session"]
