"""staylens: Spark jobs over monthly snapshots of short-term-rental listings and calendars.

City and snapshot are columns, never loops: every job runs over all cities and
snapshots at once and lets Spark partition the work.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
