"""viewrank: clickstream ranking on Spark.

Turns archived or live message-topic records (shop behaviour events and web
access-log lines) into typed tables, counts views over sliding event-time
windows, ranks the most viewed items and pages per window, audits how late
events affect those windows, and delivers rankings as rows, text reports or
leaderboard tables.
"""

__all__ = ["session"]
