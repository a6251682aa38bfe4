"""trendlens: time-windowed analytics on behaviour events and text streams, on Spark.

The library answers questions such as "which items were viewed most in the past hour,
refreshed every five minutes?" and "how often did each word occur in each five-second
interval?" with composable DataFrame operators. Every operator is a plain function from
DataFrame to DataFrame built on Spark SQL expressions, so Catalyst plans it, and the same
operators serve batch tables and Structured Streaming.

Packages:

- ``sources``: explicit-schema readers for the behaviour table, the raw behaviour CSV
  feed (strict parse with a quarantine side output) and text lines; result sinks.
- ``functions``: column expressions: event time, window ends, tokenising, the text
  leaderboard.
- ``operators``: windowed aggregation, per-window ranking, de-duplication, sketches.
- ``plans``: the batch jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: the streaming jobs over landed files, with checkpoints, watermarks,
  idempotent sinks and the end-of-stream flush.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
