"""Run jobs over the run table and the documents each run picked up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import runs as run_ops
from orderlens.sources.tables import read_table


def next_run_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number the next run gets."""
    return run_ops.next_run_id(read_table(spark, base_dir, "runs"))


def run_elapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real elapsed seconds of each run, and whether it died or was stopped."""
    return run_ops.run_elapsed(read_table(spark, base_dir, "runs"))


def decode_failures_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of undecodable documents per processing run."""
    return run_ops.decode_failures_by_run(read_table(spark, base_dir, "order_docs"))


def inbox_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each run's documents waited in the inbox."""
    return run_ops.inbox_arrival_lag(read_table(spark, base_dir, "order_docs"), read_table(spark, base_dir, "runs"))


# Expected-result SQL (DuckDB dialect) stating what the jobs above return; tables
# are views named like the stored tables.
RUN_ELAPSED_SQL = """
SELECT run_id, routine,
       CAST(floor(date_diff('microsecond', started_at, finished_at) / 1000000.0) AS BIGINT) AS elapsed_seconds,
       finished_at IS NULL AS died,
       stopped
FROM runs
"""

DECODE_FAILURES_BY_RUN_SQL = """
SELECT run_id,
       count(*) AS documents,
       count(*) FILTER (WHERE text IS NULL) AS undecodable,
       CAST(count(*) FILTER (WHERE text IS NULL) AS DOUBLE) / count(*) AS share
FROM order_docs
WHERE run_id IS NOT NULL
GROUP BY run_id
"""

NEXT_RUN_ID_SQL = "SELECT CAST(coalesce(max(run_id), 0) + 1 AS BIGINT) AS next_run_id FROM runs"

INBOX_ARRIVAL_LAG_SQL = """
WITH j AS (
  SELECT d.run_id, d.received_at,
         CAST(floor(date_diff('microsecond', d.received_at, r.started_at) / 60000000.0) AS BIGINT) AS lag
  FROM order_docs d JOIN runs r ON d.run_id = r.run_id
)
SELECT run_id, count(*) AS documents, min(received_at) AS min_received_at, max(received_at) AS max_received_at,
       max(lag) AS max_lag_minutes, count(*) FILTER (WHERE lag > 10080) AS late
FROM j GROUP BY run_id
"""
