"""Governance jobs: audit log, lineage, access decisions, retention and pipeline SLA."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.functions.payload import utc_date
from risklake.operators import governance as G
from risklake.operators.assistant import TOPIC_ROUTES, route_topic
from risklake.operators.marts import insert_if_absent
from risklake.plans.common import card_records, silver, table
from risklake.plans.ingest import SILVER_CARD_TRANSACTIONS_SQL
from risklake.session import output_path
from risklake.sources.tables import read_table, retire_partitions, write_table

AS_OF = "2026-06-30"

LINEAGE_GRAPH_SQL = """
WITH e AS (SELECT DISTINCT source_dataset AS s, target_dataset AS t FROM job_runs),
n AS (SELECT s AS node FROM e UNION SELECT t FROM e)
SELECT node,
  coalesce((SELECT list_sort(list(DISTINCT t)) FROM e WHERE e.s = n.node), []::VARCHAR[]) AS outgoing,
  coalesce((SELECT list_sort(list(DISTINCT s)) FROM e WHERE e.t = n.node), []::VARCHAR[]) AS incoming
FROM n
"""

LINEAGE_IMPACT_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT source_dataset AS s, target_dataset AS t FROM job_runs),
n AS (SELECT s AS node FROM e UNION SELECT t FROM e),
r(node, reached, hops) AS (
  SELECT s, t, 1 FROM e
  UNION
  SELECT r.node, e.t, r.hops + 1 FROM r JOIN e ON e.s = r.reached WHERE r.hops < (SELECT count(*) FROM n)
),
best AS (SELECT node, reached, min(hops) AS hops FROM r GROUP BY ALL)
SELECT n.node, coalesce(list_sort(list(DISTINCT b.reached) FILTER (WHERE b.reached IS NOT NULL)), []::VARCHAR[])
         AS downstream,
       CAST(coalesce(max(b.hops), 0) AS INTEGER) AS hops
FROM n LEFT JOIN best b USING (node) GROUP BY n.node
"""

PIPELINE_SLA_SQL = """
WITH r AS (
  SELECT *, lower(trim(status)) AS st,
         (epoch_us(finished_at) - epoch_us(started_at)) / 60000000.0 AS minutes FROM job_runs),
m AS (SELECT *, coalesce(st = 'success' AND minutes <= sla_minutes, false) AS met FROM r),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_name
                                   ORDER BY started_at DESC, run_id DESC) AS rn FROM m) WHERE rn = 1)
SELECT l.job_name, l.st AS latest_status, CAST(floor(l.minutes) AS INTEGER) AS latest_duration_min,
       l.met AS latest_sla_met,
       (SELECT round(100.0 * count(*) FILTER (WHERE met) / nullif(count(finished_at), 0), 2)
        FROM m WHERE m.job_name = l.job_name) AS sla_percent
FROM latest l
UNION ALL
SELECT 'ALL', NULL, NULL, NULL, round(100.0 * count(*) FILTER (WHERE met) / nullif(count(finished_at), 0), 2)
FROM m
"""

AUDIT_EVENT_LOG_SQL = """
SELECT 'evt_' || substr(sha256('job_run:' || CAST(run_id AS VARCHAR)), 1, 32) AS event_id,
  'scheduler:' || job_name AS actor, job_name AS action, target_dataset AS dataset,
  lower(trim(status)) AS status, coalesce(finished_at, started_at) AS "timestamp",
  MAP {'run_id': CAST(run_id AS VARCHAR), 'source_dataset': source_dataset, 'triggered_by': triggered_by}
    AS metadata
FROM job_runs
"""


RETENTION_EXPIRY_SQL = f"""
SELECT 'bronze.card_transactions_raw' AS dataset, 730 AS retention_days,
  count(*) FILTER (WHERE d IS NULL OR d >= DATE '{AS_OF}' - 730) AS kept_rows,
  count(*) FILTER (WHERE d < DATE '{AS_OF}' - 730) AS expired_rows
FROM (SELECT CAST("timestamp" AS DATE) AS d FROM card_events WHERE topic = 'card.transactions.raw')
UNION ALL
SELECT 'silver.card_transactions', 365, count(*) FILTER (WHERE event_date IS NULL OR event_date >= DATE '{AS_OF}' - 365),
  count(*) FILTER (WHERE event_date < DATE '{AS_OF}' - 365) FROM ({SILVER_CARD_TRANSACTIONS_SQL})
UNION ALL
SELECT 'bronze.fraud_alerts_raw', 730, count(*) FILTER (WHERE d IS NULL OR d >= DATE '{AS_OF}' - 730),
  count(*) FILTER (WHERE d < DATE '{AS_OF}' - 730) FROM (SELECT CAST(event_ts AS DATE) AS d FROM fraud_alerts)
"""

ROLE_ACCESS_FILTER_SQL = f"""
WITH r AS (SELECT request_id, role, CASE {" ".join(f"WHEN contains(lower(question), '{k}') THEN '{d}'"
                                                    for k, d in TOPIC_ROUTES)} END AS dataset
           FROM assistant_requests WHERE request_type = 'chat'),
g AS (SELECT * FROM (VALUES {", ".join(f"('{role}', '{ds}')" for role, dss in G.ROLE_GRANTS.items() for ds in dss)})
      AS t(role, dataset))
SELECT request_id, role, dataset,
  EXISTS (SELECT 1 FROM g WHERE g.role = r.role AND g.dataset = r.dataset) AS allowed
FROM r
"""


def audit_event_log(spark: SparkSession, source_dir: str, audit_path: str | None = None) -> DataFrame:
    """Append job runs to the audit log, skipping event ids already present; export JSON Lines."""
    events = G.audit_events_from_runs(table(spark, source_dir, "job_runs"))
    path = audit_path or output_path(spark, "audit_events")
    try:
        existing = read_table(spark, path)
    except AnalysisException:  # no audit log yet
        existing = spark.createDataFrame([], events.schema)
    write_table(insert_if_absent(existing, events, ["event_id"]), path, mode="append")
    log = read_table(spark, path)
    log.write.mode("overwrite").json(f"{path}.jsonl")
    return log.select(*events.columns)


def lineage_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nodes of the lineage graph with their sorted outgoing and incoming neighbours."""
    return G.lineage_nodes(G.lineage_edges(table(spark, source_dir, "job_runs")))


def lineage_impact_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every dataset, everything downstream of it and the longest shortest path."""
    return G.impact_closure(G.lineage_edges(table(spark, source_dir, "job_runs")))


def chat_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "assistant_requests").where(F.col("request_type") == "chat")


def role_access_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Access decision for each chat request's routed dataset; served customer data is stripped."""
    requests = chat_requests(spark, source_dir).select(
        "request_id", "role", route_topic(F.col("question")).alias("dataset"))
    decisions = G.access_decisions(requests, G.grants_table(spark))
    served = G.without_denied_fields(table(spark, source_dir, "customer_profiles"))
    write_table(served, output_path(spark, "served_customer_profiles"))
    return decisions.select("request_id", "role", "dataset", "allowed")


def retention_expiry(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                     tables: dict[str, str] | None = None) -> DataFrame:
    """Take the expired partitions out of each dataset's table, and count kept and expired rows.

    ``tables`` names the stored table of each dataset; only their partition names are read, and dates
    within the retention period stay as they are.  Without it the tables are first built from the landed
    events.
    """
    columns = {"bronze.card_transactions_raw": "date", "silver.card_transactions": "event_date",
               "bronze.fraud_alerts_raw": "alert_date"}
    if tables is None:
        tables = {name: output_path(spark, name) for name in columns}
        alerts = table(spark, source_dir, "fraud_alerts")
        built = [card_records(spark, source_dir).withColumn("date", utc_date(F.col("timestamp"))), silver(spark, source_dir),
                 alerts.withColumn("alert_date", utc_date(F.col("event_ts")))]
        for (name, column), rows in zip(columns.items(), built):
            write_table(rows, tables[name], [column])
    out = None
    for name, path in tables.items():
        counts = G.retention_counts(name, read_table(spark, path), F.col(columns[name]).cast("date"), as_of).checkpoint()
        retire_partitions(spark, path, columns[name], date.fromisoformat(as_of) - timedelta(days=G.retention_days(name)))
        out = counts if out is None else out.unionByName(counts)
    return out


def pipeline_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest run status, duration and SLA result per job, and SLA shares."""
    return G.pipeline_sla(table(spark, source_dir, "job_runs"))
