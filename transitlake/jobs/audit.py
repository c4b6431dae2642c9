"""Jobs that audit existing tables from their commit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.audit import commit_log as log
from transitlake.sources import read_input


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return log.parse_lines(read_input(spark, data_dir, "commit_log"))


def table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged table's current columns with type and nullability."""
    return log.table_schema(_lines(spark, data_dir))


def table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged table's current version."""
    return log.table_version(_lines(spark, data_dir))


def table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data files each logged table has added."""
    return log.table_files(_lines(spark, data_dir))


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per commit of each logged table."""
    return log.table_history(_lines(spark, data_dir))


def audit_table_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per logged table."""
    return log.audit_tables(_lines(spark, data_dir))


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged table's schema at every metaData commit, with added and removed columns."""
    return log.schema_changes(_lines(spark, data_dir))


_MD = (
    "WITH md AS (SELECT table_name, version, entry_id, json(line->'metaData'->>'schemaString') AS s FROM commit_log "
    "WHERE json_exists(line, '$.metaData')), "
    "latest AS (SELECT * FROM md QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY version DESC, entry_id DESC) = 1)"
)
TABLE_SCHEMA_SQL = _MD + (
    " SELECT table_name, CAST(i AS INTEGER) AS position, s->'fields'->i->>'name' AS column_name, "
    "s->'fields'->i->>'type' AS data_type, CAST(s->'fields'->i->>'nullable' AS BOOLEAN) AS nullable "
    "FROM (SELECT table_name, s, unnest(range(CAST(json_array_length(s->'fields') AS BIGINT))) AS i FROM latest)"
)
TABLE_VERSION_SQL = "SELECT table_name, max(version) AS version FROM commit_log GROUP BY table_name"
TABLE_FILES_SQL = (
    "SELECT table_name, version, line->'add'->>'path' AS path, CAST(line->'add'->>'size' AS BIGINT) AS size, "
    "CAST(json(line->'add'->>'stats')->>'numRecords' AS BIGINT) AS num_records, "
    "make_timestamp(CAST(line->'add'->>'modificationTime' AS BIGINT) * 1000) AS modified_at "
    "FROM commit_log WHERE json_exists(line, '$.add')"
)
TABLE_HISTORY_SQL = (
    "WITH adds AS (SELECT table_name, version, count(*) AS files_added, "
    "sum(CAST(json(line->'add'->>'stats')->>'numRecords' AS BIGINT)) AS records_added FROM commit_log "
    "WHERE json_exists(line, '$.add') GROUP BY ALL) "
    "SELECT c.table_name, c.version, make_timestamp(CAST(c.line->'commitInfo'->>'timestamp' AS BIGINT) * 1000) AS committed_at, "
    "c.line->'commitInfo'->>'operation' AS operation, c.line->'commitInfo'->'operationParameters'->>'mode' AS mode, "
    "coalesce(a.files_added, 0) AS files_added, CAST(a.records_added AS BIGINT) AS records_added "
    "FROM commit_log c LEFT JOIN adds a ON c.table_name = a.table_name AND c.version = a.version "
    "WHERE json_exists(c.line, '$.commitInfo')"
)
AUDIT_TABLE_LOGS_SQL = _MD + (
    " SELECT l.table_name, max(l.version) AS version, "
    "(SELECT CAST(json_array_length(s->'fields') AS INTEGER) FROM latest WHERE latest.table_name = l.table_name) AS columns, "
    "count(*) FILTER (WHERE json_exists(l.line, '$.commitInfo')) AS commits, "
    "make_timestamp(min(CAST(l.line->'commitInfo'->>'timestamp' AS BIGINT)) * 1000) AS first_commit, "
    "make_timestamp(max(CAST(l.line->'commitInfo'->>'timestamp' AS BIGINT)) * 1000) AS last_commit, "
    "count(*) FILTER (WHERE json_exists(l.line, '$.add')) AS files, "
    "CAST(sum(CAST(json(l.line->'add'->>'stats')->>'numRecords' AS BIGINT)) AS BIGINT) AS records, "
    "count(*) FILTER (WHERE json_exists(l.line, '$.add') AND (l.line->'add'->>'stats') IS NULL) AS files_without_stats "
    "FROM commit_log l GROUP BY l.table_name"
)
SCHEMA_CHANGES_SQL = _MD + (
    ", named AS (SELECT table_name, version, entry_id, list_transform(range(CAST(json_array_length(s->'fields') AS BIGINT)), "
    "lambda i: s->'fields'->i->>'name') AS names FROM md), "
    "paired AS (SELECT *, lag(names) OVER (PARTITION BY table_name ORDER BY version, entry_id) AS prev FROM named) "
    "SELECT table_name, version, CAST(len(names) AS INTEGER) AS columns, "
    "CASE WHEN prev IS NULL THEN names ELSE list_filter(names, lambda n: NOT list_contains(prev, n)) END AS added, "
    "CASE WHEN prev IS NULL THEN []::VARCHAR[] ELSE list_filter(prev, lambda n: NOT list_contains(names, n)) END AS removed "
    "FROM paired"
)
