"""Explicit schemas and key columns. The library never infers a schema from files."""

PARTITION_KEY_COLUMNS = ["topic", "partition"]
"""Columns that identify a topic partition. Offsets are scoped to a partition."""

RECORD_KEY_COLUMNS = [*PARTITION_KEY_COLUMNS, "offset"]
"""Columns that identify a record. Log rows with the same key are duplicates."""

LOG_SCHEMA = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP"
"""Output schema of every log source: one row per record delivery."""

POSITIONS_SCHEMA = "topic STRING, partition INT, next_offset BIGINT"
"""The starting offset for each partition."""

FLAT_FILES_SCHEMA = "flat_file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP, content STRING"
"""A snapshot of flat archives: one row per file, including its full content."""

TABLE_SCHEMAS = {
    "topic_records": LOG_SCHEMA,
    "topic_partitions": (
        "topic STRING, partition INT, log_start_offset BIGINT, cleanup_policy STRING,"
        " retention_hours INT"
    ),
    "start_positions": POSITIONS_SCHEMA,
    "ingest_jobs": "job_id BIGINT, folder STRING, topic STRING, duration STRING",
    "flat_files": FLAT_FILES_SCHEMA,
    "archive_rows": "file_id BIGINT, topic STRING, partition INT, offset BIGINT, value STRING",
    "archive_files": (
        "file_id BIGINT, topic STRING, partition INT, file_name STRING, size_bytes BIGINT,"
        " modified_at TIMESTAMP, batch_id BIGINT"
    ),
    "batch_log": (
        "batch_id BIGINT, run_id BIGINT, topic STRING, started_at TIMESTAMP,"
        " finished_at TIMESTAMP, n_rows BIGINT"
    ),
    "replay_requests": (
        "request_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT"
    ),
    "record_arrivals": (
        "arrival_id BIGINT, topic STRING, partition INT, offset BIGINT, arrived_at TIMESTAMP"
    ),
    "annex_rows": "topic STRING, partition INT, offset BIGINT, value STRING",
}
"""Schemas of the Parquet tables that describe a broker and its archives, keyed by table name."""
