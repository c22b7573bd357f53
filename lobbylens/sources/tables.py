"""Declared schemas of the raw source tables and their Parquet reader.

Schemas are declared rather than inferred so that a changed source fails at
the scan instead of drifting column names downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "connect_events": (
        "id BIGINT, eventTime TIMESTAMP_NTZ, serverId BIGINT, map STRING, playerId BIGINT, "
        "ipAddress STRING, hostname STRING, hostgroup STRING"
    ),
    "disconnect_events": "id BIGINT, eventTime TIMESTAMP_NTZ, serverId BIGINT, map STRING, playerId BIGINT",
    "chat_events": (
        "id BIGINT, eventTime TIMESTAMP_NTZ, serverId BIGINT, map STRING, playerId BIGINT, "
        "message_mode INT, message STRING"
    ),
    "player_names": "playerId BIGINT, name STRING, lastuse TIMESTAMP_NTZ, numuses BIGINT, connection_time BIGINT",
    "player_unique_ids": "playerId BIGINT, uniqueId STRING, game STRING",
    "player_history": (
        "playerId BIGINT, eventTime DATE, connection_time BIGINT, kills BIGINT, deaths BIGINT, "
        "skill BIGINT, skill_change BIGINT, game STRING"
    ),
    "channel_messages": "message_id BIGINT, channel STRING, author STRING, message STRING, posted_at STRING",
    "seeder_calls": "server_seeder STRING, timestamp STRING, serverType STRING",
    "group_feeds": "group_id BIGINT, year INT, month INT, fetched_at TIMESTAMP, xml STRING",
    "labelled_messages": "sample_id BIGINT, message STRING, language STRING, sentiment STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}

GAME_LOG_TABLES: tuple[str, ...] = (
    "connect_events",
    "disconnect_events",
    "chat_events",
    "player_names",
    "player_unique_ids",
    "player_history",
)
COMMUNITY_TABLES: tuple[str, ...] = ("channel_messages", "seeder_calls", "group_feeds")
SOURCE_TABLES: tuple[str, ...] = GAME_LOG_TABLES + COMMUNITY_TABLES


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw source table from ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Sources:
    """Lazy access to the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base_dir, name)
