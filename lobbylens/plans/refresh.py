"""One restartable refresh of the bronze, silver and gold tables, in dependency order.

Each step builds its tables from raw sources or from tables committed by
earlier steps, and replaces them in the store; a table only becomes visible
once its write has committed. Progress is recorded after every step under a
refresh id, so a refresh that stops part way resumes at the first step
without a recorded commit, and a rerun after completion returns the recorded
tables. A new refresh id (for example the day's date) rebuilds everything.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lobbylens.plans import advertising, bronze, gold, silver
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import GAME_LOG_TABLES, Sources


class Layers:
    """Raw sources plus the tables committed so far in this refresh."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore):
        self.raw = Sources(spark, source_dir)
        self.store = store
        self.committed: dict[str, str] = {}

    def table(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(self.committed[name])


@dataclass(frozen=True)
class Step:
    job: str
    build: Callable[[Layers], dict[str, DataFrame]]
    partition_by: tuple[str, ...] = ()


def _one(name: str, fn: Callable[[Layers], DataFrame]) -> Callable[[Layers], dict[str, DataFrame]]:
    return lambda t: {name: fn(t)}


STEPS: tuple[Step, ...] = (
    Step("bronze_snapshot", lambda t: {f"bronze_{n}": t.raw.table(n) for n in GAME_LOG_TABLES}),
    Step("community_chat_bronze", _one("bronze_community_chat", lambda t: bronze.community_chat_bronze(t.raw.channel_messages)), ("channel",)),
    Step("invitation_bronze", _one("bronze_invitations", lambda t: bronze.invitation_bronze(t.raw.channel_messages)), ("channel",)),
    Step("calendar_events_bronze", _one("bronze_group_organized_events", lambda t: bronze.calendar_events(t.raw.group_feeds))),
    Step("clean_connects", _one("silver_connect", lambda t: silver.clean_game_log(t.table("bronze_connect_events")))),
    Step("clean_disconnects", _one("silver_disconnect", lambda t: silver.clean_game_log(t.table("bronze_disconnect_events")))),
    Step("clean_game_chat", _one("silver_chat", lambda t: silver.clean_game_chat(t.table("bronze_chat_events")))),
    Step("clean_community_chat", _one("silver_community_chat", lambda t: silver.clean_community_chat(t.raw.channel_messages))),
    Step("invitation_events", _one("silver_invitations", lambda t: silver.invitation_events(t.raw.channel_messages))),
    Step("group_events", _one("silver_group_organized_events", lambda t: silver.group_events(t.table("bronze_group_organized_events")))),
    Step("player_history_silver", _one("silver_player_history", lambda t: silver.player_history(t.table("bronze_player_history")))),
    Step("player_aliases", _one("silver_player_names", lambda t: silver.player_aliases(
        t.table("bronze_player_names"), t.table("bronze_player_unique_ids")))),
    Step("player_names_gold", _one("gold_player_names", lambda t: gold.player_names(t.table("silver_player_names")))),
    Step("connection_timeline", _one("gold_connect_disconnect", lambda t: gold.connection_timeline(
        t.table("silver_connect"), t.table("silver_disconnect")))),
    Step("map_traffic", _one("gold_map_connections_count", lambda t: gold.map_traffic(
        t.table("silver_connect"), t.table("silver_disconnect")))),
    Step("game_mode_traffic", _one("gold_game_mode_connections_count", lambda t: gold.game_mode_traffic(
        t.table("silver_connect"), t.table("silver_disconnect")))),
    Step("player_traffic", _one("gold_players_connections_count", lambda t: gold.player_traffic(
        t.table("silver_connect"), t.table("silver_disconnect")))),
    Step("advertisements", _one("gold_advertisements", lambda t: advertising.advertisements(advertising.advertisement_instants(
        t.table("silver_invitations"), t.raw.seeder_calls, t.table("silver_group_organized_events"))))),
)


def _progress_note(refresh_id: str) -> str:
    return f"refresh_{refresh_id}"


def run_refresh(
    spark: SparkSession,
    source_dir: str,
    refresh_id: str = "latest",
    store: TableStore | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run (or resume) the refresh and report rows per job.

    ``stop_after`` ends the run after that many steps, as an interrupted run
    would; calling again with the same ``refresh_id`` resumes. Row counts come
    from the committed Parquet footers, not from rescanning data.
    """
    store = store or TableStore.for_source(spark, source_dir)
    layers = Layers(spark, source_dir, store)
    note = _progress_note(refresh_id)
    progress = json.loads(store.read_note(note) or "{}")
    report = []
    for i, step in enumerate(STEPS):
        if stop_after is not None and i >= stop_after:
            break
        done = progress.get(step.job)
        if done is None:
            # Names the step's Spark jobs in the event log.
            spark.sparkContext.setJobDescription(f"refresh {refresh_id}: {step.job}")
            tables, rows = {}, 0
            for name, df in step.build(layers).items():
                stored = store.replace(df, name, list(step.partition_by) or None)
                tables[name] = store.versions(name)[-1]
                rows += stored.count()
            done = {"tables": tables, "rows": rows}
            progress[step.job] = done
            store.write_note(note, json.dumps(progress))
        layers.committed.update(done["tables"])
        report.append((step.job, done["rows"]))
    spark.sparkContext.setJobDescription(None)
    return spark.createDataFrame(report, "job STRING, row_count BIGINT")


def full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fresh refresh of every layer (its own refresh id), reporting rows per job."""
    return run_refresh(spark, source_dir, refresh_id=TableStore._new_version())


# Reference SQL (DuckDB) for tests: each job's row count from its own reference query.
def _refresh_sql() -> str:
    counted = {
        "community_chat_bronze": bronze.COMMUNITY_CHAT_BRONZE_SQL,
        "invitation_bronze": bronze.INVITATION_BRONZE_SQL,
        "calendar_events_bronze": bronze.CALENDAR_EVENTS_BRONZE_SQL,
        "clean_connects": silver.CLEAN_CONNECTS_SQL,
        "clean_disconnects": silver.CLEAN_DISCONNECTS_SQL,
        "clean_game_chat": silver.CLEAN_GAME_CHAT_SQL,
        "clean_community_chat": silver.CLEAN_COMMUNITY_CHAT_SQL,
        "invitation_events": silver.INVITATION_EVENTS_SQL,
        "group_events": advertising.GROUP_EVENTS_SQL,
        "player_history_silver": silver.PLAYER_HISTORY_SILVER_SQL,
        "player_aliases": silver.PLAYER_ALIASES_SQL,
        "player_names_gold": gold.PLAYER_NAMES_GOLD_SQL,
        "connection_timeline": gold.CONNECTION_TIMELINE_SQL,
        "map_traffic": gold.MAP_TRAFFIC_SQL,
        "game_mode_traffic": gold.GAME_MODE_TRAFFIC_SQL,
        "player_traffic": gold.PLAYER_TRAFFIC_SQL,
        "advertisements": advertising.ADVERTISEMENTS_SQL,
    }
    parts = [f"SELECT 'bronze_snapshot' AS job, sum(row_count)::BIGINT AS row_count FROM ({bronze.BRONZE_SNAPSHOT_SQL})"]
    parts += [f"SELECT '{job}', count(*)::BIGINT FROM ({sql})" for job, sql in counted.items()]
    return "\nUNION ALL\n".join(parts)


FULL_REFRESH_SQL = _refresh_sql()
