"""Silver layer: cleaned game logs, chat, calls to play, calendar events and player dimensions.

Every function here is a narrow transformation (no shuffle) except the alias
join, so cleaning scales with the scan and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import calendar, lookups, maps, text
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import Sources

CLEAN_EVENT_COLUMNS = ["event_time", "server_id", "map", "player_id", "game_mode", "game_type"]


def clean_game_log(raw: DataFrame, community: config.Community = config.DEFAULT, also: tuple[str, ...] = ()) -> DataFrame:
    """Recognised maps only, with normalised map name, game mode and server game type, and the raw columns ``also``.

    Rows whose map is NULL, empty or has no known mode prefix are dropped. No
    time filter and no deduplication: an event logged twice stays twice.
    """
    name, mode = maps.normalise(F.col("map"), community)
    return (
        # Stated apart from the mode test so the scan can skip these rows itself.
        raw.where(F.col("map").isNotNull() & (F.col("map") != ""))
        .select(
            F.col("eventTime").alias("event_time"),
            F.col("serverId").alias("server_id"),
            name.alias("map"),
            F.col("playerId").alias("player_id"),
            mode.alias("game_mode"),
            lookups.server_game_type(F.col("serverId"), community.servers).alias("game_type"),
            *also,
        )
        .where(F.col("game_mode").isNotNull())
    )


def clean_game_chat(raw: DataFrame, community: config.Community = config.DEFAULT) -> DataFrame:
    """Chat lines with workshop names unwrapped and mode prefixes expanded; messages untouched.

    Only lines whose raw map is the empty string are dropped; a NULL map stays NULL.
    """
    return raw.where(text.non_empty(F.col("map"))).select(
        F.col("eventTime").alias("event_time"),
        F.col("serverId").alias("server_id"),
        maps.chat_map(F.col("map"), community).alias("map"),
        F.col("playerId").alias("player_id"),
        F.col("message_mode"),
        F.col("message"),
    )


def clean_community_chat(messages: DataFrame, community: config.Community = config.DEFAULT) -> DataFrame:
    """Discussion-channel messages without quotes, mentions and messages that end in a link."""
    return (
        messages.where(F.col("channel").isin(*community.chat_channels))
        .where(F.col("message").isNotNull() & ~text.is_chat_noise(F.col("message")))
        .select("author", "channel", F.col("posted_at").alias("timestamp"), "message")
    )


def invitation_events(messages: DataFrame, community: config.Community = config.DEFAULT) -> DataFrame:
    """Every play-call channel message holding a join link; bot posts included."""
    return (
        messages.where(F.col("channel").isin(*community.invitation_channels))
        .where(text.holds_invitation(F.col("message")))
        .select("author", "channel", F.col("posted_at").alias("timestamp"))
    )


def group_events(calendar_events: DataFrame) -> DataFrame:
    """Calendar events as UTC instants with a game type guessed from the title."""
    return calendar_events.select(
        "group_id",
        calendar.utc_instant(F.col("event_time_start")).alias("timestamp"),
        lookups.title_game_type(F.col("event_title")).alias("game_type"),
    )


def player_history(raw: DataFrame) -> DataFrame:
    """Daily play time and skill per player and game row."""
    return raw.select(
        F.col("playerId").alias("player_id"),
        F.col("eventTime").alias("event_time"),
        "connection_time",
        "skill",
        "skill_change",
    )


def player_aliases(names: DataFrame, unique_ids: DataFrame) -> DataFrame:
    """Every (name, human platform id) pair of a player; bot ids (``BOT:``) are dropped before the join.

    An inner join: a player with two names and two human ids gives four rows.
    """
    humans = unique_ids.where(~F.col("uniqueId").startswith("BOT:")).select("playerId")
    return names.select("playerId", "name").join(humans, "playerId", "inner").select(
        F.col("playerId").alias("player_id"), "name"
    )


# Jobs over a source folder -------------------------------------------------


def clean_connects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the connect log and replace the silver connect table."""
    df = clean_game_log(Sources(spark, source_dir).connect_events)
    return TableStore.for_source(spark, source_dir).replace(df, "silver_connect")


def clean_disconnects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the disconnect log with the connect rules and replace the silver disconnect table."""
    df = clean_game_log(Sources(spark, source_dir).disconnect_events)
    return TableStore.for_source(spark, source_dir).replace(df, "silver_disconnect")


def clean_game_chat_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = clean_game_chat(Sources(spark, source_dir).chat_events)
    return TableStore.for_source(spark, source_dir).replace(df, "silver_chat")


def clean_community_chat_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = clean_community_chat(Sources(spark, source_dir).channel_messages)
    return TableStore.for_source(spark, source_dir).replace(df, "silver_community_chat")


def invitation_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = invitation_events(Sources(spark, source_dir).channel_messages)
    return TableStore.for_source(spark, source_dir).replace(df, "silver_invitations")


def player_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = player_history(Sources(spark, source_dir).player_history)
    return TableStore.for_source(spark, source_dir).replace(df, "silver_player_history")


def player_aliases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    df = player_aliases(src.player_names, src.player_unique_ids)
    return TableStore.for_source(spark, source_dir).replace(df, "silver_player_names")


def map_name_catalog(connects: DataFrame, disconnects: DataFrame, chat: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw map spelling of the three logs with its connect-way and chat-way names.

    Spellings are made distinct before the rules run, so the regexes run once per spelling.
    """
    spellings = (
        connects.select("map")
        .unionByName(disconnects.select("map"))
        .unionByName(chat.select("map"))
        .where(F.col("map").isNotNull())
        .distinct()
    )
    name, mode = maps.normalise(F.col("map"))
    return spellings.select(
        F.col("map").alias("raw_map"), name.alias("map"), mode.alias("game_mode"), maps.chat_map(F.col("map")).alias("chat_map")
    )


def map_name_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return map_name_catalog(src.connect_events, src.disconnect_events, src.chat_events)


# Reference SQL (DuckDB) for tests ------------------------------------------


def _mode_case(column: str, skipped: tuple[str, ...] = (), value: str = "mode") -> str:
    """CASE over the mode prefixes in rule order, returning the mode or the prefix."""
    arms = []
    for prefix, mode in config.MODES:
        if prefix in skipped:
            continue
        result = f"'{mode}'" if value == "mode" else f"'{prefix}'"
        arms.append(f"WHEN starts_with({column}, '{prefix}') THEN {result}")
    return "CASE " + " ".join(arms) + " END"


_WORD = r"[\p{L}\p{N}\p{Mn}\p{Pc}]"
_UNWRAP = r"regexp_replace(map, 'workshop/(.+?)\.ugc.*', '\1')"
_CONNECT_MAP = (
    f"regexp_replace(regexp_replace(regexp_replace("
    f"{_mode_case('u')} || '.' || substr(u, length({_mode_case('u', value='prefix')}) + 1), "
    f"'_rc{_WORD}*', '', 'g'), '_b{_WORD}*', '', 'g'), '_a{_WORD}*', '', 'g')"
)
_CHAT_MAP = (
    f"CASE WHEN map = '' THEN NULL ELSE coalesce("
    f"{_mode_case('u', ('cp',))} || '.' || substr(u, length({_mode_case('u', ('cp',), value='prefix')}) + 1), u) END"
)


def _clean_log_sql(table: str) -> str:
    return f"""
SELECT eventTime AS event_time, serverId AS server_id, {_CONNECT_MAP} AS map, playerId AS player_id,
       {_mode_case('u')} AS game_mode,
       CASE WHEN serverId IN (4, 6, 32) THEN 'BMOD' WHEN serverId IN (11, 35) THEN 'MM' END AS game_type
FROM (SELECT *, {_UNWRAP} AS u FROM {table} WHERE map IS NOT NULL)
WHERE {_mode_case('u')} IS NOT NULL
"""


CLEAN_CONNECTS_SQL = _clean_log_sql("connect_events")
CLEAN_DISCONNECTS_SQL = _clean_log_sql("disconnect_events")

CLEAN_GAME_CHAT_SQL = f"""
SELECT eventTime AS event_time, serverId AS server_id, {_CHAT_MAP} AS map, playerId AS player_id,
       message_mode, message
FROM (SELECT *, {_UNWRAP} AS u FROM chat_events WHERE map IS NULL OR map <> '')
"""

MAP_NAME_CATALOG_SQL = f"""
SELECT map AS raw_map,
       CASE WHEN {_mode_case('u')} IS NOT NULL THEN {_CONNECT_MAP} END AS map,
       {_mode_case('u')} AS game_mode,
       {_CHAT_MAP} AS chat_map
FROM (SELECT map, {_UNWRAP} AS u FROM (
        SELECT map FROM connect_events UNION SELECT map FROM disconnect_events UNION SELECT map FROM chat_events)
      WHERE map IS NOT NULL)
"""

CLEAN_COMMUNITY_CHAT_SQL = r"""
SELECT author, channel, posted_at AS timestamp, message
FROM channel_messages
WHERE channel IN ('feedback-discussion', 'mm-discussion', 'general', 'tf2')
  AND message IS NOT NULL
  AND NOT regexp_matches(message, '^[<>]|https?://[^\s\p{Z}\x{85}]+\n?$')
"""

INVITATION_EVENTS_SQL = """
SELECT author, channel, posted_at AS timestamp
FROM channel_messages
WHERE channel IN ('lets-play-mm', 'lets-play-bmod', 'server-seeding')
  AND contains(lower(message), 'connect/')
"""

PLAYER_HISTORY_SILVER_SQL = """
SELECT playerId AS player_id, eventTime AS event_time, connection_time, skill, skill_change FROM player_history
"""

PLAYER_ALIASES_SQL = """
SELECT n.playerId AS player_id, n.name
FROM player_names n JOIN player_unique_ids i ON n.playerId = i.playerId
WHERE NOT starts_with(i.uniqueId, 'BOT:')
"""
