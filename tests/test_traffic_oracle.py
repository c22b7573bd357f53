"""Silver and gold queries against DuckDB reference SQL at sf0.01 and on the odd tables."""

import pytest

from lobbylens.plans import gold, silver
from tests.oracle import assert_same, duck

CASES = [
    ("clean_connects", silver.clean_connects_job, silver.CLEAN_CONNECTS_SQL),
    ("clean_disconnects", silver.clean_disconnects_job, silver.CLEAN_DISCONNECTS_SQL),
    ("clean_game_chat", silver.clean_game_chat_job, silver.CLEAN_GAME_CHAT_SQL),
    ("map_name_catalog", silver.map_name_catalog_job, silver.MAP_NAME_CATALOG_SQL),
    ("clean_community_chat", silver.clean_community_chat_job, silver.CLEAN_COMMUNITY_CHAT_SQL),
    ("invitation_events", silver.invitation_events_job, silver.INVITATION_EVENTS_SQL),
    ("player_history_silver", silver.player_history_job, silver.PLAYER_HISTORY_SILVER_SQL),
    ("player_aliases", silver.player_aliases_job, silver.PLAYER_ALIASES_SQL),
    ("map_traffic", gold.map_traffic_job, gold.MAP_TRAFFIC_SQL),
    ("game_mode_traffic", gold.game_mode_traffic_job, gold.GAME_MODE_TRAFFIC_SQL),
    ("player_traffic", gold.player_traffic_job, gold.PLAYER_TRAFFIC_SQL),
    ("connection_timeline", gold.connection_timeline_job, gold.CONNECTION_TIMELINE_SQL),
    ("player_names_gold", gold.player_names_job, gold.PLAYER_NAMES_GOLD_SQL),
    ("daily_active_players", gold.daily_active_players_job, gold.DAILY_ACTIVE_PLAYERS_SQL),
    ("game_type_daily_traffic", gold.game_type_daily_traffic_job, gold.GAME_TYPE_DAILY_TRAFFIC_SQL),
    ("top_maps_per_server", gold.top_maps_per_server_job, gold.TOP_MAPS_PER_SERVER_SQL),
    ("events_per_game_mode", gold.events_per_game_mode_job, gold.EVENTS_PER_GAME_MODE_SQL),
    ("chat_map_counts", gold.chat_map_counts_job, gold.CHAT_MAP_COUNTS_SQL),
    ("player_playtime_summary", gold.player_playtime_summary_job, gold.PLAYER_PLAYTIME_SUMMARY_SQL),
    ("player_sessions", gold.player_sessions_job, gold.PLAYER_SESSIONS_SQL),
    ("daily_session_minutes", gold.daily_session_minutes_job, gold.DAILY_SESSION_MINUTES_SQL),
    ("player_retention", gold.player_retention_job, gold.PLAYER_RETENTION_SQL),
    ("player_names_upsert", gold.player_names_upsert_job, gold.PLAYER_NAMES_GOLD_SQL),
    ("map_rotation_dropoff", gold.map_rotation_dropoff_job, gold.MAP_ROTATION_DROPOFF_SQL),
    ("server_peak_hours", gold.server_peak_hours_job, gold.SERVER_PEAK_HOURS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_sessions_do_not_depend_on_session_zone(spark, data_root):
    base = f"{data_root}/odd"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(gold.player_sessions_job(spark, base), duck(base), gold.PLAYER_SESSIONS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
