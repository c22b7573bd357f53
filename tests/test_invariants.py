"""Hand-derived map-name cases and invariants that hold whatever the data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lobbylens.plans import gold, modelling, silver
from lobbylens.sources.tables import RAW_SCHEMAS, Sources

# Raw map spelling -> (cleaned log map, game mode, chat map); None means the log drops the row.
MAP_CASES = [
    ("pl_badwater", "payload.badwater", "payload", "payload.badwater"),
    ("plr_bananabay", "payload_race.bananabay", "payload_race", "payload_race.bananabay"),
    ("koth_harvest_final", "king_of_the_hill.harvest_final", "king_of_the_hill", "king_of_the_hill.harvest_final"),
    ("workshop/cp_glassworks_rc6a.ugc454118349", "control_point.glassworks", "control_point", "control_point.glassworks_rc6a"),
    ("workshop/cp_glassworks_rc6a.ugc", "control_point.glassworks", "control_point", "control_point.glassworks_rc6a"),
    ("workshop/ad_process_a3.ugc2910353343", "attack_defense.process", "attack_defense", "attack_defense.process_a3"),
    ("workshop/cp_burghausen_rc1_event.ugc454270554", "control_point.burghausen", "control_point",
     "control_point.burghausen_rc1_event"),
    ("pd_monster_bash", "player_destruction.monster", "player_destruction", "player_destruction.monster_bash"),
    ("cpfoo", "control_point.foo", "control_point", "cpfoo"),
    ("achievement_engineer", None, None, "achievement_engineer"),
    ("#", None, None, "#"),
]


@pytest.mark.parametrize("raw,log_map,mode,chat_map", MAP_CASES, ids=[c[0] for c in MAP_CASES])
def test_map_names(spark, raw, log_map, mode, chat_map):
    t = dt.datetime(2025, 9, 1, 12)
    connects = spark.createDataFrame([(1, t, 4, raw, 7, "1.1.1.1", "h", "g")], RAW_SCHEMAS["connect_events"])
    chat = spark.createDataFrame([(1, t, 4, raw, 7, 1, "gg")], RAW_SCHEMAS["chat_events"])
    cleaned = silver.clean_game_log(connects).collect()
    if log_map is None:
        assert cleaned == []
    else:
        assert (cleaned[0]["map"], cleaned[0]["game_mode"], cleaned[0]["game_type"]) == (log_map, mode, "BMOD")
    assert silver.clean_game_chat(chat).first()["map"] == chat_map


def test_empty_map_is_dropped_everywhere_and_null_kept_in_chat(spark):
    t = dt.datetime(2025, 9, 1, 12)
    chat = spark.createDataFrame([(1, t, 4, "", 7, 1, "a"), (2, t, 4, None, 7, 1, "b")], RAW_SCHEMAS["chat_events"])
    assert [r["map"] for r in silver.clean_game_chat(chat).collect()] == [None]


def test_daily_counts_sum_to_cleaned_events(spark, sf001):
    src = Sources(spark, sf001)
    c, d = silver.clean_game_log(src.connect_events), silver.clean_game_log(src.disconnect_events)
    n_c, n_d = c.count(), d.count()
    for table in (gold.map_traffic(c, d), gold.game_mode_traffic(c, d), gold.player_traffic(c, d)):
        sums = table.agg(F.sum("connections_count"), F.sum("disconnections_count")).first()
        assert (sums[0], sums[1]) == (n_c, n_d)


def test_advertisement_flag_keeps_rows(spark, sf001):
    from lobbylens.plans import advertising

    src = Sources(spark, sf001)
    traffic = gold.daily_counts(silver.clean_game_log(src.connect_events), silver.clean_game_log(src.disconnect_events), "map")
    dates = advertising.advertisement_dates(advertising.instants_from_sources(spark, sf001))
    flagged = modelling.flag_advertised(traffic, "day", dates)
    assert flagged.count() == traffic.count()
    assert set(r[0] for r in flagged.select("advertisement").distinct().collect()) <= {0, 1}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    src = Sources(spark, sf001)
    c, d = silver.clean_game_log(src.connect_events), silver.clean_game_log(src.disconnect_events)
    once = gold.map_traffic(c, d)
    again = gold.map_traffic(c.repartition(3), d.repartition(5, "player_id"))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_call_response_window_edges(spark):
    from lobbylens.plans import advertising

    call = dt.datetime(2025, 9, 5, 19, 0, tzinfo=dt.timezone.utc)
    # Made-up call to play and connects around it (naive times are UTC wall times).
    instants = spark.createDataFrame(
        [("BMOD", "s", 1, "ann", call), ("BMOD", "s", 1, "ann", call), (None, "s", 1, "bob", call)],
        "game_type string, source string, human int, author string, ad_instant timestamp",
    )
    wall = call.replace(tzinfo=None)
    rows = [
        (wall - dt.timedelta(hours=2), "BMOD"),                     # first instant of "before": counts
        (wall - dt.timedelta(microseconds=1), "BMOD"),              # last instant of "before"
        (wall, "BMOD"),                                             # the call itself counts as "after"
        (wall + dt.timedelta(hours=2, microseconds=-1), "BMOD"),    # last instant of "after"
        (wall + dt.timedelta(hours=2), "BMOD"),                     # outside
        (wall - dt.timedelta(hours=2, microseconds=1), "BMOD"),     # outside
        (wall, "MM"),                                               # other game type
    ]
    connects = spark.createDataFrame(rows, "event_time timestamp_ntz, game_type string")
    got = {r["author"]: r for r in advertising.call_response(instants, connects).collect()}
    assert (got["ann"]["calls"], got["ann"]["connects_before"], got["ann"]["connects_after"]) == (2, 2, 2)
    assert (got["bob"]["connects_before"], got["bob"]["connects_after"]) == (0, 0)
