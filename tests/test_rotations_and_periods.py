"""Map sequences, distinct players of any period, trending words and server starters, against plain versions."""

import datetime as dt
import math
import random
from itertools import groupby

import pytest

from lobbylens.plans import periods, presence, rotations, silver, trending
from lobbylens.sources.store import TableStore
from tests.oracle import assert_same, duck

START = dt.datetime(2025, 9, 1)
LOG = "id long, event_time timestamp_ntz, server_id long, map string, player_id long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (presence.server_starters_job, presence.SERVER_STARTERS_SQL),
    (trending.chat_trending_words_job, trending.CHAT_TRENDING_WORDS_SQL),
], ids=["starters", "words"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def _plain_sequences(rows, least, one_in):
    """Every sequence of every visit by recursion, from rows of (id, time, server, map, player)."""
    players, stayed = {}, {}
    rows = sorted(rows, key=lambda r: (r[4], r[2], r[1], r[0]))
    for (player, _), own in groupby(rows, key=lambda r: (r[4], r[2])):
        visits = []
        for row in own:
            if not visits or row[1] - visits[-1][-1][1] > dt.timedelta(hours=12):
                visits.append([])
            visits[-1].append(row)
        for visit in visits:
            def grow(maps, begin):
                for name in {r[3] for r in visit[begin:]} - set(maps):
                    at = next(k for k in range(begin, len(visit)) if visit[k][3] == name)
                    longer = (*maps, name)
                    players.setdefault(longer, set()).add(player)
                    if visit[-1][1] > visit[at][1]:
                        stayed.setdefault(longer, set()).add(player)
                    grow(longer, at + 1)
            grow((), 0)
    enough = max(least, len({r[4] for r in rows}) / one_in)
    return {(" > ".join(s), len(s), len(p), len(stayed.get(s, ()))) for s, p in players.items() if len(s) > 1 and len(p) >= enough}


@pytest.mark.parametrize("step", [7, 45, 400])
def test_map_sequences_match_a_plain_search(spark, step):
    # Made-up connects: minutes apart, with ties, visits over midnight and an account that comes far more often.
    draw = random.Random(step)
    rows = []
    for player in range(12):
        at = START
        for _ in range(60 if player == 3 else 12):
            at += dt.timedelta(minutes=step * draw.choice([0, 1, 1, 2, 3]))
            rows.append((len(rows), at, draw.randrange(2), draw.choice("aabcde"), player))
    draw.shuffle(rows)
    found = [tuple(r) for r in rotations.map_sequences(spark.createDataFrame(rows, LOG)).collect()]
    want = _plain_sequences(rows, 3, 2000)
    assert len(found) == len(set(found)) and set(found) == want and want


def test_map_sequences_of_the_example_and_of_nothing(spark):
    rows = [(4 * p + k, START + dt.timedelta(minutes=k), 1, name, p) for p in range(3) for k, name in enumerate("ABAC")]
    found = {r.sequence: r.stayed for r in rotations.map_sequences(spark.createDataFrame(rows, LOG)).collect()}
    assert found == {"A > B": 3, "A > C": 0, "B > A": 3, "B > C": 0, "A > B > C": 0, "B > A > C": 0}
    assert rotations.map_sequences(spark.createDataFrame([], LOG)).count() == 0


def test_map_sequences_of_the_log(spark, data_root):
    con = duck(f"{data_root}/sf0.01")
    sql = silver.CLEAN_CONNECTS_SQL.replace("SELECT eventTime", "SELECT id, eventTime", 1)
    rows = con.execute(f"SELECT id, event_time, server_id, map, player_id FROM ({sql}) WHERE player_id != 2").fetchall()
    found = rotations.map_sequences(spark.createDataFrame(rows, LOG)).collect()
    assert {tuple(r) for r in found} == _plain_sequences(rows, 3, 2000) and found


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_any_period_is_close_to_the_exact_count(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    found = {tuple(r)[:3]: r.players for r in periods.active_players_any_period_job(spark, base).collect()}
    exact = duck(base).execute(f"""
        WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-09-01', DATE '2025-11-29', INTERVAL 1 DAY)) AS DATE) AS d),
        c AS (SELECT DISTINCT server_id, CAST(event_time AS DATE) AS day, player_id FROM ({silver.CLEAN_CONNECTS_SQL})),
        s AS (SELECT DISTINCT server_id FROM c WHERE day BETWEEN '2025-09-01' AND '2025-11-29')
        SELECT s.server_id, a.d, b.d, count(DISTINCT player_id) FROM s JOIN d a ON true JOIN d b ON a.d <= b.d
        LEFT JOIN c ON c.server_id = s.server_id AND day BETWEEN a.d AND b.d GROUP BY ALL""").fetchall()
    assert len(found) == len(exact) > 4095
    assert all(abs(found[server, first, last] - n) <= (max(1, 0.03 * n) if n else 0) for server, first, last, n in exact)


def test_new_rows_change_only_their_own_days(spark, tmp_path):
    rows = [(k, START + dt.timedelta(days=k % 3), 1, "a", k) for k in range(300)]
    store = TableStore(spark, str(tmp_path))
    before = {r.day: bytes(r.players) for r in periods.update_summaries(store, spark.createDataFrame(rows, LOG)).collect()}
    # Of the earlier rows only the summaries are left; one new player comes on the second day and two on a fourth.
    late = [(300, START + dt.timedelta(days=1), 1, "a", 900), (301, START + dt.timedelta(days=3), 1, "a", 900), (302, START + dt.timedelta(days=3), 1, "a", 901)]
    summaries = periods.update_summaries(store, spark.createDataFrame(late, LOG))
    after = {r.day: bytes(r.players) for r in summaries.collect()}
    days = sorted(after)
    assert len(days) == 4 and [after[d] == before.get(d) for d in days] == [True, False, True, False]
    found = {(r.first_day, r.last_day): r.players for r in periods.players_any_period(summaries, days[0], days[-1]).collect()}
    assert abs(found[days[0], days[3]] - 302) <= 3 and abs(found[days[1], days[1]] - 101) <= 1 and found[days[3], days[3]] == 2


def test_a_word_trends_by_players_not_by_messages(spark):
    # Made-up chat: four players talk in two weeks; three take up a new word in the second, one repeats another word.
    week = [START + dt.timedelta(days=7 * k) for k in range(2)]
    rows = [(week[k], p, "GG wp") for k in range(2) for p in range(4)] + [(week[1], p, "Jump!") for p in range(3)] + [(week[0], 3, "spam")] + [(week[1], 3, "spam spam")] * 9
    found = trending.chat_trending_words(spark.createDataFrame([*rows, (week[1], 1, None)], "event_time timestamp_ntz, player_id long, message string")).collect()
    assert [(r.week, r.word, r.players, r.players_before) for r in found] == [(week[1].date(), "jump", 3, 0)]
    assert found[0].score == pytest.approx(6 * math.log(2))


def test_visits_collect_and_shuffle_their_connects_once(spark):
    plan = rotations.visited_maps(spark.createDataFrame([], LOG))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("functions=[partial_collect_set(") == 1


def test_map_sequences_take_repeated_connects_once_and_leave_out_nameless_players(spark):
    rows = [(4 * p + k, START + dt.timedelta(minutes=k), 1, name, p) for p in range(3) for k, name in enumerate("ABC")]
    nameless = [(100 + k, START + dt.timedelta(minutes=k), 1, name, None) for k, name in enumerate("CBA")]
    found = {r.sequence: (r.players, r.stayed) for r in rotations.map_sequences(spark.createDataFrame(rows * 2 + nameless * 3, LOG)).collect()}
    assert found == {"A > B": (3, 3), "A > C": (3, 0), "B > C": (3, 0), "A > B > C": (3, 0)}
