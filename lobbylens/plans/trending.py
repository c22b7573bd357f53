"""Words that more players use in a week than before: what the community has begun to talk about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens.plans import silver
from lobbylens.sources.tables import Sources

#: A word is a longest run of letters and combining marks.
WORD = r"[\p{L}\p{M}]+"


def chat_trending_words(chat: DataFrame) -> DataFrame:
    """Words used by a larger share of a week's talking players than of all earlier weeks', with how surprising that is.

    ``score`` is the log-likelihood ratio of the two shares. A player counts once per week and word, so nobody makes a trend
    alone, and a flood of equal messages shrinks to one row per word in the task that reads it. Weeks begin on Monday.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("message"), F.lit(WORD), F.lit(0)))
    week = F.to_date(F.date_trunc("week", F.col("event_time"))).alias("week")
    said = chat.select(week, "player_id", F.explode(words).alias("word")).distinct()
    talking = said.select("week", "player_id").distinct().groupBy("week").agg(F.count("*").alias("n"))
    # One row per week, and below one row per week of a word: neither window grows with the chat.
    earlier = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    talking = talking.withColumn("n_before", F.sum("n").over(earlier))
    users = said.groupBy("week", "word").agg(F.count("*").alias("players"))
    before = F.coalesce(F.sum("players").over(earlier.partitionBy("word").orderBy("week")), F.lit(0)).alias("players_before")
    both = users.select("week", "word", "players", before).join(talking, "week")
    risen = both.where("n_before > 0 AND players * n_before > players_before * n")
    risen = risen.withColumn("r", F.expr("(players + players_before) / (n + n_before)"))
    old = F.when(F.col("players_before") > 0, F.expr("players_before * ln(players_before / (n_before * r))")).otherwise(0.0)
    return risen.select("week", "word", "players", "players_before", (2 * (F.expr("players * ln(players / (n * r))") + old)).alias("score"))


def chat_trending_words_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return chat_trending_words(silver.clean_game_chat(Sources(spark, source_dir).chat_events))


# Reference SQL (DuckDB) for tests ------------------------------------------

CHAT_TRENDING_WORDS_SQL = f"""
WITH s AS (SELECT DISTINCT CAST(date_trunc('week', event_time) AS DATE) AS week, player_id,
                  unnest(regexp_extract_all(lower(message), '{WORD}')) AS word FROM ({silver.CLEAN_GAME_CHAT_SQL})),
t AS (SELECT week, count(DISTINCT player_id) AS n FROM s GROUP BY week),
u AS (SELECT week, word, count(*) AS players FROM s GROUP BY ALL),
b AS (SELECT a.week, a.word, a.players, CAST(coalesce(sum(c.players), 0) AS BIGINT) AS players_before
      FROM u a LEFT JOIN u c ON c.word = a.word AND c.week < a.week GROUP BY ALL),
k AS (SELECT b.*, t.n, (SELECT CAST(sum(n) AS BIGINT) FROM t e WHERE e.week < b.week) AS m FROM b JOIN t USING (week)),
r AS (SELECT *, (players + players_before) / (n + m) AS r FROM k WHERE m > 0 AND players * m > players_before * n)
SELECT week, word, players, players_before,
       2 * (players * ln(players / (n * r)) + CASE WHEN players_before > 0 THEN players_before * ln(players_before / (m * r)) ELSE 0 END) AS score
FROM r"""
