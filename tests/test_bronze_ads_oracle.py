"""Bronze, calendar and advertisement queries against DuckDB reference SQL."""

import pytest

from lobbylens.plans import advertising, bronze
from tests.oracle import assert_same, duck

CASES = [
    ("bronze_snapshot", bronze.bronze_snapshot_job, bronze.BRONZE_SNAPSHOT_SQL),
    ("community_chat_bronze", bronze.community_chat_bronze_job, bronze.COMMUNITY_CHAT_BRONZE_SQL),
    ("invitation_bronze", bronze.invitation_bronze_job, bronze.INVITATION_BRONZE_SQL),
    ("feed_event_cards", bronze.feed_event_cards_job, bronze.FEED_EVENT_CARDS_SQL),
    ("calendar_events_bronze", bronze.calendar_events_bronze_job, bronze.CALENDAR_EVENTS_BRONZE_SQL),
    ("feed_months_in_window", bronze.feed_months_in_window_job, bronze.FEED_MONTHS_IN_WINDOW_SQL),
    ("latest_feed_per_month", bronze.latest_feed_per_month_job, bronze.LATEST_FEED_PER_MONTH_SQL),
    ("channel_export_merge", bronze.channel_export_merge_job, bronze.CHANNEL_EXPORT_MERGE_SQL),
    ("connect_log_incremental", bronze.connect_log_incremental_job, bronze.CONNECT_LOG_INCREMENTAL_SQL),
    ("group_events", advertising.group_events_job, advertising.GROUP_EVENTS_SQL),
    ("advertisements", advertising.advertisements_job, advertising.ADVERTISEMENTS_SQL),
    ("advertisement_dates", advertising.advertisement_dates_job, advertising.ADVERTISEMENT_DATES_SQL),
    ("advertisements_by_weekday", advertising.advertisements_by_weekday_job, advertising.ADVERTISEMENTS_BY_WEEKDAY_SQL),
    ("call_response", advertising.call_response_job, advertising.CALL_RESPONSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)
