"""Fetched calendar feeds: XML responses whose ``expiredEvent`` elements hold HTML event cards.

Cards are cut out and read with regular expressions in native Spark
expressions, so a malformed card or feed yields NULL fields instead of failing
the job the way an XML parser would on HTML entities such as ``&nbsp;``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import calendar, text

# One expiredEvent element, self-closing or with content (CDATA or text).
CARD_PATTERN = r"(?s)<expiredEvent\b[^>]*?(?:/>|>(.*?)</expiredEvent>)"
CDATA_PATTERN = r"(?s)^\s*<!\[CDATA\[(.*)\]\]>\s*$"


def _class_attr(cls: str) -> str:
    """An opening-tag fragment requiring ``cls`` among the tag's class names."""
    return r'[^>]*\bclass\s*=\s*"(?:[^"]*\s)?' + cls + r'(?:\s[^"]*)?"[^>]*>'


DIV_BLOCK_TAG = r"(?s)(<div\b" + _class_attr("eventBlock") + ")"
LABEL_TEXT = r"(?s)<span\b" + _class_attr("hiliteTextRed") + r"(.*?)</span>"
CLOCK_TEXT = r"(?s)<span\b" + _class_attr("eventDateTime") + r"(.*?)</span>"
LINK_TAG_AND_TEXT = r"(?s)(<a\b" + _class_attr("headlineLink") + r")(.*?)</a>"
ID_ATTR = r"""\bid\s*=\s*"([^"]*)\""""
HREF_ATTR = r"""\bhref\s*=\s*"([^"]*)\""""


def _first(s: Column, pattern: str, group: int) -> Column:
    """Group ``group`` of the first match of ``pattern``, NULL when nothing matches."""
    return F.try_element_at(F.regexp_extract_all(s, F.lit(pattern), group), F.lit(1))


def explode_cards(feeds: DataFrame) -> DataFrame:
    """One row per ``expiredEvent`` element of every feed row, with the card markup in ``card``."""
    cards = F.explode(F.regexp_extract_all(F.col("xml"), F.lit(CARD_PATTERN), 1)).alias("card_raw")
    return feeds.select(*[c for c in feeds.columns if c != "xml"], cards).select(
        *[c for c in feeds.columns if c != "xml"],
        F.regexp_replace(F.col("card_raw"), CDATA_PATTERN, "$1").alias("card"),
    )


def card_fields(card: Column) -> dict[str, Column]:
    """Card id, day label, clock, title and link of one HTML event card; NULL for missing elements."""
    link_tag = _first(card, LINK_TAG_AND_TEXT, 1)
    return {
        "card_id": _first(_first(card, DIV_BLOCK_TAG, 1), ID_ATTR, 1),
        "label": text.html_text(_first(card, LABEL_TEXT, 1)),
        "clock": text.html_text(_first(card, CLOCK_TEXT, 1)),
        "title": text.html_text(_first(card, LINK_TAG_AND_TEXT, 2)),
        "link": _first(link_tag, HREF_ATTR, 1),
    }


def event_cards(feeds: DataFrame) -> DataFrame:
    """Every card of every fetched feed with its fields as text."""
    exploded = explode_cards(feeds)
    fields = card_fields(F.col("card"))
    return exploded.select(
        "group_id", "year", "month", "fetched_at", *[v.alias(k) for k, v in fields.items()]
    )


def day_label_parts(label: Column) -> tuple[Column, Column]:
    """(weekday name, day of month) from a label like ``Friday 5``; NULLs when absent."""
    matched = label.rlike(config.DAY_LABEL_PATTERN)
    weekday = F.when(matched, F.regexp_extract(label, config.DAY_LABEL_PATTERN, 1))
    day_of_month = F.when(matched, (F.regexp_extract(label, config.DAY_LABEL_PATTERN, 2)).try_cast("int"))
    return weekday, day_of_month


def event_start(year: Column, month: Column, label: Column, clock: Column) -> Column:
    """Start wall time from the feed's month, the label's day and a 12-hour clock; NULL if any part is bad."""
    _, day_of_month = day_label_parts(label)
    return calendar.wall_time(year, month, day_of_month, calendar.clock_to_seconds(clock))


def month_pairs(as_of: str, days: int) -> list[tuple[int, int]]:
    """(year, month) of every month touched by the ``days``-day window ending ``as_of``.

    Pure parameter arithmetic, used to push the month filter down to the feed scan.
    """
    import datetime as dt

    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=days - 1)
    pairs = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        pairs.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return pairs


def in_months(pairs: list[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for y, m in pairs:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond
