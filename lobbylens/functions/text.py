"""Text predicates for chat and community messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbylens import config


def non_empty(text: Column) -> Column:
    """False only for the empty string; NULL and blank text pass."""
    return ~text.eqNullSafe("")


def non_blank(text: Column) -> Column:
    """True when the text holds a character other than Unicode white space (tab, no-break space, ...)."""
    return text.isNotNull() & text.rlike(r"(?U)\S")


def is_chat_noise(text: Column) -> Column:
    """Quotes and mentions (first character ``<`` or ``>``) and text ending in a link."""
    return text.rlike(config.CHAT_NOISE_PATTERN)


def holds_invitation(text: Column) -> Column:
    """Text holding a join link, ``connect/`` in any letter case; NULL text is no invitation."""
    return F.coalesce(F.lower(text).contains(config.INVITATION_MARKER), F.lit(False))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def html_text(fragment: Column) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, outer white space trimmed.

    Entities are decoded by commons-text, which ships with Spark, in one call;
    a no-break space becomes a plain space.
    """
    no_tags = F.regexp_replace(fragment, r"<[^>]*>", "")
    decoded = F.when(
        no_tags.isNotNull(),
        F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), no_tags),
    )
    return F.regexp_replace(F.regexp_replace(decoded, "\u00a0", " "), r"(?U)^\s+|\s+$", "")


def letters_only(value: Column) -> Column:
    """The text in one letter case, with a space for every run of characters that are no letters."""
    return F.regexp_replace(F.lower(F.upper(value)), r"[^\p{L}\p{M}]+", " ")
