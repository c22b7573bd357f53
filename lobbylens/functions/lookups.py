"""Small literal lookups: server game type, title keywords, channel game type, language names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbylens import config


def literal_map(mapping: dict) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def server_game_type(server_id: Column, servers: dict[int, str] = config.SERVERS) -> Column:
    """BMOD or MM for listed servers, NULL for any other server."""
    return F.try_element_at(literal_map({int(k): v for k, v in servers.items()}), server_id.cast("bigint"))


def title_game_type(title: Column) -> Column:
    """MM when the title names the robot co-op mode, else BMOD when it names balance mod, else Unknown."""
    return (
        F.when(title.rlike(config.TITLE_MM_PATTERN), "MM")
        .when(title.rlike(config.TITLE_BMOD_PATTERN), "BMOD")
        .otherwise("Unknown")
    )


def channel_game_type(channel: Column, mapping: dict[str, str] = config.CHANNEL_GAME_TYPES) -> Column:
    return F.try_element_at(literal_map(mapping), channel)


def language_name(code: Column) -> Column:
    """English name of a language code; unlisted codes are their own name."""
    return F.coalesce(F.try_element_at(literal_map(config.LANGUAGES), code), code)
