"""Map-name rules: unwrap workshop names, find the game mode, expand the prefix, drop version tags.

All rules are native column expressions. The mode prefix is found with one
anchored alternation in rule order (a regex alternation tries its branches
left to right, so the first listed prefix that matches wins) and looked up in
a literal map, instead of a 17-branch CASE that would repeat the workshop
regex in every branch.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbylens import config


def unwrap_workshop(raw: Column) -> Column:
    """``workshop/<name>.ugc<digits>`` becomes ``<name>``; other names pass unchanged."""
    return F.regexp_replace(raw, config.WORKSHOP_PATTERN, "$1")


def _prefix_pattern(prefixes: list[str]) -> str:
    return "^(" + "|".join(re.escape(p) for p in prefixes) + ")"


def _mode_lookup(modes) -> Column:
    pairs = []
    for prefix, mode in modes:
        pairs += [F.lit(prefix), F.lit(mode)]
    return F.create_map(*pairs)


def mode_prefix(name: Column, modes=config.MODES, skipped: tuple[str, ...] = ()) -> Column:
    """The first prefix of ``modes`` (in order) that ``name`` starts with, or NULL."""
    prefixes = [p for p, _ in modes if p not in skipped]
    found = F.regexp_extract(name, _prefix_pattern(prefixes), 1)
    return F.when(found != "", found)


def game_mode(name: Column, modes=config.MODES, skipped: tuple[str, ...] = ()) -> Column:
    """Game mode of an unwrapped map name, NULL when no prefix matches."""
    return F.try_element_at(_mode_lookup(modes), mode_prefix(name, modes, skipped))


def expand_prefix(name: Column, prefix: Column, mode: Column) -> Column:
    """Replace the matched prefix by ``<mode>.``; NULL when there is no prefix."""
    return F.concat(mode, F.lit("."), name.substr(F.length(prefix) + 1, F.lit(1 << 30)))


def strip_versions(name: Column) -> Column:
    """Delete every version tag match, pattern by pattern in order."""
    out = name
    for pattern in config.VERSION_PATTERNS:
        out = F.regexp_replace(out, pattern, "")
    return out


def normalise(raw: Column, community: config.Community = config.DEFAULT) -> tuple[Column, Column]:
    """(map, game_mode) as the connect and disconnect logs clean them; both NULL when unrecognised."""
    u = unwrap_workshop(raw)
    prefix = mode_prefix(u, community.modes)
    mode = F.try_element_at(_mode_lookup(community.modes), prefix)
    return strip_versions(expand_prefix(u, prefix, mode)), mode


def chat_map(raw: Column, community: config.Community = config.DEFAULT) -> Column:
    """Map name as chat cleaning gives it: unwrapped and prefix-expanded, version tags kept.

    Names without a known prefix stay as unwrapped; the empty name gives NULL.
    """
    u = unwrap_workshop(raw)
    prefix = mode_prefix(u, community.modes, community.chat_skipped_prefixes)
    mode = F.try_element_at(_mode_lookup(community.modes), prefix)
    return F.when(raw == "", F.lit(None).cast("string")).otherwise(
        F.coalesce(expand_prefix(u, prefix, mode), u)
    )
