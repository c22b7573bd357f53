"""Community-specific constants.

These are defaults: another community can build its own :class:`Community`
and pass it to the jobs that take one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Game modes by map-name prefix, in matching order: the first prefix a map
# starts with decides its mode. The bare "cp" rule applies to the connect and
# disconnect logs only; chat cleaning skips it.
MODES: tuple[tuple[str, str], ...] = (
    ("arena_", "arena"),
    ("ad_", "attack_defense"),
    ("ctf_", "capture_the_flag"),
    ("cp_", "control_point"),
    ("cp", "control_point"),
    ("koth_", "king_of_the_hill"),
    ("mvm_", "mann_vs_machine"),
    ("pass_", "pass_time"),
    ("pl_", "payload"),
    ("plr_", "payload_race"),
    ("pd_", "player_destruction"),
    ("rd_", "robot_destruction"),
    ("sd_", "special_delivery"),
    ("tc_", "territorial_control"),
    ("tr_", "training_mode"),
    ("vsh_", "versus_saxton_hale"),
    ("zi_", "zombie_infection"),
)
CHAT_SKIPPED_PREFIXES: tuple[str, ...] = ("cp",)

# Server id -> game type the server runs (balance mod or robot co-op).
SERVERS: dict[int, str] = {4: "BMOD", 6: "BMOD", 32: "BMOD", 11: "MM", 35: "MM"}

# Community chat channels that hold discussion, and the channels that hold calls to play.
CHAT_CHANNELS: tuple[str, ...] = ("feedback-discussion", "mm-discussion", "general", "tf2")
INVITATION_CHANNELS: tuple[str, ...] = ("lets-play-mm", "lets-play-bmod", "server-seeding")
# Play-call channel -> game type it advertises.
CHANNEL_GAME_TYPES: dict[str, str] = {"lets-play-bmod": "BMOD", "lets-play-mm": "MM"}

# Author name of the community's announcement bot.
BOT_AUTHOR = "Statera"
# Source labels and the author given to calendar events in the advertisement timeline.
SOURCE_LETS_PLAY = "Discord Let's Play Channel"
SOURCE_SEEDING = "Discord Server Seeding Channel"
SOURCE_GROUP_EVENT = "Steamgroup Event"
GROUP_EVENT_AUTHOR = "Steamgroup"

# English names of the ISO 639-1 codes the language detector may emit.
# "uk" keeps its lower-case name on purpose, as published tables use it.
LANGUAGES: dict[str, str] = {
    "af": "Afrikaans", "bg": "Bulgarian", "ca": "Catalan", "cs": "Czech", "cy": "Welsh",
    "da": "Danish", "de": "German", "en": "English", "es": "Spanish", "et": "Estonian",
    "fi": "Finnish", "fr": "French", "hr": "Croatian", "hu": "Hungarian", "id": "Indonesian",
    "it": "Italian", "lt": "Lithuanian", "lv": "Latvian", "mk": "Macedonian", "nl": "Dutch",
    "no": "Norwegian", "pl": "Polish", "pt": "Portuguese", "ro": "Romanian", "ru": "Russian",
    "sk": "Slovak", "sl": "Slovenian", "so": "Somali", "sq": "Albanian", "sv": "Swedish",
    "sw": "Swahili", "tl": "Tagalog", "tr": "Turkish", "uk": "ukrainian", "vi": "Vietnamese",
}
UNKNOWN_LANGUAGE = "unknown"

# Java regular expressions. (?U) gives \w and \S their Unicode meaning; (?d)
# makes \n the only line terminator, so "$" also matches before a final \n.
WORKSHOP_PATTERN = r"workshop/(.+?)\.ugc.*"
VERSION_PATTERNS: tuple[str, ...] = (r"(?U)_rc\w*", r"(?U)_b\w*", r"(?U)_a\w*")
CHAT_NOISE_PATTERN = r"(?Ud)^[<>]|https?://\S+$"
TITLE_MM_PATTERN = r"(?i)manned|machines|robot"
TITLE_BMOD_PATTERN = r"(?i)balance|bmod"
DAY_LABEL_PATTERN = r"([a-zA-Z]+) (\d*)"
INVITATION_MARKER = "connect/"

# Calendar zones: advertisement clock times are shown in the community's zone,
# dates and weekdays in UTC; calendar feed times are UTC wall times.
DISPLAY_ZONE = "Europe/Oslo"

# Date orders a text column is tested against before publishing.
DATE_FORMATS: tuple[str, ...] = ("d-M-yyyy", "M-d-yyyy", "yyyy-d-M", "yyyy-M-d")


@dataclass(frozen=True)
class Community:
    """Everything that ties the jobs to one community."""

    modes: tuple[tuple[str, str], ...] = MODES
    chat_skipped_prefixes: tuple[str, ...] = CHAT_SKIPPED_PREFIXES
    servers: dict[int, str] = field(default_factory=lambda: dict(SERVERS))
    chat_channels: tuple[str, ...] = CHAT_CHANNELS
    invitation_channels: tuple[str, ...] = INVITATION_CHANNELS
    channel_game_types: dict[str, str] = field(default_factory=lambda: dict(CHANNEL_GAME_TYPES))
    bot_author: str = BOT_AUTHOR
    display_zone: str = DISPLAY_ZONE
    history_limit: int = 200
    window_days: int = 90
    log_window_start: str = "2025-09-01 00:00:00"


DEFAULT = Community()
