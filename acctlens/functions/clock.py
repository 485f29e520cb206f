"""Time parsing expressions. Days are 1-based ordinals, and times are strings with no time zone."""

SECONDS_PER_DAY = 86_400

_VALID_TIME = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def is_valid_time(time: str) -> str:
    """Check that ``time`` is H:M:S with one or two digits per part, each in range. Never null."""
    return f"coalesce({time} RLIKE r'{_VALID_TIME}', false)"


def extract_hour(time: str) -> str:
    """Extract the hour (0 to 23), or null if the time is invalid."""
    return f"IF({is_valid_time(time)}, int(substring_index({time}, ':', 1)), NULL)"


def to_elapsed_seconds(day: str, time: str) -> str:
    """Convert to seconds since the start of day 1. Null if the day is null or the time invalid."""
    hours = f"int(substring_index({time}, ':', 1))"
    minutes = f"int(substring_index(substring_index({time}, ':', 2), ':', -1))"
    seconds = f"int(substring_index({time}, ':', -1))"
    elapsed = f"({day} - 1L) * {SECONDS_PER_DAY} + {hours} * 3600 + {minutes} * 60 + {seconds}"
    return f"IF({is_valid_time(time)}, {elapsed}, NULL)"
