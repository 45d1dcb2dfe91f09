"""UTC date expressions that do not depend on the session time zone."""

from datetime import date

from helixrisk.functions.expressions import column_function

SECONDS_PER_DAY = 86_400


@column_function
def utc_day(moment: str) -> str:
    """Return the UTC date of a timestamp."""
    return (
        f"date_from_unix_date(int(floor(unix_seconds({moment}) / {SECONDS_PER_DAY})))"
    )


@column_function
def utc_midnight(day: date) -> str:
    """Return the timestamp at which ``day`` starts in UTC."""
    return f"TIMESTAMP '{day:%Y-%m-%d} 00:00:00Z'"
