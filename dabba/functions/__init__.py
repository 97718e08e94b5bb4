"""Column expressions shared by the operators (all JVM-side built-ins)."""

from dabba.functions.ids import dashed_md5, default_user_id, event_id_for
from dabba.functions.keys import city_key, is_blank, upper_trim
from dabba.functions.timefmt import iso_utc, minutes_between_cols, seconds_between

__all__ = [
    "city_key",
    "dashed_md5",
    "default_user_id",
    "event_id_for",
    "is_blank",
    "iso_utc",
    "minutes_between_cols",
    "seconds_between",
    "upper_trim",
]
