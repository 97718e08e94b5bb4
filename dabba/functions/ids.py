"""Stable identifiers.

Event ids are derived from the order id and the event type instead of being
drawn at random, so a replay of the same feed yields the same ids and a
redelivered event can be recognised downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dashed_md5(text: Column) -> Column:
    """Lower-case md5 hex of ``text`` written 8-4-4-4-12, the shape of a UUID."""
    h = F.md5(text)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def event_id_for(order_id: Column, event_type: Column) -> Column:
    """Event id of one lifecycle step: dashed md5 of ``order_id:event_type``."""
    return dashed_md5(F.concat(order_id, F.lit(":"), event_type))


def default_user_id(user_id: Column, order_id: Column) -> Column:
    """The given user id, or ``u_`` + 8 hex digits of md5(order_id) when it is
    null or empty. A user id made only of spaces is kept as it is."""
    generated = F.concat(F.lit("u_"), F.substring(F.md5(order_id), 1, 8))
    return F.when(user_id.isNull() | (user_id == F.lit("")), generated).otherwise(user_id)
