"""Explicit schemas of the stored sheets and request logs.

Every reader applies one of these instead of inferring types, so a file with
an unexpected column type fails loudly at read time and the planner knows the
columns without touching data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Stored roster sheets, numbers still as text.
POOL_ROWS = _struct(("encounter_id", _LONG), ("kind", _STR), ("saved_at", _TS),
                    ("sheet_row", _INT), ("id", _STR), ("name", _STR),
                    ("armor_class", _STR), ("hitpoints", _STR))

# Saved active lists.
SNAPSHOT_ROWS = _struct(("encounter_id", _LONG), ("saved_at", _TS), ("row_pos", _INT),
                        ("id", _STR), ("name", _STR), ("armor_class", _INT),
                        ("hitpoints", _LONG), ("initiative", _INT), ("indicator", _STR))

_REQUEST_HEAD = (("request_id", _LONG), ("encounter_id", _LONG), ("ts", _TS),
                 ("received_at", _TS))
_SESSION = (("session_id", _STR),)

ENROL_REQUESTS = _struct(*_REQUEST_HEAD, ("kind", _STR), ("entity_id", _LONG),
                         ("initiative", _INT), *_SESSION)
WITHDRAW_REQUESTS = _struct(*_REQUEST_HEAD, ("kind", _STR), ("entity_id", _LONG), *_SESSION)
SPAWN_REQUESTS = _struct(*_REQUEST_HEAD, ("name", _STR), ("armor_class", _INT),
                         ("hitpoints", _LONG), ("amount", _INT), *_SESSION)
DELETE_REQUESTS = _struct(*_REQUEST_HEAD, ("entity_id", _LONG), *_SESSION)
HP_CHANGES = _struct(*_REQUEST_HEAD, ("kind", _STR), ("entity_id", _LONG),
                     ("delta", _LONG), *_SESSION)
TURN_ADVANCES = _struct(*_REQUEST_HEAD, *_SESSION)
CONTROL_REQUESTS = _struct(*_REQUEST_HEAD, ("op", _STR), *_SESSION)
RESTARTS = _struct(*_REQUEST_HEAD, *_SESSION)

TABLES: dict[str, T.StructType] = {
    "pool_rows": POOL_ROWS,
    "snapshot_rows": SNAPSHOT_ROWS,
    "enrol_requests": ENROL_REQUESTS,
    "withdraw_requests": WITHDRAW_REQUESTS,
    "spawn_requests": SPAWN_REQUESTS,
    "delete_requests": DELETE_REQUESTS,
    "hp_changes": HP_CHANGES,
    "turn_advances": TURN_ADVANCES,
    "control_requests": CONTROL_REQUESTS,
    "restarts": RESTARTS,
}

# Request logs and the request_type each one stands for.
REQUEST_LOGS: dict[str, str] = {
    "enrol_requests": "enrol",
    "withdraw_requests": "withdraw",
    "spawn_requests": "spawn",
    "delete_requests": "delete",
    "hp_changes": "hp",
    "turn_advances": "advance",
    "control_requests": "control",
}

KEY = ["encounter_id", "kind", "entity_id"]
CHARACTER = "character"
CREATURE = "creature"
