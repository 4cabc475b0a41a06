"""Record layouts the jobs work with.

Columns line up by position in every union, difference and insert, so these
lists are ordered.  Readers take the types from the data; the DDL strings
are used only when a job has to declare a table or read headerless text.
"""

from __future__ import annotations

# Business columns of the warehouse adjustment table, in source order.
ADJUSTMENT_COLUMNS = [
    "ID", "SQLDATETIME", "FADJREASON", "FADJTYPE", "FBATCH", "FBDATE", "FCLAIMQTY",
    "FCUSTCODE", "FCUSTLOT", "FEDI", "FEDISNDDTE", "FGROSSWGT", "FLOCATION", "FLOT",
    "FNETWGT", "FNOTES", "FOEDI", "FOEDISNDTE", "FOWNER", "FPAL", "FPALLETID",
    "FPRODGROUP", "FPRODUCT", "FQTY", "FSEND", "FSEQUENCE", "FSERIAL", "FSTATUS",
    "FSUPLRPROD", "FTRACK", "FMARK",
]

# Count and weight columns: INT in the sources, BIGINT once stored.
ADJUSTMENT_COUNT_COLUMNS = ["FCLAIMQTY", "FGROSSWGT", "FNETWGT", "FPAL", "FQTY"]

SEQUENCE_COLUMN = "sequence"

# Audit columns of the staging table that never take part in a comparison.
AUDIT_COLUMNS = ["sha2", "sequence", "archive_date"]


def _ddl(columns: list[str], types: dict[str, str], default: str) -> str:
    return ", ".join(f"`{c}` {types.get(c, default)}" for c in columns)


# Stored history: ID INT, counts BIGINT, the rest STRING, then the sequence.
HISTORY_DDL = _ddl(ADJUSTMENT_COLUMNS + [SEQUENCE_COLUMN],
                   {"ID": "INT", SEQUENCE_COLUMN: "BIGINT",
                    **{c: "BIGINT" for c in ADJUSTMENT_COUNT_COLUMNS}}, "STRING")

# Source snapshot: ID and counts INT, the rest STRING.
SOURCE_DDL = _ddl(ADJUSTMENT_COLUMNS,
                  {"ID": "INT", **{c: "INT" for c in ADJUSTMENT_COUNT_COLUMNS}}, "STRING")

# Flight history (the merge target), every column text.
FLIGHT_COLUMNS = [
    "id", "fa_flight_id", "log_flight_id", "flight_number", "tail_number",
    "ltv_tail_number", "origin_airport", "departure_gate", "destination_airport",
    "arrival_gate", "scheduled_departure_time", "actual_departure_time",
    "scheduled_arrival_time", "actual_arrival_time", "modified_date_time",
]

# Columns the history keeps from its own row when a feed row updates it.
FLIGHT_TARGET_ONLY = ["id", "log_flight_id", "actual_arrival_time"]

# The recent feed: the flight columns less those only the history holds.
FEED_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_TARGET_ONLY]

FLIGHT_TIME_COLUMNS = [
    "scheduled_departure_time", "actual_departure_time", "scheduled_arrival_time",
    "actual_arrival_time", "modified_date_time",
]

# Message log: an id, a type tag and a JSON payload.
MESSAGE_COLUMNS = ["flight_id", "msg_type", "msg_data"]
START_MESSAGE_TYPE = "StartOfFlight_json"
END_MESSAGE_TYPE = "EndOfFlight_json"

# Text layout of every time held as a string.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
