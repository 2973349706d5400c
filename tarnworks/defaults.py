"""Default run timestamp and parameter values for the packaged queries."""

from datetime import date, datetime

RUN_AT = datetime(2025, 6, 10, 4)
FACT_TABLE = "table_a"

LOOKUP_DAY = date(2025, 5, 31)
LOOKUP_HOUR = datetime(2025, 5, 31, 10)
LOOKUP_KEYS = {
    "par_a": "NORD",
    "par_b": "MRA10",
    "sort_a": "KAM4T7Q",
    "sort_b": "BKA2R6D",
    "sort_c": "KAH8W301",
}
