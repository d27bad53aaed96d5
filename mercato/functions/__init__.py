"""Column expressions: payload parsing, time parsing, calendar parts, text keys."""

from mercato.functions.payload import decode_utf8, parse_order_payload, payload_reject_reason
from mercato.functions.timeparse import parse_event_time, parse_strict_time
from mercato.functions.calendar import utc_date, utc_month, utc_hour, utc_day_of_week, utc_week_start, days_between, hours_between
from mercato.functions.money import read_money, read_number, read_int

__all__ = [
    "decode_utf8", "parse_order_payload", "payload_reject_reason",
    "parse_event_time", "parse_strict_time",
    "utc_date", "utc_month", "utc_hour", "utc_day_of_week", "utc_week_start",
    "days_between", "hours_between",
    "read_money", "read_number", "read_int",
]
