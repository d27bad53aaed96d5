"""Timestamp parsing that does not depend on the session time zone.

Texts without a zone are read as UTC; the result is an instant
(``TimestampType``). Impossible dates such as 2022-02-30 give NULL.
"""

from pyspark.sql import Column, functions as F

# 'YYYY-MM-DD HH:MM:SS' or ISO 8601 with optional T, fraction and zone offset.
_LENIENT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"
# 'YYYY-MM-DD HH:MM:SS' or the same with T, nothing else.
_STRICT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX"


def _normalise(text: Column) -> Column:
    t = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    t = F.regexp_replace(t, r"Z$", "+00:00")
    t = F.regexp_replace(t, r"(:\d{2}(?:\.\d+)?[+-]\d{2})$", "$1:00")
    t = F.regexp_replace(t, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(t.rlike(r"[+-]\d{2}:\d{2}$"), t).otherwise(F.concat(t, F.lit("+00:00")))


def _plain(text: Column) -> Column:
    # 'YYYY-MM-DD HH:MM:SS' or with T: 19 characters, separator at position 11.
    return (F.length(text) == 19) & F.substring(text, 11, 1).isin(" ", "T")


def _parse_plain(text: Column) -> Column:
    # The fixed pattern rejects any other layout; no regular expression needed.
    return F.try_to_timestamp(F.concat(F.translate(text, "T", " "), F.lit("+00:00")),
                              F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def parse_event_time(text: Column) -> Column:
    """Lenient parse of a milestone text; any other layout gives NULL.

    The common layout takes a fast path; fractions and zone offsets go through
    a pattern check and normalisation.
    """
    return (F.when(_plain(text), _parse_plain(text))
            .when(text.rlike(_LENIENT), F.try_to_timestamp(_normalise(text), F.lit(_FORMAT))))


def parse_strict_time(text: Column) -> Column:
    """Strict 'YYYY-MM-DD HH:MM:SS' (or with T) read as UTC; NULL when invalid."""
    return F.when(_plain(text) & text.rlike(_STRICT), _parse_plain(text))
