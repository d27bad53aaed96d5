"""Where patterns match in a text, as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPAN = "struct<start:bigint,end:bigint,value:string>"
_CHUNK = 512


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _place(pieces: Column) -> Column:
    """Spans of pieces (gap, value) that follow each other, and where the last one ends."""
    def add(done: Column, p: Column) -> Column:
        start = done["at"] + p["gap"]
        end = start + F.length(p["value"])
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(start.alias("start"), end.alias("end"), p["value"].alias("value"))).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).cast("bigint").alias("at"), no_spans().alias("spans")), add)


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches with their code-point positions.

    The text between matches gives their places. Chunks of matches are placed by
    themselves and then moved, so a text with very many matches stays cheap.
    """
    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        pieces = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).cast("bigint").alias("gap"), m.alias("value")))
        chunks = let(pieces, lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / _CHUNK).cast("int")), lambda c: _place(F.slice(p, c * _CHUNK + 1, _CHUNK))))
        moves = lambda c: F.aggregate(c, F.array(F.lit(0).cast("bigint")), lambda done, x: F.array_append(done, F.element_at(done, -1) + x["at"]))
        moved = lambda c: F.zip_with(c, F.slice(moves(c), 1, F.size(c)), lambda x, by: F.transform(x["spans"], lambda s: F.struct(
            (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value"))))
        return F.flatten(let(chunks, moved))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(no_spans()))


def written(spans: Column) -> Column:
    """``kind:start:end`` of spans with a kind, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
