"""Spans found in a text, and the columns that summarise them.

A span is a struct (kind, start, end, base): code points, end exclusive.
``base`` marks the spans that the plain patterns of a kind find by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("base", T.BooleanType()),
    ]
)


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def base_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["base"])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_summary(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Base spans counted by kind and hashed, then the list of all spans."""
    base = base_spans(spans)
    return [
        *[count_kind(base, kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    ]
