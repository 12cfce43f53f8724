"""Remove duplicated substrings from documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.naming import quoted
from sluicebox.llm.repeats.windows import find_repeated_spans
from sluicebox.llm.tasks import map_column

# Merge overlapping spans. With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
_MERGE_SPANS_SQL = """zip_with(
    filter(starts, (start, place) -> place = 0 OR start > ends[place - 1]),
    filter(ends, (stop, place) -> place = size(ends) - 1 OR starts[place + 1] > stop),
    (start, stop) -> named_struct('start', start, 'end', stop)
)"""


def add_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    name: str = "spans",
) -> DataFrame:
    """Add a column `name` with the maximal duplicated byte ranges `[start, end)` of `text`.

    A byte is duplicated if it is covered by a substring of `min_bytes` UTF-8 bytes that also occurs at an
    earlier position, ordered by `doc_id` and then offset. If `keep_first` is false, any other occurrence
    counts. Substrings never cross documents, may overlap, and are all matched against the original input.

    All rows and columns are preserved, except that an existing column `name` is replaced. Null, empty or
    short texts have no spans. Rows with the same id and text count as one document, not as duplicates.
    Different texts with the same id are ordered deterministically, and null ids sort last. Empty input
    produces empty output.
    """
    if min_bytes < 1:
        raise ValueError(f"a repeat has at least one byte, not {min_bytes}")
    key_cols = [
        F.expr(f"coalesce(bigint(doc_id), {2**63 - 1}) AS doc"),
        F.xxhash64("text").alias("variant"),
    ]
    raw_spans = find_repeated_spans(
        documents.select(*key_cols, F.expr("binary(text) AS text")),
        min_bytes,
        keep_first,
    )
    sorted_bounds = (
        F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "end")
    )
    spans = (
        raw_spans.groupBy("doc", "variant")
        .agg(*sorted_bounds)
        .selectExpr("doc", "variant", f"{_MERGE_SPANS_SQL} AS spans")
    )
    row_struct = F.struct(*map(quoted, documents.drop(name).columns)).alias("document")
    joined = documents.select(*key_cols, row_struct).join(
        spans, ["doc", "variant"], "left"
    )
    return joined.select("document.*", F.coalesce("spans", F.array()).alias(name))


def remove_spans_from_bytes(text: Column | str, spans: Column | str) -> Column:
    """Return the concatenated bytes of `text` outside `spans`. Null text is treated as empty."""

    def concat_parts(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in _iter_retained_parts(rows)], pa.binary()
        )

    return map_column(
        _build_text_spans_struct(text, spans), lambda: concat_parts, "BINARY"
    )


def remove_spans_from_text(text: Column | str, spans: Column | str) -> Column:
    """Like `remove_spans_from_bytes`, but return a string. Partially removed characters are dropped entirely."""

    def concat_parts(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in _iter_retained_parts(rows)
            ]
        )

    return map_column(
        _build_text_spans_struct(text, spans), lambda: concat_parts, "STRING"
    )


def _build_text_spans_struct(text: Column | str, spans: Column | str) -> Column:
    return F.struct(text, spans).cast(
        "STRUCT<text: BINARY, spans: ARRAY<STRUCT<start: INT, end: INT>>>"
    )


def _iter_retained_parts(rows: pa.StructArray) -> Iterator[list[bytes]]:
    texts, spans = rows.flatten()
    for text, text_spans in zip(texts.fill_null(b"").to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(bound for span in text_spans or () for bound in span.values()),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
