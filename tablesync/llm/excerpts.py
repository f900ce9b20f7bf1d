"""Extract or remove word spans from text columns."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.llm.batches import map_column
from tablesync.llm.words import tokenize_whitespace


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract each span's text, from zero-based ``start_word`` to ``end_word`` (exclusive)."""
    return map_column(_extract_chunk_spans, "array<string>", text=text, spans=spans)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans and join the remaining parts with newlines, or return null if no spans."""
    return map_column(
        _remove_chunk_spans, "string", text=F.when(F.size(spans) > 0, text), spans=spans
    )


def _extract_chunk_spans(chunk: pa.RecordBatch) -> list[list[str]]:
    words = tokenize_whitespace(chunk["text"])
    return [
        [
            words.passage(text_idx, span["start_word"], span["end_word"])
            for span in spans or ()
        ]
        for text_idx, spans in enumerate(chunk["spans"].to_pylist())
    ]


def _remove_chunk_spans(chunk: pa.RecordBatch) -> list[str | None]:
    words = tokenize_whitespace(chunk["text"])

    def get_remaining_text(text_idx: int, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (span["start_word"], span["end_word"]) for span in spans
        ):
            parts.append(words.passage(text_idx, cursor, start))
            cursor = max(cursor, end)
        parts.append(words.passage(text_idx, cursor, len(words.starts)))
        return "\n".join(filter(None, parts))

    indexed_spans = enumerate(chunk["spans"].to_pylist())
    return [
        get_remaining_text(text_idx, spans) if spans else None
        for text_idx, spans in indexed_spans
    ]
