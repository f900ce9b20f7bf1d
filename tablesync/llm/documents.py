"""The expected document schema and helpers for joining operator results back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.checksum import row_hash

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit cells in the ID bitmap, regardless of the number of IDs.
_BITMAP_CELLS = 1 << 21


def select_document_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid column name collisions.

    Null text is replaced with an empty string.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def prefilter_by_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Prefilter rows by ``doc_id`` with a broadcast bitmap of ``ids`` to reduce a join's shuffle.

    False positives are possible: IDs about 134 million apart share a bit, so most rows pass the
    filter in much larger tables.
    """
    bitmask = F.expr("shiftleft(1L, int(doc_id & 63))")
    cell_idx = F.pmod(F.shiftright("doc_id", 6), _BITMAP_CELLS)
    bitmap = ids.groupBy(cell_idx.alias("cell")).agg(F.bit_or(bitmask).alias("bits"))
    is_set = (cell_idx == F.col("cell")) & (F.col("bits").bitwiseAND(bitmask) != 0)
    return texts.join(F.broadcast(bitmap), is_set, "left_semi")


def row_key(*columns: str) -> Column:
    """Build a null-safe join key from ``doc_id`` and hashes of ``text`` and ``columns``."""
    hashes = [
        F.xxhash64(name).alias(f"hash_{i}") for i, name in enumerate(["text", *columns])
    ]
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), *hashes)


def packed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid collisions with temporary columns."""
    return rows.select(
        F.struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()]
    )


def deduplicate_by_key(docs: DataFrame, key: Column, *order_by: str) -> DataFrame:
    """Return one packed ``row`` per ``key``, keeping the one with the highest ``order_by`` values.

    Ties are broken by a hash of the whole row, so the result does not depend on input order.
    """
    sort_key = F.struct(*[F.col("row")[name] for name in order_by], "hash")
    packed_docs = packed(docs, key=key, hash=row_hash(docs.schema))
    return packed_docs.groupBy("key").agg(F.max_by("row", sort_key).alias("row"))


def unpacked(rows: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Reverse ``packed`` and append ``extra_columns``, replacing any columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in names], *extra_columns
    )
