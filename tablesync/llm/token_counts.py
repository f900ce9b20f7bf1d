"""Document boundaries and token counts for flat, unindexed token files.

Each file is a raw array of token ids in which a separator terminates each document. Files are split
into blocks, tasks search the blocks for separators, and a prefix scan gives each block the number
of preceding documents and the end offset of the last one. Token data is never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.values import raise_validation_error
from tablesync.llm.arrays import lengths_to_offsets
from tablesync.llm.batches import Columns, to_list_array, map_chunks
from tablesync.llm.expressions import integer_divide
from tablesync.operators.ordering import with_preceding_totals
from tablesync.sources.filesystem import Folder
from tablesync.sources.scratch import materialize, materialize_with_metrics

_BLOCKS_PER_TASK = 8
_BLOCKS_PER_SCAN_STEP = 1024


def list_token_files(
    spark: SparkSession, base_path: str, pattern: str = "*.bin"
) -> DataFrame:
    """List matching files as ``file`` (relative to ``base_path``) and ``length`` (in bytes)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    relative_path = F.substr(
        "path", F.lit(len(Folder(spark, base_path).url) + 2)
    ).alias("file")
    return (
        reader.option("pathGlobFilter", pattern)
        .load(base_path)
        .select(relative_path, "length")
    )


def scan_documents(
    files_df: DataFrame,
    base_path: str,
    separator: int,
    dtype: str = "<u2",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document in ``files_df``, a listing in the ``list_token_files`` format.

    ``position`` is the document's zero-based index in its file, ``start`` is the offset of its
    first token, and ``n_tokens`` excludes the separator. Consecutive separators produce an empty
    document, and a document may span any number of blocks. Tokens after a file's last separator
    form a document with ``terminated`` set to false.

    Empty files and rows with a null ``file`` or ``length`` are skipped, and the listing is
    deduplicated. Other columns are ignored. A file that ends mid-token fails the job.
    """
    token_bytes = np.dtype(dtype).itemsize
    block_tokens = max(block_bytes // token_bytes, 1)
    filesystem, root_path = Folder(files_df.sparkSession, base_path).for_executors()

    def find_end_offsets(file: str, block: int, file_tokens: int) -> np.ndarray:
        start = block * block_tokens
        count = min(block_tokens, file_tokens - start)
        with filesystem.open_input_file(f"{root_path}/{file}") as reader:
            tokens = np.frombuffer(
                reader.read_at(count * token_bytes, start * token_bytes), dtype, count
            )
        end_offsets = start + np.flatnonzero(tokens == separator)
        is_unterminated = start + count == file_tokens and tokens[-1] != separator
        return np.append(end_offsets, file_tokens) if is_unterminated else end_offsets

    def scan_blocks(batch: pa.RecordBatch) -> Columns:
        end_offsets = [find_end_offsets(**block) for block in batch.to_pylist()]
        return *batch.columns, to_list_array(
            np.concatenate(end_offsets), lengths_to_offsets(list(map(len, end_offsets)))
        )

    schema = "file string, block long, file_tokens long, ends array<long>"
    boundaries_df = materialize(
        map_chunks(
            _split_into_blocks(files_df, token_bytes, block_tokens), scan_blocks, schema
        )
    )
    prefix_aggs = {
        "earlier": (F.sum, F.size("ends")),
        "last_end": (F.max, F.array_max("ends")),
    }
    scan_step = integer_divide(F.col("block"), _BLOCKS_PER_SCAN_STEP)
    return (
        with_preceding_totals(
            boundaries_df, ["file"], scan_step, ["block"], prefix_aggs
        )
        .fillna({"earlier": 0, "last_end": -1})
        .withColumn("previous", F.array_prepend("ends", F.col("last_end")))
        .selectExpr(
            "file", "file_tokens", "earlier", "posexplode(arrays_zip(previous, ends))"
        )
        .where("col.ends IS NOT NULL")
        .selectExpr(
            "file",
            "earlier + pos AS position",
            "col.previous + 1 AS start",
            "col.ends - col.previous - 1 AS n_tokens",
            "col.ends < file_tokens AS terminated",
        )
    )


def _split_into_blocks(
    files_df: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per file block, partitioned into a few blocks per task for any file size."""
    grouped_files = files_df.where("file IS NOT NULL AND length > 0").groupBy("file")
    file_bytes = F.max("length").cast("long")
    truncation_error = raise_validation_error(
        "The file ends inside a token", F.struct("file")
    )
    token_count = F.when(
        file_bytes % token_bytes == 0, integer_divide(file_bytes, token_bytes)
    ).otherwise(truncation_error)
    block_indices = F.sequence(
        F.lit(0), integer_divide(F.col("file_tokens") - 1, block_tokens)
    )
    blocks_df = grouped_files.agg(token_count.alias("file_tokens")).withColumn(
        "block", F.explode(block_indices)
    )
    blocks_df, metrics = materialize_with_metrics(blocks_df, count=F.count("*"))
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["count"] // _BLOCKS_PER_TASK)
    return blocks_df.select("file", "block", "file_tokens").repartition(num_partitions)
