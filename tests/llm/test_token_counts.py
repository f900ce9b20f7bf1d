"""Test that document boundaries are recovered from binary token files at any block size."""

import random

import numpy as np
import pytest

from tablesync.llm.token_counts import list_token_files, scan_documents
from tests.support import row_multiset, table

SEPARATOR_TOKEN_ID = 0x0101


def write(path, lengths, dtype, unterminated_length=0):
    """Write a token file with documents of the given lengths and return the expected scan rows."""
    # These two tokens would decode as a separator if a read were misaligned by one byte.
    filler = [0x0100, 0x0001] * 300
    tokens = []
    rows = []
    for doc_index, length in enumerate(
        [*lengths, unterminated_length] if unterminated_length else lengths
    ):
        rows.append((doc_index, len(tokens), length, doc_index < len(lengths)))
        tokens += filler[:length] + [SEPARATOR_TOKEN_ID] * (doc_index < len(lengths))
    path.parent.mkdir(exist_ok=True)
    np.array(tokens, dtype).tofile(path)
    return rows


@pytest.mark.parametrize(
    ("dtype", "block_bytes"), [("<u2", 2), ("<u2", 37), (">u4", 1 << 20)]
)
def test_round_trip(spark, tmp_path, dtype, block_bytes):
    rng = random.Random(0)
    file_specs = {
        "many.bin": ([rng.choice([0, 1, 17, 18, 90]) for _ in range(100)], 0),
        "in folder/cut off.bin": ([0, 0, 500], 40),
        "no separator.bin": ([], 3),
        "empty.bin": ([], 0),
    }
    expected = [
        (name, *row)
        for name, (lengths, unterminated_length) in file_specs.items()
        for row in write(tmp_path / name, lengths, dtype, unterminated_length)
    ]
    files_df = list_token_files(spark, str(tmp_path))
    assert row_multiset(
        scan_documents(files_df, str(tmp_path), SEPARATOR_TOKEN_ID, dtype, block_bytes)
    ) == row_multiset(expected)


def test_handles_duplicate_null_and_empty_file_listings(spark, tmp_path):
    write(tmp_path / "a", [2], "<u2")
    rows = [("a", 6, "x"), ("a", 6, "y"), (None, 2, "z"), ("b", None, None)]
    files_df = table(spark, "file string, length long, block string", rows)
    assert row_multiset(
        scan_documents(files_df, str(tmp_path), SEPARATOR_TOKEN_ID)
    ) == row_multiset([("a", 0, 0, 2, True)])
    assert scan_documents(
        files_df.limit(0), str(tmp_path), SEPARATOR_TOKEN_ID
    ).isEmpty()


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends inside a token.*torn.bin"):
        scan_documents(
            list_token_files(spark, str(tmp_path)), str(tmp_path), SEPARATOR_TOKEN_ID
        )
