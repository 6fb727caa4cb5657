"""Test record round trips with sequential and shuffled reads, and corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest

from armwise.llm import queries
from armwise.llm.records import (
    CorruptRecordError,
    frame,
    read_records,
    unframe,
    write_records,
)
from armwise.llm.tokens import ID_TYPE
from tests.llm.documents import EDGE_CASE_TEXTS, documents, random_text, token_ids
from tests.support import assert_same_rows, records


def masked_crc(data):
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32


def read_without_index(path):
    with path.open("rb") as file:
        while header := file.read(12):
            length, checksum = struct.unpack("<QI", header)
            payload = file.read(length)
            assert checksum == masked_crc(header[:8])
            assert file.read(4) == struct.pack("<I", masked_crc(payload))
            doc_id, has_id, width = struct.unpack_from("<q?B", payload)
            yield doc_id if has_id else None, np.frombuffer(
                payload[10:], f"<u{width}"
            ).tolist()


def test_shards_store_all_rows_in_order_and_support_shuffled_reads(spark, tmp_path):
    texts = (
        EDGE_CASE_TEXTS
        + [random_text(n, n) for n in range(60)]
        + [random_text(1, 40_000)]
    )
    rows = [(None, "no id"), (-3, "a"), (-3, "a"), (-3, "b"), *enumerate(texts)]
    output_dir = tmp_path / "token records"
    index_df = write_records(
        documents(spark, rows[::-1]), str(output_dir), queries.load_word_encoding(), 3
    )
    shards = sorted(output_dir.glob("shard-*"))
    assert [path.suffix for path in shards] == [".records"] * 3
    expected = [(doc_id, token_ids(text)) for doc_id, text in rows]
    assert [
        record for path in shards for record in read_without_index(path)
    ] == expected

    subset_df = index_df.where("doc_id >= 0 AND doc_id % 3 > 0").coalesce(1)
    shuffled_df = subset_df.selectExpr("*", "hash(doc_id) AS lot").sortWithinPartitions(
        "lot"
    )
    actual = records(read_records(shuffled_df, str(output_dir)))
    assert [row["doc_id"] for row in actual] == [
        row.doc_id for row in shuffled_df.collect()
    ]
    for row in actual:
        assert np.frombuffer(row["ids"], ID_TYPE).tolist() == token_ids(
            texts[row["doc_id"]]
        )


def test_detects_corrupt_and_truncated_records():
    record = frame(7, np.array([1, 70_000, 3], ID_TYPE))
    assert unframe(record)[0] == 7 and unframe(record)[1].tolist() == [1, 70_000, 3]
    for offset in range(len(record)):
        # Simulate corruption by flipping one bit or truncating the record.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(CorruptRecordError):
                unframe(corrupted)


def test_empty_input_writes_no_shards_and_existing_output_raises(spark, tmp_path):
    output_dir = str(tmp_path / "records")
    empty_df = documents(spark, [])
    index_df = write_records(empty_df, output_dir, queries.load_word_encoding())
    assert (
        records(read_records(index_df, output_dir))
        == []
        == list(tmp_path.glob("*/shard-*"))
    )
    with pytest.raises(FileExistsError):
        write_records(empty_df, output_dir, queries.load_word_encoding())


def test_report_matches_tokenizer_output(spark, corpus_dir, corpus):
    ids = {
        doc_id: np.array(token_ids(text), ID_TYPE)
        for doc_id, text in sorted(corpus.items())
    }
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (n, offset, len(ids[n]), zlib.crc32(ids[n])) for n, offset in zip(ids, offsets)
    ]
    assert_same_rows(queries.report_token_records(spark, corpus_dir), expected)
