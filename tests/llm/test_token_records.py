"""Test that token record files round-trip the output of the tokenizers library exactly."""

from __future__ import annotations

import random
import struct
import zlib
from dataclasses import replace
from itertools import batched

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    order_key,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm import tokenizing
from tripmill.llm.presets import load_word_tokenizer
from tripmill.llm.token_records import (
    frame_record,
    read_token_records,
    unframe_record,
    write_token_records,
)


def corpus():
    rng = random.Random(7)
    texts = ["ΟΔΟΣ e\u0301 \u0301x It'S a<|endoftext|>b \u00a0 \u3000", "a \x01 b!\x01"]
    texts += [generate_text(rng, size) for size in range(60)]
    return make_edge_case_documents(5000) + make_document_rows(texts, first_id=100)


def expected_records(rows, spec):
    tokenizer = Tokenizer.from_str(spec.definition)
    start = 0
    for doc_id, text, _ in sorted(rows, key=order_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, spec.end_id]
        yield doc_id, start, ids
        start += len(ids)


def write_in_shards(spark, rows, folder, spec):
    write_token_records(
        with_conflicting_columns(documents(spark, rows)),
        str(folder),
        spec,
        shard_bytes=10_000,
    )


@pytest.mark.parametrize("changes", [{}, {"by_word": False, "end_id": 70_000}])
def test_records_round_trip_in_order_and_with_seeded_shuffle(spark, tmp_path, changes):
    rows = corpus()
    spec = replace(load_word_tokenizer(), **changes)
    folder = tmp_path / "100% records"
    write_in_shards(spark, rows, folder, spec)
    assert len(list(folder.glob("records/shard-*.rec"))) > 1
    expected = list(expected_records(rows, spec))
    assert (
        list(map(tuple, read_token_records(spark, str(folder)).collect())) == expected
    )

    shuffled, shuffled_rerun = (
        list(map(tuple, read_token_records(spark, str(folder), 5).collect()))
        for _ in range(2)
    )
    assert shuffled == shuffled_rerun != expected
    assert sorted(shuffled, key=lambda record: record[1]) == expected


def test_shards_are_readable_without_index_and_truncation_is_detected(spark, tmp_path):
    folder = tmp_path / "records"
    write_in_shards(
        spark, make_document_rows(["a", None, "b c"]), folder, load_word_tokenizer()
    )
    shards = sorted(folder.glob("records/shard-*.rec"))
    data = b"".join(shard.read_bytes() for shard in shards)
    doc_ids = []
    while data:
        length = int.from_bytes(data[:8], "little") + 16
        doc_ids.append(struct.unpack_from("<?qB", unframe_record(data[:length]))[1])
        data = data[length:]
    assert doc_ids == [1, 2, 3]

    # Deliberately truncate the shard to simulate corruption.
    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_token_records(spark, str(folder)).collect()
    with pytest.raises(FileExistsError):
        write_in_shards(spark, [], folder, load_word_tokenizer())


@pytest.mark.parametrize("remembered_bytes", [1, 2**20])
def test_word_encoding_is_independent_of_cache_size(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered_bytes)
    word_encoder, text_encoder = (
        tokenizing.TextEncoder(replace(load_word_tokenizer(), by_word=flag))
        for flag in (True, False)
    )
    for rows in batched(corpus() * 2, 9):
        texts = pa.array([text or "" for _, text, _ in rows])[1:]
        assert word_encoder.encode(texts) == text_encoder.encode(texts)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_token_records(
        documents(spark, []), str(tmp_path / "records"), load_word_tokenizer()
    )
    assert read_token_records(spark, str(tmp_path / "records")).collect() == []


def test_checksums_are_masked_and_detect_any_corrupted_byte():
    record = frame_record(b"payload")
    crc = zlib.crc32(b"payload")
    assert (
        struct.unpack("<I", record[-4:])[0]
        == ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32
    )
    for offset in range(len(record)):
        with pytest.raises(ValueError, match="damaged"):
            unframe_record(
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
            )
