"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a directory with three components. All integers are little-endian.

``records/shard-NNNNNN.rec``
    Records in ascending ``doc_id`` order, within and across shards. A record consists of the payload length
    (8 bytes), a masked checksum of that length (4), the payload, and a masked checksum of the payload
    (4). The checksum is CRC-32, masked so that data containing its own checksum cannot weaken it. The
    payload consists of a has-id flag (1), the document id (8), the bytes per token (1), and the tokens.
``index``
    Parquet: each record's ``doc_id``, ``shard``, byte ``offset`` and ``length``, and its token offset and count.
``shards``
    Parquet: each shard's totals and global token offset. It is written last and marks the dataset as complete.

Each task writes one shard to a per-attempt temporary file and renames it on completion, so failed or
retried tasks are safe. The directory must be accessible to Arrow from all executors: a shared
mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.llm.arrays import slice_by_weight, rebatch_by_bytes
from tripmill.llm.corpus import KEY_COLUMNS, Corpus
from tripmill.llm.tokenizing import TextEncoder, TokenizerSpec
from tripmill.sources.filesystem import StoragePath

_HEADER_FORMAT = "<?qB"
# The standard CRC masking constant, added to the rotated checksum.
_MASK_DELTA = 0xA282EAD8
_BATCH_BYTES = 2**23

_INDEX_SCHEMA = "doc_id LONG, shard LONG, offset LONG, length LONG, tokens_before LONG, n_tokens LONG"
_SHARDS_SCHEMA = "shard LONG, records LONG, tokens LONG, first_token LONG"
_SEQUENCES_SCHEMA = "doc_id LONG, start LONG, token_ids ARRAY<INT>"


def write_token_records(
    docs: DataFrame, path: str, tokenizer: TokenizerSpec, shard_bytes: int = 2**28
) -> None:
    """Tokenize every document and write the dataset to ``path``, which must not already exist.

    Every row produces a record, including duplicates; an empty or null text produces only the EOS token. Rows
    with a null id sort last. Empty input produces an empty dataset. Other columns are not stored.
    Each shard covers about ``shard_bytes`` of text, or less if cores would otherwise be idle.
    """
    spark = docs.sparkSession
    root = StoragePath(spark, path).absolute()
    if root.exists():
        raise FileExistsError(f"{root} exists already")
    (root / "records").create_folder()
    corpus = Corpus(docs)
    texts = corpus.rows.select(
        *KEY_COLUMNS, corpus.column("doc_id").cast("long").alias("doc_id"), "text"
    )
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, *KEY_COLUMNS
    ).sortWithinPartitions(*KEY_COLUMNS)
    utf8_texts = sorted_texts.select("doc_id", F.make_valid_utf8("text").alias("text"))
    utf8_texts.mapInArrow(
        partial(_write_shard, str(root), tokenizer), _INDEX_SCHEMA
    ).write.parquet(f"{root}/index")

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{root}/index")
    shards = index.groupBy("shard").agg(
        F.count("*").alias("records"), F.sum("n_tokens").alias("tokens")
    )
    first_token = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shards.withColumn("first_token", first_token).write.parquet(f"{root}/shards")


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, ``token_ids`` and ``start``, its global token offset in the dataset.

    Records are fetched by offset, in file order by default. With ``shuffle_seed`` they are read in a seeded random
    order, and only the index is shuffled. A truncated record or a checksum mismatch fails the read.
    """
    return map_token_records(
        spark, path, lambda batch: batch, _SEQUENCES_SCHEMA, shuffle_seed
    )


def map_token_records(
    spark: SparkSession,
    path: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Apply ``function`` to each batch of :func:`read_token_records` in the reading task, which avoids a copy."""
    root = str(StoragePath(spark, path).absolute())
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{root}/shards")
    index = (
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{root}/index").join(shards, "shard")
    )
    entries = index.selectExpr(
        "shard", "offset", "length", "first_token + tokens_before AS start"
    )
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    sorted_entries = entries.repartitionByRange(
        max(shards.count(), 1), sort_key
    ).sortWithinPartitions(sort_key)
    return sorted_entries.mapInArrow(
        lambda batches: map(function, _read_records(root, batches)), schema
    )


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of ``data``, masked by rotating it right 15 bits and adding a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) % 2**32).to_bytes(4, "little")


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with a checksummed length prefix and a trailing checksum."""
    length = len(payload).to_bytes(8, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    """Validate a record's length and checksums and return its payload."""
    length = record[:8]
    length_checksum = record[8:12]
    payload = record[12:-4]
    checksum = record[-4:]
    if masked_checksum(length) != length_checksum or int.from_bytes(
        length, "little"
    ) != len(payload):
        raise ValueError("a record's length is damaged, or the record is cut short")
    if masked_checksum(payload) != checksum:
        raise ValueError("a record's payload is damaged")
    return payload


def _write_shard(
    root: str, tokenizer: TokenizerSpec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the partition's documents to a shard and yield their index entries. Empty partitions are skipped."""
    batches = rebatch_by_bytes(batches, "text", _BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    task_context = TaskContext.get()
    encoder = TextEncoder(tokenizer)
    bytes_per_token = encoder.id_type.itemsize
    filesystem, records_dir = _resolve_filesystem(root)
    temp_path = f"{records_dir}/.attempt-{task_context.taskAttemptId()}"
    written_bytes = written_tokens = 0
    with filesystem.open_output_stream(temp_path) as stream:
        for batch in chain([first_batch], batches):
            sequences = encoder.encode(batch["text"])
            records = [
                frame_record(
                    struct.pack(
                        _HEADER_FORMAT, doc_id is not None, doc_id or 0, bytes_per_token
                    )
                    + ids
                )
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), sequences)
            ]
            stream.write(b"".join(records))
            lengths, token_counts = (
                np.array(list(map(len, records))),
                np.array(list(map(len, sequences))) // bytes_per_token,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(records), task_context.partitionId()),
                    "offset": written_bytes + np.cumsum(lengths) - lengths,
                    "length": lengths,
                    "tokens_before": written_tokens
                    + np.cumsum(token_counts)
                    - token_counts,
                    "n_tokens": token_counts,
                }
            )
            written_bytes, written_tokens = (
                written_bytes + lengths.sum(),
                written_tokens + token_counts.sum(),
            )
    filesystem.move(temp_path, _shard_path(records_dir, task_context.partitionId()))


def _read_records(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, records_dir = _resolve_filesystem(root)
    for batch in batches:
        for row_slice in slice_by_weight(batch["length"].to_numpy(), _BATCH_BYTES):
            entries = batch[row_slice]
            locations = list(
                zip(
                    *(
                        entries[name].to_pylist()
                        for name in ("shard", "offset", "length")
                    )
                )
            )
            payloads = {}
            for shard, shard_locations in groupby(
                sorted(locations), key=lambda location: location[0]
            ):
                with filesystem.open_input_file(
                    _shard_path(records_dir, shard)
                ) as file:
                    for _, offset, length in shard_locations:
                        payloads[shard, offset, length] = unframe_record(
                            file.read_at(length, offset)
                        )
            doc_ids, sequences = zip(
                *(_parse_payload(payloads[location]) for location in locations)
            )
            offsets = np.cumsum([0, *map(len, sequences)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(
                offsets, np.concatenate(sequences).astype(np.int32)
            )
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": entries["start"],
                "token_ids": ids,
            }
            yield pa.record_batch(columns)


def _parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    has_id, doc_id, bytes_per_token = struct.unpack_from(_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(_HEADER_FORMAT)
    )


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and records directory for a Hadoop path, which is not percent-encoded."""
    scheme, _, rest = root.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}/records"
    )


def _shard_path(records_dir: str, shard: int) -> str:
    return f"{records_dir}/shard-{shard:06}.rec"
