"""Byte-level BPE encoding and decoding with Spark higher-order functions.

Texts are pre-tokenized into words with a regex. Each word is encoded by a fold over its bytes that merges
the leftmost lowest-ranked adjacent pair at each step, using a literal rank map. The fold is expensive,
so it runs once per distinct frequent word, and a bounded cache of those encodings is broadcast. Cache
misses are encoded inline, which avoids shuffling the corpus's texts or token ids. Decoding concatenates
the byte strings of the ids. Python only handles pre-tokenization and cache lookups; all merges run
in Spark.

See :mod:`tripmill.llm.corpus` for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from tripmill.llm.corpus import Corpus, saved
from tripmill.llm.expressions import index_range, concat_bytes, let
from tripmill.llm.frequency import select_most_frequent
from tripmill.llm.word_splitting import (
    TOKEN_PARTS_TYPE,
    SPLIT_PATTERN,
    count_words,
    lookup_token_ids,
)
from tripmill.scratch import scratch_scope

_MAX_CACHED_WORD_BYTES = 32
_CHUNK_BYTES = 128
_REFOLD_TOKEN_LIMITS = [3, 64, 2**31 - 1]
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_MERGE_TABLES_TYPE = pa.struct(
    {
        "ranks": pa.list_(pa.map_(pa.int64(), pa.int64())),
        "two_bytes": pa.list_(pa.int64()),
        "last_byte": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank, which is also the token id, and a pre-tokenization regex.

    Like the standard patterns, ``pattern`` must match every character and start a new word at a space that
    follows a visible ASCII character. Character classes are defined by the installed ``regex`` package.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(byte not in self.ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left_id, right_id, merged_rank)`` for each token pair whose concatenation is also a token."""
        for token, rank in self.ranks.items():
            for split_at in range(1, len(token)):
                if token[:split_at] in self.ranks and token[split_at:] in self.ranks:
                    yield self.ranks[token[:split_at]], self.ranks[
                        token[split_at:]
                    ], rank


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, remembered_words: int = 2**20
) -> DataFrame:
    """Add ``token_ids`` to each document. An empty text produces an empty array. No special tokens are used.

    ``remembered_words`` caps how many short words have their encodings collected and broadcast as a cache.
    It does not affect the result.
    """
    corpus = Corpus(docs)
    text = F.make_valid_utf8("text")
    pattern = vocabulary.pattern
    word_cache = _build_word_cache(
        corpus.rows.select(text.alias("text")), vocabulary, remembered_words
    )
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(word_cache)

    def lookup_cached_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from lookup_token_ids(texts, pattern, broadcast_cache.value)

    def encode_parts(builder: _MergeExpressionBuilder) -> Column:
        def encode_part(part: Column) -> Column:
            return let(
                part["word"],
                lambda word: F.when(word.isNull(), part["ids"]).otherwise(
                    builder.encode(word)
                ),
            )

        return F.transform("parts", encode_part)

    parts_df = _with_optimizer_barrier(
        corpus.rows, "parts", F.arrow_udf(lookup_cached_ids, TOKEN_PARTS_TYPE)(text)
    )
    return corpus.result(
        _with_merges(parts_df, "ids", vocabulary, encode_parts),
        token_ids=F.flatten("ids"),
    )


def decode_sequences(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    A null array decodes to null. An out-of-vocabulary id raises an error.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    token_table = pa.array(
        [[id_to_token.get(rank) for rank in range(max(id_to_token) + 1)]],
        pa.list_(pa.binary()),
    )
    unknown_id_error = F.raise_error(F.lit("a token id is not in the vocabulary"))

    def decode_ids(token_bytes: Column) -> Column:
        return F.transform(
            "token_ids",
            lambda token_id: F.coalesce(F.get(token_bytes, token_id), unknown_id_error),
        )

    barrier_df = _with_optimizer_barrier(sequences, "token_ids", F.col("token_ids"))
    token_bytes_df = _with_literal(
        barrier_df, "decoded", token_table, "array<string>", decode_ids
    )
    return token_bytes_df.withColumn("decoded", concat_bytes(F.col("decoded")))


def _with_optimizer_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set a column through a generator so that the optimizer cannot collapse the projections on either side.

    It could otherwise move a Python UDF into a lambda, or leave a large constant as a column on every row.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def _build_word_cache(
    texts: DataFrame, vocabulary: Vocabulary, max_words: int
) -> pa.RecordBatch:
    """Precompute ``ids`` for each frequent ``word``. A word in the vocabulary maps to its own id, overriding merges."""
    word_counts = (
        texts.mapInArrow(
            partial(count_words, pattern=vocabulary.pattern), "word BINARY, count LONG"
        )
        .where(F.length("word") <= _MAX_CACHED_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with scratch_scope():
        top_words = select_most_frequent(
            saved(word_counts.where("count > 1")), "count", max_words
        ).select("word")
        encoded = _with_merges(
            top_words, "ids", vocabulary, lambda builder: builder.encode(F.col("word"))
        ).toArrow()
    tokens = pa.table(
        [list(vocabulary.ranks), [[rank] for rank in vocabulary.ranks.values()]],
        schema=encoded.schema,
    )
    return pa.concat_batches([*encoded.to_batches(), *tokens.to_batches()])


@dataclass(frozen=True)
class _MergeExpressionBuilder:
    """Builds the fold expression that applies BPE merges to a word.

    During the fold, each token is packed into one integer. From high bits to low, it holds the rank of its
    merge with the next token, its array index, and its id. The minimum value is therefore the next token to
    merge and includes its own index, avoiding a search. See :func:`_build_merge_tables` for the lookup tables.
    """

    id_bits: int
    ranks: Column
    two_bytes: Column
    last_byte: Column
    lengths: Column

    def encode(self, word: Column) -> Column:
        """Encode a word as an array of token ids.

        A fold takes quadratic time, so long words are encoded in chunks, each overlapping the last few
        tokens before it. If the first overlapping token is unchanged, no merge could have reached further
        back. Otherwise the chunk is retried with a larger overlap, and finally with all preceding tokens.
        """

        def append_chunk(tokens: Column, offset: Column) -> Column:
            def try_overlap(result: Column, overlap: Column) -> Column:
                split = F.size(tokens) - overlap
                first = F.get(tokens, split)

                def splice_tail(tail: Column) -> Column:
                    spliced = F.when(
                        self._id(tail[0]) == self._id(first),
                        F.concat(F.slice(tokens, 1, split), tail),
                    )
                    return F.when(split > 0, spliced).otherwise(tail)

                begin = F.when(
                    split > 0,
                    offset - self._length(F.slice(tokens, split + 1, overlap)),
                ).otherwise(0)
                tail = let(
                    F.least(offset + _CHUNK_BYTES, F.length(word)),
                    lambda end: self._fold(word, begin, end),
                )
                return F.coalesce(result, let(tail, splice_tail))

            return F.aggregate(
                F.lit(_REFOLD_TOKEN_LIMITS),
                F.lit(None).cast("array<long>"),
                try_overlap,
            )

        packed = F.aggregate(
            index_range(F.length(word), _CHUNK_BYTES),
            F.array().cast("array<long>"),
            append_chunk,
        )
        return F.transform(packed, lambda token: self._id(token).cast("int"))

    def _fold(self, word: Column, begin: Column, end: Column) -> Column:
        """Merge the bytes in ``[begin, end)`` until no mergeable pair remains, and return the packed tokens."""

        def init_token(position: Column, index: Column) -> Column:
            def crc_key(width: int) -> Column:
                return F.shiftright(
                    F.crc32(word.substr(position, F.lit(width))), 32 - 8 * width
                )

            token = F.when(position < end, self.two_bytes[crc_key(2)]).otherwise(
                self.last_byte[crc_key(1)]
            )
            return token + F.shiftleft(index.cast("long"), self.id_bits)

        def merge_all(byte_tokens: Column) -> Column:
            return F.aggregate(
                byte_tokens, byte_tokens, lambda tokens, _: self._merge_best(tokens)
            )

        return let(F.transform(F.sequence(begin + 1, end), init_token), merge_all)

    def _merge_best(self, tokens: Column) -> Column:
        def merge_pair(best: Column, pos: Column) -> Column:
            """Merge ``best`` at index ``pos`` with the next token, then re-rank the result and its predecessor."""
            rank = F.shiftright(best, self._rank_shift)

            def update_token(token: Column, i: Column) -> Column:
                merged = self._ranked(
                    best - self._id(best) + rank, F.get(tokens, pos + 2)
                )
                shifted = token - 2**self.id_bits
                reranked = self._ranked(token, rank)
                return (
                    F.when(i > pos, shifted)
                    .when(i < pos - 1, token)
                    .when(i < pos, reranked)
                    .otherwise(merged)
                )

            return F.transform(F.array_remove(tokens, tokens[pos + 1]), update_token)

        def try_merge(best: Column) -> Column:
            merged = let(self._index(best), lambda pos: merge_pair(best, pos))
            return F.when(best < self._no_merge, merged).otherwise(tokens)

        return let(F.array_min(tokens), try_merge)

    def _ranked(self, token: Column, next_token: Column) -> Column:
        rank_bucket = self.ranks[
            self._id(F.shiftleft(token, self.id_bits // 2).bitwiseXOR(next_token))
        ]
        shifted_rank = F.coalesce(rank_bucket[self._id(token)], F.lit(self._no_merge))
        return shifted_rank.bitwiseOR(token.bitwiseAND(2**self._rank_shift - 1))

    def _id(self, token: Column) -> Column:
        return token.bitwiseAND(2**self.id_bits - 1)

    def _index(self, token: Column) -> Column:
        return F.shiftright(
            token.bitwiseAND(2**self._rank_shift - 1), self.id_bits
        ).cast("int")

    def _length(self, tokens: Column) -> Column:
        return F.aggregate(
            tokens, F.lit(0), lambda acc, token: acc + self.lengths[self._id(token)]
        )

    @property
    def _rank_shift(self) -> int:
        return 63 - self.id_bits

    @property
    def _no_merge(self) -> int:
        return 2**63 - 2**self._rank_shift


def _with_merges(
    df: DataFrame,
    name: str,
    vocabulary: Vocabulary,
    body: Callable[[_MergeExpressionBuilder], Column],
) -> DataFrame:
    """Add the column ``body(builder)``. The builder's lookup tables appear in the plan once, however often used."""
    id_bits = (max(vocabulary.ranks.values()) + 1).bit_length()

    def bind_tables(tables: Column, *bound: Column) -> Column:
        if len(bound) == len(_MERGE_TABLES_TYPE):
            return body(_MergeExpressionBuilder(id_bits, *bound))
        return let(
            tables[_MERGE_TABLES_TYPE[len(bound)].name],
            lambda table: bind_tables(tables, *bound, table),
        )

    merge_tables = pa.array(
        [_build_merge_tables(vocabulary, id_bits)], _MERGE_TABLES_TYPE
    )
    return _with_literal(
        df, name, merge_tables, from_arrow_type(_MERGE_TABLES_TYPE), bind_tables
    )


def _build_merge_tables(vocabulary: Vocabulary, id_bits: int) -> dict[str, list]:
    """Build the BPE lookup tables, with ranks pre-shifted into the high bits of a packed token.

    - ``ranks``: the merge ranks. Spark map lookups are linear scans, so the map is split into many small buckets.
      Both ids determine the bucket, in such a way that the left id is a unique key within it.
    - ``two_bytes`` and ``last_byte``: the initial packed token for a byte, with and without a following byte.
      Spark cannot read bytes as an integer, so the same number of high bytes of their CRC-32 is a perfect hash.
    - ``lengths``: the byte length of each token, indexed by id.
    """
    ids = vocabulary.ranks
    shift = 63 - id_bits
    mask = 2**id_bits - 1
    ranks = [[] for _ in range(2**id_bits)]
    two_bytes = [0] * 2**16
    last_byte = [0] * 2**8
    lengths = [0] * 2**id_bits
    for left, right, rank in vocabulary.merges():
        ranks[((left << id_bits // 2) ^ right) & mask].append((left, rank << shift))
    for first, second in product(_SINGLE_BYTES, repeat=2):
        two_bytes[zlib.crc32(first + second) >> 16] = (
            ids.get(first + second, mask) << shift
        ) + ids[first]
    for byte in _SINGLE_BYTES:
        last_byte[zlib.crc32(byte) >> 24] = (mask << shift) + ids[byte]
    for token, rank in ids.items():
        lengths[rank] = len(token)
    return {
        "ranks": ranks,
        "two_bytes": two_bytes,
        "last_byte": last_byte,
        "lengths": lengths,
    }


def _with_literal(
    df: DataFrame,
    name: str,
    value: pa.Array,
    data_type: DataType | str,
    body: Callable[[Column], Column],
) -> DataFrame:
    """Set a column to the result of applying ``body`` to a large constant.

    With ``lit``, the constant would be printed in full in each of the many plan descriptions Spark retains.
    A scalar subquery avoids this, and the optimizer inlines it into the one expression that uses it.
    All of ``body`` runs in interpreted mode, so logic that does not need the constant is faster outside, with codegen.
    """
    constant_df = df.sparkSession.createDataFrame(pa.table({name: value})).select(
        F.col(name).cast(data_type)
    )
    return df.withColumn(name, constant_df.scalar()).withColumn(
        name, let(F.col(name), body)
    )
