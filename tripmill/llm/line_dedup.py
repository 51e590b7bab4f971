"""Near-duplicate line removal using a partition-based edit distance join (Li et al., VLDB 2011).

Exact duplicates are removed first with an aggregation. Each distinct line is then indexed by
``max_edits + 1`` disjoint segments. ``max_edits`` edits cannot change every segment, so a near-duplicate
contains at least one of them unchanged, shifted by at most a few characters. Segment widths depend on
the line's length class, and a line probes only the classes within ``max_edits`` of its own length.

Candidate pairs are never materialized: a semi-join stops at a line's first earlier match, as verified
by :func:`tripmill.llm.edit_distance.within_edit_distance`. Skewed buckets, such as those from templated
text, are split in two stages without losing matches: by a second pigeonhole filter over the alphabet,
then into tiles of bounded size. Only built-in Spark functions are used.

See :mod:`tripmill.llm.corpus` for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import KEY_COLUMNS, Corpus, shuffle_hash_join, saved
from tripmill.llm.edit_distance import within_edit_distance
from tripmill.llm.expressions import index_range, has_word, let, hash_128
from tripmill.scratch import release_materialized, scratch_scope

_POSITION_COLUMNS = [*KEY_COLUMNS, "number"]
_MIN_LENGTH_CLASS_WIDTH = 8


def remove_similar_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 24,
    crowded_lines: int = 32,
    tile_lines: int = 1024,
) -> DataFrame:
    """Remove every line that is within ``max_edits`` edits of an earlier line.

    Lines are split on ``\\n`` and ordered by document, then by line number. Each line is compared with
    the original input, including lines that are themselves removed. Lines with no words are always kept.
    Lines shorter than ``min_chars`` characters only match exact duplicates, since two edits can change
    their meaning. ``crowded_lines`` and ``tile_lines`` are the thresholds for splitting buckets and do
    not affect the result.

    Replaces ``text`` with the remaining lines. Adds ``n_lines`` and ``removed_lines`` (0-based line numbers).
    """
    if _get_length_class(min_chars, max_edits) <= max_edits:
        raise ValueError("min_chars is too small to give a line max_edits + 1 segments")
    corpus = Corpus(docs)
    split_lines = F.split("text", "\n")
    lines_df = corpus.rows.select(
        *KEY_COLUMNS, F.posexplode(split_lines).alias("number", "line")
    ).filter(has_word(F.col("line")))
    with scratch_scope() as scope:
        distinct_df, exact_duplicates_df = _split_exact_duplicates(
            lines_df, max_edits, min_chars
        )
        bucketed_df = _assign_lines_to_buckets(
            distinct_df, lines_df, max_edits, crowded_lines
        )
        near_duplicates_df = _find_near_duplicates(bucketed_df, max_edits, tile_lines)
        line_numbers = F.sort_array(F.collect_set("number")).alias("removed")
        removals_df = scope.keep(
            saved(
                exact_duplicates_df.unionByName(near_duplicates_df)
                .groupBy(*KEY_COLUMNS)
                .agg(line_numbers)
            )
        )

    removed = F.col("removed")
    remaining_lines = let(
        split_lines,
        lambda lines: F.transform(
            F.array_except(index_range(F.size(lines)), removed), lambda i: lines[i]
        ),
    )
    return corpus.result(
        corpus.with_findings(removals_df),
        text=F.when(removed.isNull(), F.col("text")).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        n_lines=F.size(split_lines).cast("long"),
        removed_lines=F.coalesce(removed, F.array()),
    )


def _split_exact_duplicates(
    lines_df: DataFrame, max_edits: int, min_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Return the positions of first occurrences (with their ``buckets``) and the positions of exact duplicates.

    Lines are compared by hash, so no text is shuffled.
    """
    # UTF-32 is fixed-width (four bytes per character), so substring access needs no scan from the start.
    encoded_df = lines_df.withColumn("code_points", F.encode("line", "UTF-32"))
    buckets = F.when(
        F.length("code_points") >= 4 * min_chars,
        _compute_probe_buckets(F.col("code_points"), max_edits),
    )
    hashed_df = saved(
        encoded_df.select(
            *_POSITION_COLUMNS, *hash_128(F.col("line")), buckets.alias("buckets")
        )
    )
    duplicate_hashes_df = saved(
        hashed_df.groupBy("hash_a", "hash_b")
        .agg(
            F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_first = F.col("first").isNull() | (
        F.col("first") == F.struct(*_POSITION_COLUMNS)
    )
    output_columns = is_first.alias("is_first"), F.when(
        is_first, F.col("buckets")
    ).alias("buckets")
    flagged_df = saved(
        shuffle_hash_join(
            hashed_df, duplicate_hashes_df, ["hash_a", "hash_b"], "left"
        ).select(*_POSITION_COLUMNS, *output_columns)
    )
    release_materialized(hashed_df, duplicate_hashes_df)
    return flagged_df.filter("is_first").select(
        *_POSITION_COLUMNS, "buckets"
    ), flagged_df.filter("NOT is_first").select(*_POSITION_COLUMNS)


def _compute_probe_buckets(code_points: Column, max_edits: int) -> Column:
    """Return the buckets a line probes. The line is indexed in the first ``max_edits + 1``, one per segment.

    A match always has an unchanged segment ``i`` with at most ``i`` edits before it and
    ``max_edits - i`` after it. Segments are anchored to the nearer end of the line, so the first
    and last segments need no shifted probes.
    """
    segments = range(max_edits + 1)
    max_shifts = [min(segment, max_edits - segment) for segment in segments]
    probes = [(segment, 0) for segment in segments]
    probes += [
        (i, sign * shift)
        for i in segments
        for shift in range(1, max_shifts[i] + 1)
        for sign in (-1, 1)
    ]
    length = (F.length(code_points) / 4).cast("int")

    def get_class_buckets(length_class: Column) -> Column:
        width = (length_class / len(segments)).cast("int")

        def hash_segment(segment: int, shift: int) -> Column:
            start = (
                segment * width
                if 2 * segment <= max_edits
                else length - (len(segments) - segment) * width
            )
            return F.xxhash64(
                length_class,
                F.lit(segment),
                code_points.substr(4 * (start + shift) + 1, 4 * width),
            )

        return F.array(*(hash_segment(*probe) for probe in probes))

    line_class, lower_class, upper_class = (
        _get_length_class(length + delta, max_edits)
        for delta in (0, -max_edits, max_edits)
    )
    adjacent_buckets = F.when(
        lower_class < upper_class,
        get_class_buckets(lower_class + upper_class - line_class),
    ).otherwise(F.array())
    return F.concat(get_class_buckets(line_class), adjacent_buckets)


def _get_length_class[Length: (int, Column)](length: Length, max_edits: int) -> Length:
    """Round ``length`` down to the lower bound of its length class.

    Lines in a class share a segment layout. ``max_edits`` edits can reach at most one other class.
    """
    return length - length % max(2 * max_edits, _MIN_LENGTH_CLASS_WIDTH)


def _assign_lines_to_buckets(
    distinct_df: DataFrame, lines_df: DataFrame, max_edits: int, crowded_lines: int
) -> DataFrame:
    """Return each ``line`` with every ``bucket`` that may contain a match, and whether it is ``indexed`` there."""
    probes_df = distinct_df.select(
        *_POSITION_COLUMNS, F.posexplode("buckets").alias("probe", "bucket")
    ).select(
        *_POSITION_COLUMNS, "bucket", (F.col("probe") <= max_edits).alias("indexed")
    )
    bucket_sizes_df = probes_df.groupBy("bucket").agg(
        F.count("*").alias("lines"), F.max("indexed").alias("filled")
    )
    is_skewed = (F.col("lines") > crowded_lines).alias("crowded")
    candidate_buckets_df = saved(
        bucket_sizes_df.filter("lines > 1 AND filled").select("bucket", is_skewed)
    )
    entries_df = saved(
        shuffle_hash_join(probes_df, candidate_buckets_df, "bucket")
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.collect_set(F.struct("bucket", "indexed", "crowded")).alias("entries"))
    )

    def split_skewed_buckets(alphabet_hashes: Column) -> Column:
        def split_entry(entry: Column) -> Column:
            sub_entries = F.transform(
                alphabet_hashes,
                lambda h: entry.withField("bucket", F.xxhash64(entry["bucket"], h)),
            )
            return F.when(entry["crowded"], sub_entries).otherwise(F.array(entry))

        return F.flatten(F.transform("entries", split_entry))

    alphabet_hashes = F.when(
        F.array_contains("entries.crowded", True),
        _hash_alphabet_partitions(F.col("line"), max_edits),
    )
    candidates_df = shuffle_hash_join(
        lines_df, entries_df, _POSITION_COLUMNS
    ).withColumn("place", F.struct(*_POSITION_COLUMNS))
    return saved(
        candidates_df.select(
            "place", "line", F.inline(let(alphabet_hashes, split_skewed_buckets))
        ).drop("crowded")
    )


def _hash_alphabet_partitions(line: Column, max_edits: int) -> Column:
    """Split the alphabet into ``2 * max_edits + 1`` partitions and hash the line's characters in each.

    An edit affects at most two partitions, so near-duplicates share at least one hash. Lines that
    differ by a whole word rarely do, regardless of the word's position.
    """
    num_partitions = 2 * max_edits + 1

    def hash_projections(code_points: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(num_partitions - 1)),
            lambda partition: F.xxhash64(
                partition,
                F.filter(code_points, lambda code: code % num_partitions == partition),
            ),
        )

    return let(
        F.transform(F.split(line, ""), lambda character: F.ascii(character)),
        hash_projections,
    )


def _find_near_duplicates(
    bucketed_df: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the positions of lines that are near-duplicates of an earlier line indexed in one of their buckets."""
    oversized_df = (
        bucketed_df.filter("indexed")
        .groupBy("bucket")
        .count()
        .filter(F.col("count") > tile_lines)
    )
    tile_counts_df = saved(
        oversized_df.select(
            "bucket", F.ceil(F.col("count") / tile_lines).cast("int").alias("tiles")
        )
    )
    tiled_df = bucketed_df.join(tile_counts_df, "bucket", "left").fillna(1, ["tiles"])
    index_df = tiled_df.filter("indexed").select(
        F.col("bucket").alias("its_bucket"),
        F.pmod(F.hash("place"), "tiles").alias("its_tile"),
        F.col("place").alias("its_place"),
        F.col("line").alias("its_line"),
    )
    probes_df = tiled_df.select(
        "bucket", "place", "line", F.explode(index_range(F.col("tiles"))).alias("tile")
    )
    is_earlier_candidate = F.expr(
        "bucket = its_bucket AND tile = its_tile AND its_place < place"
    )
    is_similar = within_edit_distance(F.col("line"), F.col("its_line"), max_edits)
    return probes_df.join(
        index_df, is_earlier_candidate & is_similar, "left_semi"
    ).select("place.*")
