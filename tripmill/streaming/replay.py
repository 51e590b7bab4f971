"""Replay stored tables through a streaming job to backfill its outputs or test restart behavior."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame

from tripmill.functions.quoting import Value, literal
from tripmill.session import run_concurrently
from tripmill.sources.filesystem import StoragePath, temporary_folder
from tripmill.streaming.runner import stream_parquet


def replay(
    source_dfs: Sequence[DataFrame],
    arrival_expr: str,
    cutoffs: tuple[Value, Value],
    folder: str,
    job: Callable[..., None],
) -> None:
    """Stream every row of ``source_dfs`` to ``job`` once, split into three file deliveries.

    ``arrival_expr`` is a SQL expression for a row's arrival time, and ``cutoffs`` are the boundaries
    between deliveries. ``job`` takes one stream per source and returns after processing all available
    data. It runs on the first two deliveries in two micro-batches, then restarts after the third arrives.
    """
    spark = source_dfs[0].sparkSession
    root = StoragePath(spark, folder)
    input_dirs = [
        (root / f"inbox_{index}").create_folder() for index in range(len(source_dfs))
    ]
    delivery_expr = " + ".join(
        f"IF({arrival_expr} >= {literal(cutoff)}, 1, 0)" for cutoff in cutoffs
    )

    with temporary_folder(root, "undelivered") as staging_dir:

        def stage_source(index: int) -> None:
            deliveries_df = source_dfs[index].selectExpr(
                "*", f"{delivery_expr} AS delivery"
            )
            deliveries_df.write.partitionBy("delivery").parquet(
                str(staging_dir / input_dirs[index].name), compression="zstd"
            )

        run_concurrently(spark, stage_source, range(len(source_dfs)))
        for delivery_ids in ([0, 1], [2]):
            max_files = max(
                sum(
                    _deliver_batch(staging_dir / input_dir.name, input_dir, delivery_id)
                    for delivery_id in delivery_ids
                )
                for input_dir in input_dirs
            )
            files_per_batch = max(1, ceil(max_files / len(delivery_ids)))
            job(
                *(
                    stream_parquet(spark, str(input_dir), df.schema, files_per_batch)
                    for df, input_dir in zip(source_dfs, input_dirs)
                )
            )


def _deliver_batch(
    staging_dir: StoragePath, input_dir: StoragePath, delivery_id: int
) -> int:
    """Move a staged delivery into ``input_dir`` if it is not empty, and return its file count."""
    delivery_dir = staging_dir / f"delivery={delivery_id}"
    if file_count := len(delivery_dir.children()):
        delivery_dir.move_to(input_dir / f"delivery_{delivery_id}")
    return file_count
