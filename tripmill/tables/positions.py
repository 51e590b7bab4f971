"""Select table rows by file and row position without shuffling the file contents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.quoting import is_in
from tripmill.operators.aggregates import summarize
from tripmill.scratch import materialized
from tripmill.tables.changes import StoredFile
from tripmill.tables.table import Table

# Maximum number of bitmasks broadcast per job, unless a single file has more.
MAX_BROADCAST_MASKS = 200_000

_FILE_PATH_SQL = "concat_ws('/', string(_file.partition), _file.name)"
_POSITION_MATCH_CONDITION = f"{_FILE_PATH_SQL} = _path AND _row DIV 64 = _block AND bit_get(_mask, int(_row % 64)) = 1"


class RowPositionBitmap:
    """A bitmap of the ``_file`` and ``_row`` positions in ``positions_df``, with one mask per non-empty 64-row block.

    Rows are returned as one DataFrame per file group. Evaluating them sequentially keeps memory use bounded.
    """

    def __init__(self, table: Table, positions_df: DataFrame) -> None:
        self._table = table
        block_keys = ["_file", "_row DIV 64 AS _block"]
        self._masks = materialized(
            summarize(
                positions_df, block_keys, _mask="bit_or(shiftleft(1L, int(_row % 64)))"
            )
        )
        file_stats = summarize(
            self._masks, ["_file"], masks="count(*)", least_rows="max(_block) * 64 + 1"
        ).collect()
        self._counts = {
            StoredFile(*file): mask_count for file, mask_count, _ in file_stats
        }
        self._least_rows = sum(stats.least_rows for stats in file_stats)

    @property
    def files(self) -> set[StoredFile]:
        """The files that contain at least one selected row."""
        return set(self._counts)

    def files_exceed(self, rows: int) -> bool:
        """Return whether the total row count of the files exceeds ``rows``.

        Each file's highest position gives a lower bound, so rows are counted only if that bound is inconclusive.
        """
        return bool(self.files) and (
            self._least_rows > rows or self._table.read_files(self.files).count() > rows
        )

    def rows(self) -> list[DataFrame]:
        """Return the selected rows with all columns, including ``_file`` and ``_row``."""
        return [self._joined(files, "left_semi") for files in self._groups()]

    def neighbours(self) -> list[DataFrame]:
        """Return the unselected rows from the same files."""
        return [
            self._joined(files, "left_anti").drop("_file", "_row")
            for files in self._groups()
        ]

    def _joined(self, files: list[StoredFile], how: str) -> DataFrame:
        masks_df = self._masks.selectExpr(
            f"{_FILE_PATH_SQL} AS _path", "_block", "_mask"
        )
        if len(files) < len(self._counts):
            paths = (
                f"{file.partition}/{file.name}" if file.partition else file.name
                for file in files
            )
            masks_df = masks_df.filter(is_in("_path", paths))
        return self._table.read_files(files).join(
            F.broadcast(masks_df), F.expr(_POSITION_MATCH_CONDITION), how
        )

    def _groups(self) -> Iterator[list[StoredFile]]:
        group, total_masks = [], 0
        for file, mask_count in self._counts.items():
            if group and total_masks + mask_count > MAX_BROADCAST_MASKS:
                yield group
                group, total_masks = [], 0
            group.append(file)
            total_masks += mask_count
        if group:
            yield group
