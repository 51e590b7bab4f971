"""The landing area: a directory of monthly files awaiting ingestion.

A monthly file is either a single file or a directory of the same name containing part files (pieces).
Part files allow parallel reads and writes, which matters most for gzip, as it is not splittable. Every
CSV part file starts with the header. A directory counts as landed once it has a ``_SUCCESS`` marker.
Landing a month again replaces it. With ``resume``, landed months are skipped instead, so an
interrupted run can continue.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.errors import MissingFileError
from tripmill.functions.quoting import identifier, literal, is_in
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import create_literal_df
from tripmill.operators.skew import repartition_balanced, count_rows_by_group
from tripmill.schemas import INTEGER, TEXT, build_schema, get_column_types
from tripmill.scratch import materialized, scratch_scope
from tripmill.sources import csv_files
from tripmill.sources.filesystem import SUCCESS_MARKER, StoragePath, temporary_folder
from tripmill.sources.monthly import (
    SOURCE_FILENAME_SQL,
    MonthlyFile,
    is_monthly_filename,
)

log = logging.getLogger(__name__)

# A part file holds at most about 100 MB of text. Smaller files are still split to use all cores,
# but not into parts below about 2 MB.
MAX_PIECE_LINES = 1_000_000
MIN_CHUNK_LINES = 20_000

_LINE_SCHEMA = build_schema(filename=TEXT, line=TEXT)
_HEADER_SCHEMA = build_schema(source_file=TEXT, header_line=TEXT)

# By default, a file stream ignores new files with a modification time over a week before the latest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class LandingArea:
    """Reads and writes the monthly files directly under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)

    def has(self, file: MonthlyFile) -> bool:
        """Return whether the file has fully landed."""
        path = self.root / file.name
        return path.is_file() or (path / SUCCESS_MARKER).exists()

    def files(self) -> list[MonthlyFile]:
        """List all fully landed files in chronological order."""
        names = [
            path.name for path in self.root.children() if is_monthly_filename(path.name)
        ]
        return sorted(filter(self.has, map(MonthlyFile.named, names)))

    def require(self, files: Iterable[MonthlyFile]) -> list[str]:
        """Return the paths of ``files``, or raise :class:`MissingFileError` listing those that have not landed."""
        files = list(files)
        if missing := [file.name for file in files if not self.has(file)]:
            raise MissingFileError(f"not landed in {self.root}: {', '.join(missing)}")
        return [str(self.root / file.name) for file in files]

    def header(self, file: MonthlyFile) -> str:
        """Read only the header line of a CSV file, stripping any byte-order mark."""
        path = StoragePath(self.spark, *self.require([file]))
        first_lines = (
            part_file.first_line()
            for part_file in ([path] if path.is_file() else path.children())
        )
        return next(
            (line for line in first_lines if line is not None), ""
        ).removeprefix("\ufeff")

    def read_lines(self, files: Sequence[MonthlyFile]) -> DataFrame:
        """Read the :meth:`data_lines` of plain or gzip CSV files."""
        if not files:
            return create_literal_df(self.spark, [], _LINE_SCHEMA)
        return self.data_lines(
            with_file_metadata(self.spark.read.text(self.require(files))), files
        )

    def stream_text(self, files: Sequence[MonthlyFile]) -> DataFrame:
        """Stream raw CSV lines for :meth:`data_lines`, skipping files already recorded in the checkpoint.

        Each micro-batch reads all new files, since a file limit could split a month's part files across batches.
        """
        names = ",".join(file.name for file in files)
        return with_file_metadata(
            self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS).text(
                f"{self.root}/{{{names}}}"
            )
        )

    def data_lines(self, text: DataFrame, files: Sequence[MonthlyFile]) -> DataFrame:
        """Return ``filename`` and ``line``, dropping empty or space-only lines and one header per part file.

        A scan does not expose line order, so lines matching the header are counted per
        part file, and all but one are added back as data.
        """
        headers = F.create_map(
            *(F.lit(item) for file in files for item in (file.name, self.header(file)))
        )
        is_header = F.make_valid_utf8("line") == headers[F.col("filename")]
        nonblank_df = text.filter("trim(line) != ''")
        counts_df = summarize(
            nonblank_df.filter(is_header),
            ["filename", "piece", "line"],
            copies="count(*)",
        )
        repeats_df = counts_df.filter("copies > 1").selectExpr(
            "filename", "line", "explode(sequence(2, copies))"
        )
        return (
            nonblank_df.filter(~is_header)
            .select(*_LINE_SCHEMA.names)
            .union(repeats_df.select(*_LINE_SCHEMA.names))
        )

    def select_lines(self, file: MonthlyFile, columns: Sequence[str]) -> str:
        """Build a ``SELECT`` for one file's :meth:`data_lines` that lists its part files again on every run.

        The file may be replaced later, so lines starting with ``columns`` (case-insensitive) also count as headers.
        """
        path = StoragePath(self.spark, *self.require([file])).absolute()
        nonblank_sql = f"text.{identifier(str(path))} WHERE trim(value) != ''"
        header_prefix = ",".join(columns).lower()
        is_header = f"""(
            make_valid_utf8(value) = {literal(self.header(file))}
            OR lower(left(value, {len(header_prefix)})) = {literal(header_prefix)})"""
        return f"""
            SELECT value AS line FROM {nonblank_sql} AND NOT {is_header}
            UNION ALL
            SELECT line
            FROM (SELECT max(value) AS line, count(*) AS copies FROM {nonblank_sql} AND {is_header}
                  GROUP BY _metadata.file_name HAVING copies > 1)
            LATERAL VIEW explode(sequence(2, copies)) AS copy"""

    def read_csv(self, files: Sequence[MonthlyFile], schema: StructType) -> DataFrame:
        """Read quoted CSV files, such as those written by :meth:`land_csv`, and add a ``source_file`` column."""
        if not files:
            return create_literal_df(
                self.spark,
                [],
                build_schema(**get_column_types(schema), source_file=TEXT),
            )
        df = csv_files.read_csv(self.spark, self.require(files), schema)
        return df.selectExpr("*", f"{SOURCE_FILENAME_SQL} AS source_file")

    def read_parquet(
        self, files: Sequence[MonthlyFile], schema: StructType | None = None
    ) -> DataFrame:
        """Read Parquet files and add a ``source_file`` column. Columns missing from a month are null.

        If ``schema`` is omitted, the schemas of all the files are merged.
        """
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        return reader.parquet(*self.require(files)).selectExpr(
            "*", f"{SOURCE_FILENAME_SQL} AS source_file"
        )

    def land_parquet(
        self,
        rows: DataFrame,
        resume: bool = False,
        delivered: Iterable[MonthlyFile] = (),
    ) -> list[MonthlyFile]:
        """Write one Parquet dataset per ``source_file`` in ``rows`` and return all of those monthly files.

        Files in ``delivered`` are landed even if they have no rows.
        """
        return self._land_rows(rows, resume, "parquet", {}, delivered)

    def land_csv(self, rows: DataFrame, resume: bool = False) -> list[MonthlyFile]:
        """Write one quoted gzip CSV dataset per ``source_file`` in ``rows`` and return all of those monthly files."""
        options = {**csv_files.WRITE_OPTIONS, "compression": "gzip"}
        return self._land_rows(rows, resume, "csv", options)

    def land_lines(
        self,
        headers: DataFrame,
        lines: DataFrame,
        gzip: bool = False,
        resume: bool = False,
    ) -> list[MonthlyFile]:
        """Write raw text lines as monthly CSV files and return the files.

        ``headers`` has one row per file (``source_file``, ``header_line``) and ``lines`` has one per
        line (``source_file``, a unique ``line_id``, ``line_text``). With ``gzip``, filenames get a ``.gz`` suffix.
        """
        suffix = ".gz" if gzip else ""
        file_stats = headers.join(
            lines.groupBy("source_file").count(), "source_file", "left"
        ).collect()
        files = {
            row.source_file: MonthlyFile.named(row.source_file + suffix)
            for row in file_stats
        }
        if pending := [
            row
            for row in file_stats
            if not (resume and self.has(files[row.source_file]))
        ]:
            partitioned_df = _partition_into_chunks(
                lines,
                headers={row.source_file: row.header_line for row in pending},
                piece_counts={
                    row.source_file: self._piece_count(row["count"] or 0)
                    for row in pending
                },
            )
            suffixed_df = partitioned_df.withColumn(
                "source_file", F.concat("source_file", F.lit(suffix))
            )
            sorted_df = suffixed_df.sortWithinPartitions(
                "source_file", F.asc_nulls_first("line_id")
            )
            options = {
                "compression": "gzip" if gzip else "none",
                "maxRecordsPerFile": "0",
            }
            filenames = [row.source_file + suffix for row in pending]
            self._land(
                sorted_df.select("source_file", "line_text"), filenames, "text", options
            )
        return sorted(files.values())

    def replace_lines(self, files: Sequence[MonthlyFile], lines: DataFrame) -> None:
        """Overwrite CSV files with the rows of ``lines`` (``filename``, ``line``), keeping their existing headers."""
        if not files:
            return
        with scratch_scope():
            # Materialize so the generated IDs stay stable across task retries.
            numbered_df = materialized(
                lines.selectExpr(
                    "filename",
                    "regexp_replace(filename, '[.]gz$', '') AS source_file",
                    "monotonically_increasing_id() AS line_id",
                    "line AS line_text",
                )
            )
            for gzip in {file.name.endswith(".gz") for file in files}:
                matching_files = [
                    file for file in files if file.name.endswith(".gz") == gzip
                ]
                headers = [
                    (file.name.removesuffix(".gz"), self.header(file))
                    for file in matching_files
                ]
                matching_lines_df = numbered_df.filter(
                    is_in("filename", (file.name for file in matching_files))
                )
                self.land_lines(
                    create_literal_df(self.spark, headers, _HEADER_SCHEMA),
                    matching_lines_df,
                    gzip,
                )

    def _piece_count(self, lines: int) -> int:
        parallelism = self.spark.sparkContext.defaultParallelism
        return max(
            1, ceil(lines / MAX_PIECE_LINES), min(parallelism, lines // MIN_CHUNK_LINES)
        )

    def _land_rows(
        self,
        rows: DataFrame,
        resume: bool,
        file_format: str,
        options: Mapping[str, str],
        delivered: Iterable[MonthlyFile] = (),
    ) -> list[MonthlyFile]:
        row_counts = {file.name: 0 for file in delivered} | count_rows_by_group(
            rows, "source_file"
        )
        files = sorted(map(MonthlyFile.named, row_counts))
        pending = {
            file.name: row_counts[file.name]
            for file in files
            if not (resume and self.has(file))
        }
        partitioned_df = repartition_balanced(
            rows.filter(is_in("source_file", pending)), "source_file", pending
        )
        self._land(partitioned_df, list(pending), file_format, options)
        return files

    def _land(
        self,
        rows: DataFrame,
        filenames: Sequence[str],
        file_format: str,
        options: Mapping[str, str],
    ) -> None:
        """Write the files to a hidden staging directory in one pass, then move each to its final path.

        The previous version of a month is archived for inspection: in ``_superseded``, or in ``_incomplete``
        if it was only partially copied, which can happen because object store renames are not atomic.
        """
        with temporary_folder(self.root, "_landing") as staging_dir:
            rows.write.options(**options).partitionBy("source_file").save(
                str(staging_dir), file_format
            )
            for filename in filenames:
                target_path = self.root / filename
                if target_path.exists():
                    archive_dir = (
                        "_superseded"
                        if self.has(MonthlyFile.named(filename))
                        else "_incomplete"
                    )
                    target_path.move_to(
                        self.root / archive_dir / staging_dir.name / filename
                    )
                (staging_dir / f"source_file={filename}").create_folder().move_to(
                    target_path
                )
                (target_path / SUCCESS_MARKER).touch()
                log.info("landed %s", target_path)


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Return each ``line`` of a text scan with its monthly ``filename`` and part file name (``piece``)."""
    return text.selectExpr(
        f"{SOURCE_FILENAME_SQL} AS filename",
        "_metadata.file_name AS piece",
        "value AS line",
    )


def _partition_into_chunks(
    lines: DataFrame, headers: Mapping[str, str], piece_counts: Mapping[str, int]
) -> DataFrame:
    """Hash each file's lines into one partition per part file, adding a header row with a null ID to each."""
    offsets = accumulate(piece_counts.values(), initial=0)
    files_df = create_literal_df(
        lines.sparkSession,
        [
            (name, headers[name], offset, count)
            for (name, count), offset in zip(piece_counts.items(), offsets)
        ],
        build_schema(
            source_file=TEXT, header=TEXT, first_piece=INTEGER, pieces=INTEGER
        ),
    )
    data_df = lines.join(files_df, "source_file").selectExpr(
        "source_file",
        "line_id",
        "line_text",
        "first_piece + pmod(xxhash64(line_id), pieces) AS piece",
    )
    headers_df = files_df.selectExpr(
        "source_file",
        "NULL AS line_id",
        "header AS line_text",
        "explode(sequence(first_piece, first_piece + pieces - 1)) AS piece",
    )
    return data_df.unionByName(headers_df).repartitionById(
        sum(piece_counts.values()), F.expr("INT(piece)")
    )
