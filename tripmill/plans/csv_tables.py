"""One table per landed CSV file: either external with a declared schema, or loaded with an inferred schema."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tripmill.functions.quoting import Value
from tripmill.operators.columns import create_literal_df, union_all
from tripmill.schemas import (
    CSV_SCHEMAS,
    DECIMAL,
    INTEGER,
    TEXT,
    TIMESTAMP_NTZ,
    TIME_COLUMNS,
    build_schema,
)
from tripmill.session import run_concurrently
from tripmill.sources.csv_inference import read_all_inferred
from tripmill.sources.csv_lines import (
    MALFORMED_LINE,
    parse_by_position,
    build_strict_parse_sql,
)
from tripmill.sources.landing import LandingArea
from tripmill.sources.monthly import MonthlyFile
from tripmill.tables.catalog import Namespace
from tripmill.tables.table import Table

log = logging.getLogger(__name__)

EXTERNAL, INFERRED = "ext", "inferred"

_FILE_STATS_SCHEMA = build_schema(
    source_file=TEXT,
    table_name=TEXT,
    status=TEXT,
    row_count=INTEGER,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    total_amount=DECIMAL,
)


def get_table_for_file(namespace: Namespace, file: MonthlyFile, suffix: str) -> Table:
    """Return the table named ``{service}_tripdata_{yyyy}_{MM}_{suffix}``."""
    return namespace.table(
        f"{file.service}_tripdata_{file.month.year:04}_{file.month.month:02}_{suffix}"
    )


def load_inferred(landing: LandingArea, tables: Mapping[MonthlyFile, Table]) -> None:
    """Overwrite each file's table with its rows, inferring the schemas of all files in a single pass."""
    dfs_by_file = read_all_inferred(landing, list(tables))
    run_concurrently(
        landing.spark, lambda file: tables[file].replace(dfs_by_file[file]), tables
    )


def publish_external_table(
    landing: LandingArea, file: MonthlyFile, namespace: Namespace
) -> Table:
    """Create or replace the file's external table, applying its declared schema without copying data.

    It is registered as a view over the raw text, because a Spark CSV table would return null for invalid
    values and keep using its cached file listing. With the view, every query reads the currently landed
    file and fails if it contains a malformed line.
    """
    schema = CSV_SCHEMAS[file.service]
    query = build_strict_parse_sql(
        landing.select_lines(file, schema.names), schema, file.name
    )
    return get_table_for_file(namespace, file, EXTERNAL).replace_with_view(query)


def summarize_external_tables(
    namespace: Namespace, files: Sequence[MonthlyFile]
) -> DataFrame:
    """Eagerly query each file's external table for its row count, pickup time range and total amount.

    A table whose file contains a malformed line gets ``status`` ``failed`` and null metrics.
    """

    def collect_file_stats(file: MonthlyFile) -> tuple[Value, ...]:
        table, (pickup_column, _) = (
            get_table_for_file(namespace, file, EXTERNAL),
            TIME_COLUMNS[file.service],
        )
        metrics = [
            "count(*)",
            f"min({pickup_column})",
            f"max({pickup_column})",
            "sum(total_amount)",
        ]
        try:
            (row,) = (
                table.scan()
                .selectExpr(*(f"STRING({metric})" for metric in metrics))
                .collect()
            )
        except (PySparkException, Py4JJavaError) as error:
            if not (
                error_match := re.search(
                    f"{re.escape(file.name)} {MALFORMED_LINE}.*", str(error)
                )
            ):
                raise
            log.warning("%s", error_match[0])
            return file.name, table.name, "failed", *[None] * len(metrics)
        return file.name, table.name, "ok", *row

    return create_literal_df(
        namespace.spark,
        run_concurrently(namespace.spark, collect_file_stats, files),
        _FILE_STATS_SCHEMA,
    )


def remove_malformed_lines(landing: LandingArea, files: Sequence[MonthlyFile]) -> None:
    """Rewrite the landed files without their malformed lines. The landing area archives the previous versions."""
    valid_line_dfs = [
        parse_by_position(
            landing.read_lines([file for file in files if file.service == service]),
            schema,
        ).lines()
        for service, schema in CSV_SCHEMAS.items()
    ]
    landing.replace_lines(files, union_all(valid_line_dfs))
