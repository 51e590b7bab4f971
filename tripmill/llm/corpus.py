"""The document table abstraction shared by the corpus operators.

A document is a row with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- Documents are ordered by ``doc_id``, nulls last. Rows that share an id are separate documents,
  ordered by a hash of their text.
- Duplicate rows (same id and text) are all counted and all returned. They tie in the ordering,
  so they get the same result.
- All other columns pass through, regardless of name or null values. An output column replaces an
  input column of the same name.
- An empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.scratch import materialized
from tripmill.session import changed_settings

# The composite key that identifies and orders documents. Neither column is ever null.
KEY_COLUMNS = ["doc", "version"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Corpus:
    """Wraps a document DataFrame, aliasing its input columns to avoid collisions with intermediate columns.

    ``rows`` contains the :data:`KEY_COLUMNS` and a non-null ``text`` column.
    """

    def __init__(self, docs: DataFrame) -> None:
        self._names = {
            f"input_{index}": name for index, name in enumerate(docs.columns)
        }
        aliased_df = docs.toDF(*self._names)
        text = F.coalesce(self.column("text").cast("string"), F.lit(""))
        doc_id = F.coalesce(self.column("doc_id").cast("long"), F.lit(_MAX_ID))
        self.rows = aliased_df.withColumns(
            {"doc": doc_id, "version": F.xxhash64(text), "text": text}
        )

    def column(self, name: str) -> Column:
        """Resolve an unmodified input column by its original name, for use on ``rows`` or a derived DataFrame."""
        for alias, original_name in self._names.items():
            if original_name.lower() == name.lower():
                return F.col(alias)
        raise ValueError(f"the documents have no column {name!r}")

    def with_findings(self, findings: DataFrame) -> DataFrame:
        """Left join ``rows`` to ``findings``, which must have at most one row per document key."""
        return shuffle_hash_join(self.rows, findings, KEY_COLUMNS, "left")

    def save(self, rows: DataFrame, keep_text: bool) -> DataFrame:
        """Materialize ``rows`` so text metrics are computed once. Keep input columns; text only if ``keep_text``."""
        return saved(
            rows.drop("text") if keep_text else rows.drop("text", self.column("text"))
        )

    def result(self, rows: DataFrame, /, **outputs: Column) -> DataFrame:
        """Select the input columns still in ``rows`` under their original names, adding or overwriting ``outputs``."""
        input_columns = [
            outputs.pop(name.lower(), F.col(alias)).alias(name)
            for alias, name in self._names.items()
            if alias in rows.columns
        ]
        return rows.select(
            *input_columns, *(column.alias(name) for name, column in outputs.items())
        )


def shuffle_hash_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join large ``rows`` to a much smaller ``lookup_df`` with one row per key, without sorting ``rows``.

    Each task holds its partition of ``lookup_df`` in memory. Spark splits skewed keys in ``rows``.
    """
    return rows.join(lookup_df.hint("shuffle_hash"), on, how)


def saved(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and clean up shuffle files that are no longer needed."""
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialized(rows, compression="zstd")
