"""Model evaluation against a simple baseline on holdout data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tripmill.operators.aggregates import summarize

log = logging.getLogger(__name__)


def report_holdout_error(
    df: DataFrame,
    actual_col: str,
    prediction_col: str,
    baseline_col: str,
    keys: Sequence[str] = (),
) -> list[Row]:
    """Log and return the mean absolute error of the model and the baseline, overall or grouped by ``keys``."""
    metrics = summarize(
        df,
        keys,
        held_out_rows="count(*)",
        model_error=f"avg(abs({prediction_col} - {actual_col}))",
        baseline_error=f"avg(abs({baseline_col} - {actual_col}))",
    ).collect()
    for row in metrics:
        log.info("held-out error of %s: %s", prediction_col, row.asDict())
    return metrics
