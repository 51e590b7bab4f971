"""Contract tests for how every document operator handles empty input and pass-through columns."""

from __future__ import annotations

import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tripmill.llm.byte_bpe import Vocabulary, encode_documents
from tripmill.llm.line_dedup import remove_similar_lines
from tripmill.llm.lm_scoring import score_documents
from tripmill.llm.mixing import mix_sources, plan_mix
from tripmill.llm.presets import MIXTURE
from tripmill.llm.quality_rules import judge_documents
from tripmill.llm.simhash import drop_near_duplicates, group_near_duplicates
from tripmill.llm.substring_dedup import remove_repeated_windows
from tripmill.llm.suffix_dedup import remove_repeated_bytes

SINGLE_BYTE_VOCABULARY = Vocabulary({bytes([byte]): byte for byte in range(256)})

# Each operator, paired with the conflicting input columns that its output overwrites.
OPERATORS = {
    "remove_repeated_bytes": (remove_repeated_bytes, set()),
    "remove_repeated_windows": (remove_repeated_windows, {"n_words"}),
    "remove_similar_lines": (remove_similar_lines, set()),
    "judge_documents": (judge_documents, {"n_words", "kept"}),
    "group_near_duplicates": (group_near_duplicates, {"fingerprint"}),
    "drop_near_duplicates": (drop_near_duplicates, set()),
    "plan_mix": (lambda docs: plan_mix(docs, MIXTURE), {"size"}),
    "mix_sources": (lambda docs: mix_sources(docs, MIXTURE), set()),
    "score_documents": (lambda docs: score_documents(docs, docs), {"score"}),
    "encode_documents": (
        lambda docs: encode_documents(docs, SINGLE_BYTE_VOCABULARY),
        {"token_ids"},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_handles_empty_input(spark, name):
    operator, overwritten_columns = OPERATORS[name]
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents(300)))
    result_df = operator(docs)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert {
        column
        for column in CONFLICTING_COLUMN_NAMES
        if {row[column] == "mine" for row in rows} != {True}
    } == overwritten_columns

    empty_result_df = operator(with_conflicting_columns(documents(spark, [])))
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


def test_error_names_missing_column(spark):
    with pytest.raises(ValueError, match="no column 'text'"):
        judge_documents(documents(spark, []).drop("text"))
