"""Document quality rules and host-level quality filtering.

If most of a host's documents fail, the few that pass are rejected too. Each host's failure rate is
shrunk towards the corpus-wide rate using a beta prior fitted to all hosts, so two bad pages are
not enough to reject a host but two thousand are. Only built-in Spark functions are used.

See :mod:`tripmill.llm.corpus` for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import Corpus, saved
from tripmill.llm.expressions import index_range, has_word, let, words

SYMBOLS = "#*$%&|<>"
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WINDOW_WORDS = 3
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document and host quality checks.

    A document fails if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of its words are in repeated windows.

    A host's failure count includes those documents, plus any with more than ``max_symbol_percent`` symbols
    per hundred words, or in which more than ``max_dup_line_percent`` of the non-blank lines duplicate
    an earlier line.

    A host is rejected if its failure rate exceeds ``max_host_failure_rate`` both before and after
    shrinkage, so small, clean hosts are not rejected in a mostly low-quality corpus. The prior has a weight
    of at least ``min_prior_documents`` documents, regardless of the variance between hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5
    min_prior_documents: float = 10.0
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate, defined by its ``mean`` and effective sample size ``documents``."""

    mean: float
    documents: float

    @classmethod
    def fit(cls, host_stats: DataFrame, min_documents: float) -> BetaPrior:
        """Fit a beta-binomial to per-host ``documents`` and ``failures`` by the method of moments (Kleinman, 1973).

        If there is no overdispersion between hosts, the prior's weight is the size of the whole corpus.
        """
        (
            n_hosts,
            total_docs,
            sum_squared_docs,
            total_failures,
            weighted_squared_rates,
        ) = host_stats.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(pow(documents, 2))",
            "sum(failures)",
            "sum(pow(failures, 2) / documents)",
        ).first()
        if n_hosts == 0:
            return cls(0.0, min_documents)
        mean = total_failures / total_docs
        excess = (
            weighted_squared_rates
            - total_docs * mean**2
            - mean * (1 - mean) * (n_hosts - 1)
        )
        max_excess = (
            mean
            * (1 - mean)
            * (total_docs - sum_squared_docs / total_docs - (n_hosts - 1))
        )
        weight = (
            min(max_excess / excess - 1, total_docs)
            if excess > 0 and max_excess > 0
            else total_docs
        )
        return cls(mean, max(weight, min_documents))

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (failures + self.mean * self.documents) / (
            documents + float(self.documents)
        )


def extract_domain(host: Column) -> Column:
    """Return a URL's lowercase domain without a leading ``www.``. Non-URL values are returned unchanged."""
    return F.coalesce(
        F.regexp_replace(F.lower(F.try_parse_url(host, F.lit("HOST"))), r"^www\.", ""),
        host,
    )


def judge_documents(
    docs: DataFrame,
    host_column: str = "source",
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Add quality metrics and the results of the document and host checks to each document.

    ``word_chars`` counts the code points in words, ``n_symbols`` the :data:`SYMBOLS`, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in three-word
    windows that occur more than once. ``base_failed`` is true if the document itself fails ``rules``,
    as an empty text does. ``kept`` is true if neither ``base_failed`` nor ``host_rejected`` is.
    ``host_column`` holds URLs or names. A document without a host gets only the document checks, and its
    ``host_failure_rate`` is null. Set ``keep_text=False`` to omit the text and avoid the cost of writing it.
    """
    corpus = Corpus(docs)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    too_many_symbols = 100 * F.col("n_symbols") > rules.max_symbol_percent * F.col(
        "n_words"
    )
    too_many_dup_lines = 100 * F.col(
        "n_dup_lines"
    ) > rules.max_dup_line_percent * F.col("n_lines")
    doc_metrics = corpus.rows.select(
        "*", F.inline(_compute_metrics(F.col("text")))
    ).withColumns(
        {
            "domain": extract_domain(corpus.column(host_column).cast("string")),
            "base_failed": base_failed,
            "any_failed": base_failed | too_many_symbols | too_many_dup_lines,
        }
    )
    # Materialize the metrics: computing them costs far more than writing, and the host checks and result both use them.
    doc_metrics = corpus.save(doc_metrics, keep_text)
    evaluated = doc_metrics.join(_evaluate_hosts(doc_metrics, rules), "domain", "left")
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    output_cols = {
        name: F.col(name)
        for name in (*METRIC_COLUMNS, "base_failed", "host_failure_rate")
    }
    return corpus.result(
        evaluated,
        **output_cols,
        host_rejected=is_rejected,
        kept=~F.col("base_failed") & ~is_rejected,
    )


def _evaluate_hosts(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each host's smoothed failure rate and rejection flag.

    The host statistics are materialized so that Spark knows their size. It can then broadcast them
    when there are few hosts, or split skewed partitions when there are many.
    """
    host_stats = saved(
        doc_metrics.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count("*").alias("documents"), F.count_if("any_failed").alias("failures")
        )
    )
    prior = BetaPrior.fit(host_stats, rules.min_prior_documents)
    smoothed_rate = prior.shrink(F.col("failures"), F.col("documents"))
    is_rejected = (
        F.least(smoothed_rate, F.col("failures") / F.col("documents"))
        > rules.max_host_failure_rate
    )
    return host_stats.select(
        "domain",
        smoothed_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def _compute_metrics(text: Column) -> Column:
    """Return :data:`METRIC_COLUMNS` and ``n_lines`` as a single-struct array, so they share one split of the text."""

    def build_metrics(tokens: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
        }
        return F.array(
            F.struct(
                *(value.cast("long").alias(name) for name, value in metrics.items())
            )
        )

    non_blank_lines = F.filter(F.split(text, "\n"), has_word)
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_metrics(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by windows that occur more than once in the same text.

    Windows are sorted to make duplicates adjacent. Sorting integers is much faster, so a first pass
    filters out unique windows using integers that pack a hash into the bits above the start position.
    """

    def get_phrase(start: Column) -> Column:
        return F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(_WINDOW_WORDS))
        )

    def pack_window(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(get_phrase(start)), _START_BITS) + start

    def unpack_window(window: Column) -> Column:
        start = window.bitwiseAND(2**_START_BITS - 1)
        return F.struct(get_phrase(start).alias("phrase"), start.alias("start"))

    windows = F.transform(index_range(F.size(tokens) - _WINDOW_WORDS + 1), pack_window)
    candidates = _filter_items_with_duplicate_keys(
        windows, lambda window: F.shiftright(window, _START_BITS)
    )
    starts = _filter_items_with_duplicate_keys(
        F.transform(candidates, unpack_window), lambda window: window["phrase"]
    )["start"]
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose ``key`` occurs more than once. ``key`` must be the items' leading sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)
