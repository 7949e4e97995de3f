"""Host-level quality filtering: drop all documents from a host whose pages mostly fail the quality rules.

Each host's failure rate is shrunk toward the global rate using a beta prior fitted across all hosts, so two failing
pages do not block a small site, while a thousand do block a large one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import to_struct_array
from holdfast.llm.frames import join_lookup_table, with_struct_fields
from holdfast.llm.structure import COUNT_COLUMNS, compute_structure_counts
from holdfast.llm.text import TokenizedText, make_text_udf
from holdfast.runtime import materialize

# Bounds on the prior strength (alpha + beta, in documents), regardless of the variance between hosts.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class HostRuleConfig:
    """Quality thresholds. The first two rules drop a document; all four count toward its host's failure rate."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_percent: int = 30
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeated_percent * n_words
        )

    def any_failed(self) -> Column:
        too_many_symbols = 100 * F.col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * F.col("n_words")
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_duplicate_lines_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.` or `m.`, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.(?=.+\.)", ""
    )


def apply_host_rules(
    docs: DataFrame, host: Column, rules: HostRuleConfig = HostRuleConfig()
) -> DataFrame:
    """Return `doc_id`, `host`, the structure counts, the rule results and the host verdict for each input row.

    A document is `kept` unless it is `base_failed` or its host is blocked. Null text has no words and therefore fails.
    A null host has no `host_failure_rate` and is never blocked. Duplicate rows are counted individually, and a host
    exactly at the threshold is not blocked. Text is read once, and only its counts are materialized or shuffled. Extra
    columns are ignored, and empty input returns no rows.
    """
    counts_schema = f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>"
    counts_udf = make_text_udf(
        lambda texts: to_struct_array(**compute_structure_counts(TokenizedText(texts))),
        counts_schema,
    )
    counts_df = with_struct_fields(
        docs.select("doc_id", host.alias("host"), "text"), counts_udf("text")
    ).drop("text")
    flagged_df = materialize(
        counts_df.withColumns(
            {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
        )
    )

    verdicts_df = compute_host_verdicts(flagged_df, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    joined_df = join_lookup_table(
        flagged_df, verdicts_df, "host", salt_by=["doc_id", "word_chars"]
    ).fillna({"host_blocked": False})
    return joined_df.withColumn("kept", ~F.col("base_failed") & ~F.col("host_blocked"))


def compute_host_verdicts(
    flagged_df: DataFrame, rules: HostRuleConfig = HostRuleConfig()
) -> DataFrame:
    """Return the document count, `any_failed` count, smoothed failure rate and blocked flag per non-null `host`."""
    aggregations = F.count("*").alias("n_docs"), F.count_if("any_failed").alias(
        "n_failed"
    )
    host_stats = materialize(
        flagged_df.where(F.col("host").isNotNull()).groupBy("host").agg(*aggregations)
    )
    alpha, beta = estimate_beta_prior(host_stats)
    failure_rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return host_stats.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_blocked": failure_rate > rules.max_host_failure_rate,
        }
    )


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta for the true host failure rates by the beta-binomial method of moments (Kleinman, 1973).

    Part of the variance in observed rates is sampling noise. The excess (overdispersion) gives the intraclass
    correlation between two documents from the same host, which equals 1 / (alpha + beta + 1).
    """
    n = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, weighted_sum_squares, sum_squared_sizes = host_stats.agg(
        F.count("*"), F.sum(n), F.sum(failed), F.sum(failed * failed / n), F.sum(n * n)
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    excess = weighted_sum_squares - n_docs * mean * mean - variance * (n_hosts - 1)
    max_excess = variance * (n_docs - sum_squared_sizes / n_docs - (n_hosts - 1))
    strength = (
        max_excess / excess - 1 if excess > 0 and max_excess > 0 else _MAX_STRENGTH
    )
    strength = min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH)
    return mean * strength, (1 - mean) * strength
