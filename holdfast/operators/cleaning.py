"""Clean and deduplicate raw order lines into merchandise sales, cancellations and invoices."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import is_finite, safe_divide
from holdfast.runtime import count_and_find_hot_keys, dealt_by, repartition_by_key_range
from holdfast.settings import CleaningSettings
from holdfast.sources.schemas import ORDER_LINE_SCHEMA

log = logging.getLogger(__name__)

INVOICE_KEY = ("customer_id", "invoice")

_BOOKING = (*INVOICE_KEY, "invoice_date")
_PIECE = "_piece"


def is_cancellation() -> Column:
    """Match invoice numbers starting with an upper-case C, which reverse an earlier sale."""
    return F.expr("invoice IS NOT NULL AND startswith(invoice, 'C')")


def is_anonymous() -> Column:
    """Match lines with a null `customer_id`, which per-customer models cannot use."""
    return F.expr("customer_id IS NULL")


def is_non_product(rules: CleaningSettings) -> Column:
    """Match postage, fees, vouchers and adjustments. A null stock code is treated as a product."""
    stock_code = F.col("stock_code")
    is_excluded = stock_code.isin(*rules.non_product_codes)
    if rules.non_product_pattern:
        is_excluded |= stock_code.rlike(f"(?i)^(?:{rules.non_product_pattern})")
    return stock_code.isNotNull() & is_excluded


def is_non_positive() -> Column:
    """Match lines whose quantity or price is null, non-finite, zero or negative."""
    return F.expr(
        "quantity IS NULL OR price IS NULL OR quantity <= 0 OR price <= 0"
    ) | ~is_finite("price")


def build_removal_conditions(rules: CleaningSettings) -> dict[str, Column]:
    """Return the removal conditions for deduplicated lines, in order of precedence. They never evaluate to null."""
    return {
        "cancellations": is_cancellation(),
        "anonymous": is_anonymous(),
        "non_product": is_non_product(rules),
        "non_positive": is_non_positive(),
    }


def is_sale(rules: CleaningSettings) -> Column:
    """Match merchandise sales to known customers, i.e. lines that meet no removal condition."""
    return ~reduce(or_, build_removal_conditions(rules).values())


def line_revenue() -> Column:
    """Return quantity times price, aliased as `line_revenue`."""
    return F.expr("quantity * price AS line_revenue")


def with_copies_together(lines: DataFrame) -> DataFrame:
    """Co-locate duplicate lines in partitions of bounded size, ready for grouping by all returned columns.

    Duplicates are rare, so map-side aggregation would hold a whole file in memory for no benefit. Lines booked
    together share a partition, where they compress well; the timestamp spreads out lines with no invoice number.
    Hot keys are salted with a hash of each line to avoid skew. The salt is added as the `_PIECE` column.
    """
    key_hash = F.xxhash64(*_BOOKING)
    n_lines, hot_keys = count_and_find_hot_keys(lines, key_hash)
    if not hot_keys:
        return dealt_by(lines, n_lines, *_BOOKING)
    salted_df = lines.withColumn(
        _PIECE, F.when(key_hash.isin(hot_keys), F.hash(*ORDER_LINE_SCHEMA))
    )
    return dealt_by(salted_df, n_lines, *_BOOKING, _PIECE)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on the business columns, ignoring the source sheet or delivery."""
    return (
        with_copies_together(lines.select(*ORDER_LINE_SCHEMA)).distinct().drop(_PIECE)
    )


def deduplicate_with_counts(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add each line's occurrence count as `n_copies`."""
    repartitioned_df = with_copies_together(lines.select(*ORDER_LINE_SCHEMA))
    return (
        repartitioned_df.groupBy(*repartitioned_df.columns)
        .agg(F.count("*").alias("n_copies"))
        .drop(_PIECE)
    )


def warn_if_few_duplicates(n_removed: int, rules: CleaningSettings) -> None:
    """Warn on too few duplicates. Sheets are known to overlap, so this suggests a missing or reformatted sheet."""
    if n_removed < rules.min_expected_duplicates:
        log.warning(
            "only %d duplicate lines were removed, but overlapping sheets should leave at least %d",
            n_removed,
            rules.min_expected_duplicates,
        )


def get_cancellation_lines(lines: DataFrame) -> DataFrame:
    """Return all deduplicated cancellation lines, including refunded fees and anonymous lines."""
    return distinct_lines(lines.where(is_cancellation()))


def apply_cleaning_through(
    step: str, lines: DataFrame, rules: CleaningSettings
) -> DataFrame:
    """Apply the steps from `build_removal_conditions` up to and including `step`, then deduplicate."""
    conditions = build_removal_conditions(rules)
    applied_conditions = list(conditions.values())[: list(conditions).index(step) + 1]
    return distinct_lines(lines.where(~reduce(or_, applied_conditions)))


def get_sale_lines(lines: DataFrame, rules: CleaningSettings) -> DataFrame:
    """Return sale lines with `line_revenue`, without deduplicating."""
    return lines.where(is_sale(rules)).select(*ORDER_LINE_SCHEMA, line_revenue())


def clean_lines(lines: DataFrame, rules: CleaningSettings) -> DataFrame:
    """Return deduplicated sale lines with `line_revenue`. Filtering first keeps removed lines out of the shuffle."""
    return distinct_lines(lines.where(is_sale(rules))).select(
        *ORDER_LINE_SCHEMA, line_revenue()
    )


def aggregate_invoices(clean: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate to one row per customer and invoice, dated by its earliest line. Null invoice numbers are dropped."""
    invoiced_lines = clean.where("invoice IS NOT NULL")
    return invoiced_lines.groupBy(*INVOICE_KEY).agg(
        F.expr("min(invoice_date) AS invoice_date"), *aggs
    )


def build_transactions(
    clean: DataFrame, *extra_aggs: Column, n_stored: int = 0
) -> DataFrame:
    """Build transactions from `aggregate_invoices`, with revenue, quantity, distinct product count and country.

    The country comes from the earliest line with a non-null country: null dates sort last, and ties are broken by name.
    Aggregating strings requires a sort, so it runs separately on one row per invoice and country rather than on lines.

    For materialised lines, pass their row count or a bound on it as `n_stored`. For large inputs, only the stock codes
    are shuffled row by row, for the distinct product count; everything else is aggregated map-side.
    """
    n_products = F.expr("count(DISTINCT stock_code) AS n_distinct_products")
    totals = aggregate_invoices(
        clean,
        F.expr("sum(line_revenue) AS revenue"),
        F.expr("sum(quantity) AS quantity"),
        n_products,
        *extra_aggs,
    )
    stock_codes = clean.where("invoice IS NOT NULL").select(*INVOICE_KEY, "stock_code")
    if (
        repartitioned_df := repartition_by_key_range(
            stock_codes, n_stored, *stock_codes.columns
        )
    ) is not stock_codes:
        product_counts = repartitioned_df.groupBy(*INVOICE_KEY).agg(n_products)
        totals = (
            totals.drop("n_distinct_products")
            .join(product_counts, list(INVOICE_KEY), "left")
            .select(*totals.columns)
        )
    country_sort_key = "CASE WHEN country IS NOT NULL THEN struct(since IS NULL AS undated, since, country) END"
    countries = (
        clean.where("invoice IS NOT NULL")
        .groupBy(*INVOICE_KEY, "country")
        .agg(F.expr("min(invoice_date) AS since"))
        .groupBy(*INVOICE_KEY)
        .agg(F.expr(f"min({country_sort_key}).country AS country"))
    )
    n_base_columns = len(totals.columns) - len(extra_aggs)
    # Every invoice has a match, but a left join lets Spark eliminate the join when `country` is unused.
    joined_df = totals.join(countries, list(INVOICE_KEY), "left")
    return joined_df.select(
        *totals.columns[:n_base_columns], "country", *totals.columns[n_base_columns:]
    )


def cleaning_audit(
    lines: DataFrame,
    rules: CleaningSettings,
    clean: DataFrame | None = None,
    cancellations: DataFrame | None = None,
) -> DataFrame:
    """Count rows before and after each cleaning step, attributing each line to the first step that removes it.

    Pass the materialised `clean` lines or `cancellations` to avoid deduplicating them again.
    """
    remaining_lines, stored_dfs = lines, []
    for table, condition in (
        (clean, is_sale(rules)),
        (cancellations, is_cancellation()),
    ):
        if table is not None:
            remaining_lines = remaining_lines.where(~condition)
            stored_dfs.append(table.select(*ORDER_LINE_SCHEMA))
    deduplicated_df = reduce(
        DataFrame.unionByName, stored_dfs, distinct_lines(remaining_lines)
    )

    steps = {"duplicates": F.lit(False), **build_removal_conditions(rules)}
    # Tag deduplicated lines with the step that removes them (the last step + 1 if none does), and raw rows with 0.
    step_matches = (
        F.when(should_remove, step_no)
        for step_no, should_remove in enumerate(steps.values(), 1)
    )
    removal_step = F.coalesce(*step_matches, F.lit(len(steps) + 1))
    tags = deduplicated_df.select(removal_step.alias("tag")).unionByName(
        lines.selectExpr("0 AS tag")
    )
    remaining_counts = (
        F.expr(f"count_if(tag > {step_no})") for step_no in range(1, len(steps) + 1)
    )
    return (
        tags.agg(
            F.array(F.expr("count_if(tag = 0)"), *remaining_counts).alias("remaining")
        )
        .select(
            "remaining", F.posexplode(F.lit(list(steps))).alias("index", "step_name")
        )
        .selectExpr(
            "index + 1 AS step_no",
            "step_name",
            "remaining[index] AS rows_before",
            "remaining[index + 1] AS rows_after",
        )
        .withColumn("rows_removed", F.expr("rows_before - rows_after"))
        .withColumn("share_removed", safe_divide("rows_removed", "rows_before"))
        .withColumn(
            "too_few_duplicates",
            F.expr(f"step_no = 1 AND rows_removed < {rules.min_expected_duplicates:d}"),
        )
    )


def compute_sheet_overlap(lines: DataFrame) -> DataFrame:
    """Count cross-sheet and within-sheet duplicates per invoice day."""
    dated_lines = lines.withColumn(
        "invoice_day", F.col("invoice_date").cast("date")
    ).where("invoice_day IS NOT NULL")

    def count_distinct_by_day(
        df: DataFrame, columns: list[str], output_col: str
    ) -> DataFrame:
        deduplicated_df = with_copies_together(
            df.select("invoice_day", *columns)
        ).distinct()
        return deduplicated_df.groupBy("invoice_day").agg(
            F.count("*").alias(output_col)
        )

    daily_counts = dated_lines.groupBy("invoice_day").agg(
        F.count("*").alias("n_rows"), F.count_distinct("sheet_name").alias("n_sheets")
    )
    # Only days that appear in multiple sheets are deduplicated again. With one row per date, the broadcast stays small.
    overlap_lines = dated_lines.join(
        F.broadcast(daily_counts.where("n_sheets > 1")), "invoice_day", "left_semi"
    )
    n_per_sheet = F.coalesce("n_per_sheet", "n_distinct_lines")
    return (
        daily_counts.join(
            count_distinct_by_day(
                dated_lines, [*ORDER_LINE_SCHEMA], "n_distinct_lines"
            ),
            "invoice_day",
        )
        .join(
            count_distinct_by_day(
                overlap_lines, [*ORDER_LINE_SCHEMA, "sheet_name"], "n_per_sheet"
            ),
            "invoice_day",
            "left",
        )
        .withColumn("n_overlap_copies", n_per_sheet - F.col("n_distinct_lines"))
        .withColumn("n_same_sheet_copies", F.col("n_rows") - n_per_sheet)
        .drop("n_per_sheet")
    )
