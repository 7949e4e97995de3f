"""Incrementally maintained tables built from deliveries of order lines, which may arrive late or be duplicated.

An append-only table stores the deduplicated lines. Each derived table records the last batch it processed, recomputes
only the keys affected by later batches, and rewrites only the partitions containing them. Merges are therefore
idempotent by content: it is safe to rerun a merge after a failure at any point, or to merge the same delivery twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import midnight, safe_divide, sum_or_zero
from holdfast.models.value import PurchaseModel
from holdfast.operators import rfm
from holdfast.operators.activity import daily_totals
from holdfast.operators.cleaning import (
    INVOICE_KEY,
    build_transactions,
    is_sale,
    line_revenue,
)
from holdfast.operators.features import up_to
from holdfast.runtime import repartition_by_key_range, materialize
from holdfast.settings import CleaningSettings, Settings
from holdfast.sources.schemas import ORDER_LINE_SCHEMA
from holdfast.sources.workspace import (
    AppendOnlyTable,
    VersionedOutput,
    PartitionSpec,
    Workspace,
)

# Broadcast up to this many 8-byte key hashes. Larger sets use a shuffle join, where Spark splits skewed keys.
MAX_BROADCAST_KEYS = 2_000_000

# Customers are partitioned into ranges of IDS_PER_RANGE ids, wrapping around after N_RANGES partitions.
IDS_PER_RANGE, N_RANGES = 100_000, 1024

# Month partition key for rows with a null date.
UNDATED = 0

# Inclusive start and end dates.
DateRange = tuple[date, date]


class ChangedKeys:
    """Keys of changed rows, used to look up matching stored rows without shuffling the stored table.

    Keys are matched by hash, so rare false positives are possible. The same pass collects the affected `days`.
    """

    def __init__(
        self, changes: DataFrame, key: Sequence[str], day: str | None = None
    ) -> None:
        self._hash = F.xxhash64(*key)
        day_col = (F.col(day) if day else F.lit(None)).cast("date").alias("_key_day")
        hashes = materialize(
            changes.select(self._hash.alias("_key_hash"), day_col).distinct()
        )
        counts_by_day = dict(hashes.groupBy("_key_day").count().collect())
        self._hashes = (
            F.broadcast(hashes)
            if sum(counts_by_day.values()) <= MAX_BROADCAST_KEYS
            else hashes
        )
        self.days = counts_by_day.keys() - {None}

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match a changed key."""
        return df.join(self._hashes, self._hash == F.col("_key_hash"), "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match no changed key (the complement of `rows_of`)."""
        return df.join(self._hashes, self._hash == F.col("_key_hash"), "left_anti")


class OrderLineTable:
    """Deduplicated order lines, partitioned by month and sorted by time.

    A duplicate has the same date as its original, so it maps to the same partition however late it arrives.
    """

    def __init__(self, workspace: Workspace, name: str) -> None:
        self.table = workspace.batch_table(name, _partition_by_month("invoice_date"))

    def add(self, lines: DataFrame, *derived_cols: Column) -> None:
        """Deduplicate `lines` and append those not already stored. Only the business columns are compared.

        `derived_cols` are added after deduplication to keep them out of the shuffle and aggregation.
        """
        candidates, n_lines = lines.withColumn("_stored", F.lit(False)), lines.count()
        if self.table.version():
            invoice_keys = ChangedKeys(lines, INVOICE_KEY, day="invoice_date")
            existing_lines = self.on_days(invoice_keys.days).select(*lines.columns)
            candidates = candidates.unionByName(
                invoice_keys.rows_of(existing_lines).withColumn("_stored", F.lit(True))
            )
            n_lines += existing_lines.count()
        extra_aggs = (
            F.max(name).alias(name)
            for name in candidates.columns
            if name not in ORDER_LINE_SCHEMA
        )
        # For a large delivery, one range repartition on time both co-locates duplicates and clusters rows by month.
        partitioned = repartition_by_key_range(
            candidates, n_lines, "invoice_date", *INVOICE_KEY, "stock_code"
        )
        new_lines = (
            partitioned.groupBy(*ORDER_LINE_SCHEMA)
            .agg(*extra_aggs)
            .where("NOT _stored")
            .drop("_stored")
        )
        self.table.append(
            new_lines.select("*", *derived_cols), rebalance=partitioned is candidates
        )

    def add_sales(
        self, delivery: DataFrame, rules: CleaningSettings, *derived_cols: Column
    ) -> None:
        """Filter raw order lines to sales and `add` them with their `line_revenue`."""
        self.add(
            delivery.where(is_sale(rules)).select(*ORDER_LINE_SCHEMA),
            line_revenue(),
            *derived_cols,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def on_days(self, days: set[date]) -> DataFrame:
        """Read the lines for `days`, plus those with a null date. Other month partitions are pruned."""
        date_ranges = _merge_date_ranges(days)
        predicates = (
            f"invoice_date BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end} 23:59:59.999999'"
            for start, end in date_ranges
        )
        return self.table.read({UNDATED, *map(_to_month_key, days)}).where(
            " OR ".join(["invoice_date IS NULL", *predicates])
        )


class TransactionTable:
    """One row per customer and invoice, partitioned by month and equivalent to a full rebuild from all merged lines.

    A late-arriving line may belong to an invoice in any month. Invoice numbers are sequential, so a small index table
    maps each series of a thousand numbers to the months containing its lines, and a merge reads only those partitions.
    """

    def __init__(self, workspace: Workspace, rules: CleaningSettings) -> None:
        self._rules = rules
        self._ledger = OrderLineTable(workspace, "delivered_lines")
        self._series_months = workspace.batch_table("invoice_series_months")
        self.table = workspace.partitioned_table(
            "merged_transactions", _partition_by_month("invoice_date")
        )

    def merge(self, delivery: DataFrame, delivery_no: int) -> None:
        """Upsert invoices that have new lines, recording the first and last delivery that added a line to each."""
        self._ledger.add_sales(
            delivery, self._rules, F.lit(delivery_no).alias("delivery_no")
        )
        line_table = self._ledger.table
        if (
            new_lines := _read_pending_changes(line_table, self._series_months)
        ) is not None:
            series_months = (
                new_lines.select(
                    _invoice_prefix(), _month_key_expr("invoice_date").alias("month")
                )
                .dropna()
                .distinct()
            )
            self._series_months.append(series_months, reflects=line_table.version())
        if not self.table.version():
            all_lines = line_table.read()
            self.table.replace(
                self._totals(all_lines, all_lines.count()),
                reflects=line_table.version(),
            )
        elif (new_lines := _read_pending_changes(line_table, self.table)) is not None:
            self._update(new_lines)

    def read(self) -> DataFrame:
        return self.table.read()

    def _update(self, new_lines: DataFrame) -> None:
        """Re-aggregate invoices that have new lines. An earlier-dated line can move an invoice to another partition."""
        line_table = self._ledger.table
        series_months = self._series_months.read().join(
            new_lines.select(_invoice_prefix()).distinct(), "series", "left_semi"
        )
        prior_lines = line_table.read(
            _collect_distinct(series_months, "month"),
            up_to=self.table.manifest()["reflects"],
        )
        matched_lines = (
            ChangedKeys(new_lines, INVOICE_KEY)
            .rows_of(prior_lines)
            .withColumn("is_new", F.lit(False))
        )
        totals = self._totals(
            matched_lines.unionByName(new_lines.withColumn("is_new", F.lit(True))),
            prior_lines.count() + new_lines.count(),
            F.expr("bool_or(is_new) AS has_gained"),
            F.when(
                ~F.bool_and("is_new"),
                _month_key_expr("min(invoice_date) FILTER (WHERE NOT is_new)"),
            ).alias("old_month"),
        )
        changed = materialize(totals.where("has_gained"))
        months = _collect_distinct(
            changed, F.explode(F.array(_month_key_expr("invoice_date"), "old_month"))
        )
        updated = changed.drop("has_gained", "old_month")
        unchanged = self.table.read(months).join(
            updated, list(INVOICE_KEY), "left_anti"
        )
        self.table.replace(
            updated.unionByName(unchanged), months, reflects=line_table.version()
        )

    @staticmethod
    def _totals(lines: DataFrame, n_lines: int, *extra_aggs: Column) -> DataFrame:
        delivery_aggs = F.min("delivery_no").alias("first_delivery"), F.max(
            "delivery_no"
        ).alias("last_delivery")
        return build_transactions(lines, *delivery_aggs, *extra_aggs, n_stored=n_lines)


class CustomerSummaryTable:
    """RFM summaries of a `TransactionTable`, updated incrementally as the cutoff advances.

    Purchases are also pre-aggregated by customer and month, so transactions are reread only for months that have
    changed or that fall between the previous and new cutoffs.
    """

    def __init__(self, workspace: Workspace, settings: Settings) -> None:
        self._windows = settings.windows
        self.transactions = TransactionTable(workspace, settings.cleaning)
        self._months = workspace.partitioned_table(
            "customer_months", _partition_by_month("first_day")
        )
        self.table = workspace.table("customer_summaries")

    def roll_forward(self, cutoff: date) -> DataFrame:
        """Write and return the summaries as of `cutoff` for all data merged into `transactions`."""
        manifest = self.table.manifest()
        source = self.transactions.table
        target_state = {
            "cutoff": cutoff.isoformat(),
            "reflects": source.partition_versions(),
        }
        if target_state.items() <= manifest.items():
            return self.table.read()
        stale_months = _find_stale_months(self._months.manifest(), target_state)
        days = _aggregate_purchase_days(source.read(stale_months), cutoff).withColumn(
            "month", _month_key_expr("purchase_day")
        )
        self._months.replace(
            _summarise_purchase_days(days, "customer_id", "month").drop("month"),
            stale_months,
            **target_state,
        )

        if manifest and manifest["cutoff"] <= target_state["cutoff"]:
            # Recompute customers with purchases in stale months. For the rest, only advance the customer age `t`.
            changed_keys = ChangedKeys(
                self._months.read(_find_stale_months(manifest, target_state)),
                ["customer_id"],
            )
            age = F.col("t") + (cutoff - date.fromisoformat(manifest["cutoff"])).days
            carried_forward = (
                changed_keys.other_rows(self.table.read())
                .withColumn("t", age)
                .drop("is_new_cohort")
            )
            summaries = self._summarise(
                changed_keys.rows_of(self._months.read()), cutoff
            ).unionByName(carried_forward)
        else:
            summaries = self._summarise(self._months.read(), cutoff)
        is_new_cohort = F.col("t") <= self._windows.new_cohort_days
        return self.table.replace(
            summaries.withColumn("is_new_cohort", is_new_cohort), **target_state
        )

    @staticmethod
    def _summarise(months: DataFrame, cutoff: date) -> DataFrame:
        return _with_rfm(
            _summarise_purchase_days(_expand_summaries_to_days(months), "customer_id"),
            cutoff,
        ).select("customer_id", *rfm.RFM_COLUMNS)


class DailyTotalsTable:
    """Incrementally maintained `daily_totals` of all clean lines.

    A late-arriving line updates the totals for its invoice date. Table size is bounded by the number of calendar days.
    """

    def __init__(self, workspace: Workspace, rules: CleaningSettings) -> None:
        self._rules = rules
        self._ledger = OrderLineTable(workspace, "daily_totals_lines")
        self.table = workspace.table("daily_totals")

    def merge(self, delivery: DataFrame) -> None:
        """Upsert totals for the days that have new sales in a delivery of raw order lines."""
        self._ledger.add_sales(delivery, self._rules)
        line_table = self._ledger.table
        if not self.table.version():
            self.table.replace(
                daily_totals(line_table.read()), reflects=line_table.version()
            )
        elif (new_lines := _read_pending_changes(line_table, self.table)) is not None:
            days = _collect_distinct(new_lines, F.expr("date(invoice_date)"))
            unchanged = self.table.read().where(~F.col("purchase_day").isin(days))
            self.table.replace(
                daily_totals(self._ledger.on_days(days)).union(unchanged),
                reflects=line_table.version(),
            )


class CustomerActivityTable:
    """Each customer's purchase summary and probability of being active at `cutoff`, from all merged clean lines.

    Each line is attributed to its own date. Deliveries are added incrementally to the stored summaries; stored revenue
    per customer and day is read only for the delivery's dates, to identify new purchase days. If the cutoff or model
    changes, the next merge rebuilds all summaries.
    """

    def __init__(
        self,
        workspace: Workspace,
        settings: Settings,
        model: PurchaseModel,
        cutoff: date,
    ) -> None:
        self._rules = settings.cleaning
        self._cutoff = cutoff
        self._model = model
        self._ledger = OrderLineTable(workspace, "customer_activity_lines")
        self._days = workspace.batch_table(
            "customer_activity_days", _partition_by_month("invoice_date")
        )
        self._range = F.expr(f"pmod(customer_id DIV {IDS_PER_RANGE}, {N_RANGES})")
        partition_spec = PartitionSpec("id_range", self._range, order="customer_id")
        self.table = workspace.partitioned_table("customer_activity", partition_spec)

    def merge(self, delivery: DataFrame) -> None:
        """Upsert summaries for the customers that have new sales in a delivery of raw order lines."""
        self._ledger.add_sales(delivery, self._rules)
        if (
            changes := _read_pending_changes(self._ledger.table, self._days)
        ) is not None:
            self._days.append(
                self._day_entries(changes), reflects=self._ledger.table.version()
            )

        metadata = {
            "basis": repr((self._cutoff, self._model)),
            "reflects": self._days.version(),
        }
        if self.table.manifest().get("basis") != metadata["basis"]:
            self.table.replace(
                self._summarise(
                    _aggregate_purchase_days(self._days.read(), self._cutoff)
                ),
                **metadata,
            )
        elif (changes := _read_pending_changes(self._days, self.table)) is not None:
            self._update(up_to(changes, self._cutoff), metadata)

    def read(self) -> DataFrame:
        """Return the current summaries without the two revenue columns used only for incremental merges."""
        return self.table.read().drop("first_revenue", "repeat_revenue")

    @staticmethod
    def _day_entries(lines: DataFrame) -> DataFrame:
        """Sum revenue by customer and day. Lines at exactly midnight get a separate row, as a cutoff can fall there."""
        day = F.expr("date(invoice_date) AS day")
        after_midnight = F.expr("invoice_date > date(invoice_date)")
        grouped = lines.where("invoice_date IS NOT NULL").groupBy(
            "customer_id", day, after_midnight
        )
        totals = grouped.agg(
            F.min("invoice_date").alias("invoice_date"),
            F.sum("line_revenue").alias("revenue"),
        )
        return totals.select("customer_id", "invoice_date", "revenue")

    def _update(self, changes: DataFrame, metadata: dict[str, Any]) -> None:
        changed_keys = ChangedKeys(changes, ["customer_id"], day="invoice_date")
        id_ranges = _collect_distinct(changes, self._range)
        prior_revenue = self._days.read(
            map(_to_month_key, changed_keys.days),
            up_to=self.table.manifest()["reflects"],
        )
        existing_days = _aggregate_purchase_days(
            changed_keys.rows_of(prior_revenue), self._cutoff
        ).selectExpr("customer_id", "purchase_day", "true AS is_known")
        increments = _aggregate_purchase_days(changes, self._cutoff).join(
            existing_days, ["customer_id", "purchase_day"], "left"
        )
        increments = increments.withColumn(
            "n_days", F.expr("bigint(is_known IS NULL)")
        ).drop("is_known")

        existing_summaries = self.table.read(id_ranges)
        updated = self._summarise(
            increments.unionByName(
                _expand_summaries_to_days(changed_keys.rows_of(existing_summaries))
            )
        )
        self.table.replace(
            updated.unionByName(changed_keys.other_rows(existing_summaries)),
            id_ranges,
            **metadata,
        )

    def _summarise(self, days: DataFrame) -> DataFrame:
        summaries = _with_rfm(
            _summarise_purchase_days(days, "customer_id"), self._cutoff
        )
        return summaries.withColumn("p_alive", self._model.probability_alive())


def split_into_batches(
    lines: DataFrame, start_dates: Sequence[date]
) -> list[DataFrame]:
    """Split lines by `loaded_at` into an initial batch plus one from 00:00 on each of the ascending `start_dates`."""
    loaded_before = [
        F.lit(False),
        *(F.col("loaded_at") < midnight(start) for start in start_dates),
        F.lit(True),
    ]
    return [
        lines.where(~before_start & before_end)
        for before_start, before_end in pairwise(loaded_before)
    ]


def _read_pending_changes(
    source: AppendOnlyTable, target: VersionedOutput
) -> DataFrame | None:
    """Return the `source` rows not yet applied to `target`, or None if `target` exists and is up to date."""
    processed_version = target.manifest().get("reflects", 0)
    return (
        source.read(after=processed_version)
        if not processed_version or source.folders(after=processed_version)
        else None
    )


def _find_stale_months(
    stored_state: dict[str, Any], target_state: dict[str, Any]
) -> set[int]:
    """Return the months whose partition versions differ between the two states, or that fall between their cutoffs."""
    old_versions = stored_state.get("reflects", {})
    new_versions = target_state["reflects"]
    changed_months = {
        int(month)
        for month in old_versions | new_versions
        if old_versions.get(month) != new_versions.get(month)
    }
    start, end = sorted(
        date.fromisoformat(state["cutoff"])
        for state in (stored_state or target_state, target_state)
    )
    spanned_months = (
        range(_to_month_key(start), _to_month_key(end) + 1) if start < end else ()
    )
    return changed_months | {
        int(month) for month in new_versions if int(month) in spanned_months
    }


def _aggregate_purchase_days(purchases: DataFrame, cutoff: date) -> DataFrame:
    grouped = up_to(purchases, cutoff).groupBy(
        "customer_id", F.expr("date(invoice_date) AS purchase_day")
    )
    return grouped.agg(F.sum("revenue").alias("revenue"), F.expr("1L AS n_days"))


def _summarise_purchase_days(days: DataFrame, *keys: str) -> DataFrame:
    """Aggregate purchase days by `keys` into first and last day, `frequency`, and first-day and repeat revenue."""
    day = F.col("purchase_day")
    first_day = F.col("first_day")
    return (
        days.withColumn("first_day", F.min(day).over(Window.partitionBy(*keys)))
        .groupBy(*keys, "first_day")
        .agg(
            F.max(day).alias("last_day"),
            (F.sum("n_days") - 1).alias("frequency"),
            F.sum(F.when(day == first_day, F.col("revenue"))).alias("first_revenue"),
            sum_or_zero(F.when(day > first_day, F.col("revenue"))).alias(
                "repeat_revenue"
            ),
        )
    )


def _expand_summaries_to_days(summaries: DataFrame) -> DataFrame:
    """Unpivot each `_summarise_purchase_days` row into a first-day row and a repeat row so it can be re-aggregated."""
    stack_expr = (
        "stack(2, first_day, first_revenue, 1L, last_day, repeat_revenue, frequency)"
    )
    return summaries.selectExpr(
        "customer_id", f"{stack_expr} AS (purchase_day, revenue, n_days)"
    )


def _with_rfm(summaries: DataFrame, cutoff: date) -> DataFrame:
    return summaries.withColumns(
        {
            "recency": F.datediff("last_day", "first_day").cast("bigint"),
            "t": F.datediff(F.lit(cutoff), "first_day").cast("bigint"),
            "monetary_value": safe_divide("repeat_revenue", "frequency"),
        }
    )


def _collect_distinct(rows: DataFrame, column: Column | str) -> set:
    """Collect the distinct non-null values of a column with bounded cardinality, such as days, months or id ranges."""
    return {value for (value,) in rows.select(column).distinct().collect()} - {None}


def _invoice_prefix() -> Column:
    return F.expr("left(invoice, length(invoice) - 3) AS series")


def _partition_by_month(time_col: str) -> PartitionSpec:
    return PartitionSpec("month", _month_key_expr(time_col), order=time_col)


def _month_key_expr(time_expr: str) -> Column:
    """Return the YYYYMM key of a SQL date or timestamp expression, as in `_to_month_key`. Nulls map to `UNDATED`."""
    return F.expr(f"coalesce(year({time_expr}) * 100 + month({time_expr}), {UNDATED})")


def _to_month_key(day: date) -> int:
    return day.year * 100 + day.month


def _merge_date_ranges(days: Iterable[date]) -> list[DateRange]:
    """Merge distinct dates into the fewest contiguous ranges."""
    date_ranges: list[DateRange] = []
    for day in sorted(days):
        if date_ranges and (day - date_ranges[-1][1]).days == 1:
            date_ranges[-1] = date_ranges[-1][0], day
        else:
            date_ranges.append((day, day))
    return date_ranges
