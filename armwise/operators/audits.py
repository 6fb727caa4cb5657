"""Data-quality reports: what cleaning removed, and why."""

from dataclasses import replace

from pyspark.sql import DataFrame

from armwise.functions.distributions import normal_two_sided_p_value
from armwise.functions.flags import flatten_arms, is_enrolled
from armwise.functions.sql import expr_columns, aliased_columns, quoted, total
from armwise.functions.time import utc_date
from armwise.operators.activity import MONEY_TYPE, FANOUT_MESSAGES, FANOUT_PRICE
from armwise.operators.payments import DELIVERY_ORDER, debounce_payments
from armwise.operators.stacking import union_by_name
from armwise.scratch import materialize
from armwise.settings import Settings


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Report each duplicated ``insert_id`` and the revenue that deduplication drops."""
    price = "coalesce(price_usd, 0)"
    payload = "(user_id, price_usd)"
    aggregations = aliased_columns(
        n_rows="count(*)",
        n_files="count(DISTINCT file_name)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        conflicting=f"min({payload}) <> max({payload})",
        dropped_usd=_cast_money(f"sum({price}) - min_by({price}, ({DELIVERY_ORDER}))"),
    )
    return payments.groupBy("insert_id").agg(*aggregations).where("n_rows > 1")


def rapid_payments(deduplicated: DataFrame, settings: Settings) -> DataFrame:
    """Report the payments dropped by classic debouncing per day, and how many are true double taps.

    ``deduplicated`` is read three times and should be materialized.
    """

    def dropped_total(amount: str, rule_set: str) -> str:
        before, after = (
            total(amount, f"stage = '{stage}'") for stage in ("all", rule_set)
        )
        return f"{before} - {after}"

    stages = _union_with_label(
        "stage",
        all=deduplicated,
        classic=debounce_payments(deduplicated, replace(settings, corrected=False)),
        corrected=debounce_payments(deduplicated, replace(settings, corrected=True)),
    )
    aggregations = aliased_columns(
        n_payments="count_if(stage = 'all')",
        n_dropped=dropped_total("1", "classic"),
        dropped_usd=_cast_money(dropped_total("price_usd", "classic")),
        n_double_taps=dropped_total("1", "corrected"),
        double_tap_usd=_cast_money(dropped_total("price_usd", "corrected")),
    )
    return stages.groupBy("file_date").agg(*aggregations)


def arm_changes(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """Count stable, arm-switching, partly assigned and never assigned users per experiment."""
    has_switched = "array_min(own) < array_max(own)"
    aggregations = aliased_columns(
        n_seen="count(*)",
        n_stable=f"count_if(NOT {has_switched} AND size(own) = size(assignments))",
        n_switched=f"count_if({has_switched})",
        n_partly_assigned=f"count_if(NOT {has_switched} AND size(own) < size(assignments))",
    )
    # Append a null experiment for every user, so the null group gives the total user count.
    experiment_names = "array_append(array_distinct(seen.experiment), NULL)"
    counts = materialize(
        users.selectExpr("*", f"{flatten_arms('assignments')} AS seen")
        .selectExpr("*", f"explode({experiment_names}) AS experiment")
        .selectExpr(
            "*", "filter(seen, entry -> entry.experiment = experiment).arm AS own"
        )
        .groupBy("experiment")
        .agg(*aggregations)
    )
    total_users = counts.selectExpr(total("n_seen", "experiment IS NULL")).scalar()
    return (
        experiments.select("experiment")
        .join(counts, "experiment", "left")
        .fillna(0)
        .withColumn("n_users", total_users)
        .selectExpr(
            "* EXCEPT (n_users, n_seen)", "n_users - n_seen AS n_never_assigned"
        )
    )


def audit_snapshot_outcomes(snapshots: DataFrame) -> DataFrame:
    """Count the unreadable, not enrolled, anonymous, superseded and kept snapshots per file."""
    user_aggregations = aliased_columns(
        sent="count(*)",
        readable="count(assignment)",
        enrolled=f"count_if({is_enrolled('assignment')})",
    )
    is_enrolled_user = "user_id IS NOT NULL AND enrolled > 0"
    file_aggregations = aliased_columns(
        n_rows="sum(sent)",
        n_unreadable="sum(sent - readable)",
        n_not_enrolled="sum(readable - enrolled)",
        n_no_user=total("enrolled", "user_id IS NULL"),
        n_superseded=total("enrolled - 1", is_enrolled_user),
        n_kept=f"count_if({is_enrolled_user})",
        max_user_rows="max(if(user_id IS NULL, 0, sent))",
    )
    user_counts = snapshots.groupBy("user_id", "file_name").agg(*user_aggregations)
    return user_counts.groupBy("file_name").agg(*file_aggregations)


def late_rows(**datasets: DataFrame) -> DataFrame:
    """Count rows per dataset and day by the lag in days from event date to file date."""
    return (
        _union_with_label("dataset", **datasets)
        .groupBy(
            "dataset",
            "file_date",
            *aliased_columns(lag_days=f"datediff(file_date, {utc_date('ts')})"),
        )
        .agg(*aliased_columns(n_rows="count(*)"))
        .selectExpr(
            "*",
            "n_rows / sum(n_rows) OVER (PARTITION BY dataset, file_date) AS row_share",
        )
    )


def reconcile_totals(
    payments: DataFrame, deduplicated: DataFrame, totals: DataFrame
) -> DataFrame:
    """Reconcile daily raw revenue and messages with the classic activity table, step by step.

    ``totals`` is the ``day_totals`` output for all messages and the cleaned payments.
    """
    messages, price, zero = map(_cast_money, ["messages_count", "price_usd", "0"])
    unpivot_expr = f"""stack(2,
        'revenue', n_payments, {zero}, {zero}, {price}, {_cast_money(FANOUT_PRICE)},
        'messages', message_rows, {messages}, {messages}, {messages}, {_cast_money(FANOUT_MESSAGES)}
    ) AS (measure, n_rows, raw, deduplicated, clean, final)"""
    amounts = union_by_name(
        totals.selectExpr("file_date", "n_snapshots", unpivot_expr).where("n_rows > 0"),
        payments.selectExpr("'revenue' AS measure", "file_date", "price_usd AS raw"),
        deduplicated.selectExpr(
            "'revenue' AS measure", "file_date", "price_usd AS deduplicated"
        ),
    )
    matched_total = total("clean", "n_snapshots > 0")
    steps = {
        "raw_total": total("raw"),
        "lost_duplicate": f"{total('raw')} - {total('deduplicated')}",
        "lost_rapid": f"{total('deduplicated')} - {total('clean')}",
        "lost_unmatched": f"{total('clean')} - {matched_total}",
        "overcounted": f"{total('final')} - {matched_total}",
        "final_total": total("final"),
    }
    aggregations = aliased_columns(
        **{name: _cast_money(expr) for name, expr in steps.items()}
    )
    return amounts.groupBy("measure", "file_date").agg(*aggregations)


def check_sample_ratio_mismatch(
    cohorts: DataFrame, experiments: DataFrame, plans: DataFrame
) -> DataFrame:
    """Run a chi-square test of each experiment's arm sizes against its planned treatment share."""
    arm_sizes = aliased_columns(n_a="count_if(arm = 0)", n_b="count_if(arm = 1)")
    n, share = "(n_a + n_b)", "planned_share_b"
    chi_square = (
        f"try_divide(pow(n_b - {n} * {share}, 2), {n} * {share} * (1 - {share}))"
    )
    observed_stats = expr_columns(
        share_b=f"try_divide(n_b, {n})",
        chi_square=f"if({share} > 0 AND {share} < 1, {chi_square}, NULL)",
    )
    return (
        experiments.select("experiment")
        .join(cohorts.groupBy("experiment").agg(*arm_sizes), "experiment", "left")
        .fillna(0)
        .join(plans.select("experiment", share), "experiment", "left")
        .withColumns(observed_stats)
        .withColumns(expr_columns(p_value=normal_two_sided_p_value("sqrt(chi_square)")))
    )


def audit_loaded_totals(
    snapshots: DataFrame, messages: DataFrame, payments: DataFrame
) -> DataFrame:
    """Report file, row and user counts and total messages or revenue per dataset and day."""
    amount = "if(dataset = 'users', NULL, coalesce(price_usd, messages_count, 0))"
    aggregations = aliased_columns(
        n_files="count(DISTINCT file_name)",
        n_rows="count(*)",
        n_users="count(DISTINCT user_id)",
        amount=_cast_money(f"sum({amount})"),
    )
    loaded = _union_with_label(
        "dataset", users=snapshots, messages=messages, payments=payments
    )
    return loaded.groupBy("dataset", "file_date").agg(*aggregations)


def _union_with_label(label_col: str, **tables: DataFrame) -> DataFrame:
    labels = (f"{quoted(name)} AS {label_col}" for name in tables)
    return union_by_name(
        *(df.selectExpr("*", label) for df, label in zip(tables.values(), labels))
    )


def _cast_money(amount: str) -> str:
    return f"cast({amount} AS {MONEY_TYPE})"
