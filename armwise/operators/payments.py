"""Deduplicate and debounce payment events."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from armwise.functions.sql import aliased_columns
from armwise.functions.time import epoch_period
from armwise.operators.ordering import first_per
from armwise.operators.sizing import reduce_groups
from armwise.settings import Settings

PAYMENT_COLUMNS = [
    "file_name",
    "line_no",
    "file_date",
    "insert_id",
    "user_id",
    "ts",
    "price_usd",
]
# Sort order for duplicate deliveries of a payment: event time (nulls last), then arrival order.
DELIVERY_ORDER = "ts IS NULL, ts, file_date, file_name, line_no"


def dedup_payments(payments: DataFrame, *more: str, n_rows: int = 0) -> DataFrame:
    """Keep the first delivery of each ``insert_id`` across all files. Null IDs count as one ID.

    The result contains ``PAYMENT_COLUMNS`` and the columns in ``more``. Partitions are sized for
    ``n_rows`` if given, and by Spark otherwise.
    """
    df = payments.selectExpr(*PAYMENT_COLUMNS, *more)
    return reduce_groups(
        df, n_rows, ["insert_id"], partial(first_per, order=DELIVERY_ORDER)
    )


def debounce_payments(
    payments: DataFrame, settings: Settings, n_rows: int = 0
) -> DataFrame:
    """Drop payments less than ``payment_gap_ms`` after the previous one, even if it was dropped.

    Under the classic rules the previous payment can belong to any user; under the corrected rules
    it must belong to the same user. Timestamp ties are broken by ``insert_id``.

    To avoid sorting across users or days, time is bucketed into slots one gap wide. Only a slot's
    first payment can be kept, and only the previous slot's last payment can suppress it. Both are
    simple aggregates, so a billing run or a high-volume user cannot cause skew.

    Partitions are sized for ``n_rows`` if given, and by Spark otherwise.
    """
    slot_cols = aliased_columns(
        slot=time_slot_expr(settings, "shift"),
        opener=f"if(shift = 0, struct({', '.join(payments.columns)}), NULL)",
        previous="if(shift = 1, ts, NULL)",
    )
    slotted = payments.selectExpr("*", "explode(array(0, 1)) AS shift").select(
        *slot_cols
    )
    gap_micros = "unix_micros(opener.ts) - unix_micros(previous)"
    return (
        reduce_groups(slotted, 2 * n_rows, ["slot"], _get_slot_boundaries)
        .where(
            f"opener IS NOT NULL AND coalesce({gap_micros} >= {settings.payment_gap_ms * 1000}, true)"
        )
        .select("opener.*")
    )


def time_slot_expr(settings: Settings, offset: str) -> str:
    """Build the SQL expression for the time slot ``offset`` slots after a payment's own.

    Payments that cannot be compared because of a null timestamp or user get unique slot keys.
    """
    slot_index = (
        f"coalesce({epoch_period('ts', settings.payment_gap_ms * 1000)}, 0) + {offset}"
    )
    payer = "user_id" if settings.corrected else "0"
    fallback_key = f"if(ts IS NULL OR {payer} IS NULL, (file_name, line_no), NULL)"
    return f"struct({slot_index} AS number, {payer} AS payer, {fallback_key} AS alone)"


def _get_slot_boundaries(slotted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each slot's first payment and the previous slot's latest timestamp."""
    sort_key = "if(opener IS NULL, NULL, (opener.ts, opener.insert_id IS NULL, opener.insert_id))"
    boundary_aggs = aliased_columns(
        opener=f"min_by(opener, {sort_key})", previous="max(previous)"
    )
    return slotted.groupBy(*keys).agg(*boundary_aggs)
