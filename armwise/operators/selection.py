"""Select users from each arm: top spenders or a balanced random sample."""

from pyspark.sql import DataFrame

from armwise.functions.sql import expr_columns, aliased_columns
from armwise.scratch import materialize_lookup_table, materialize

_ARM_KEYS = ["experiment", "arm"]
_BUCKET_BITS = 12


def get_top_spenders(revenue: DataFrame, places: int) -> DataFrame:
    """Return each arm's top users by revenue, with their share of its total positive revenue."""
    revenue = revenue.selectExpr(*_ARM_KEYS, "user_id", "value AS revenue")
    payers = materialize(revenue.where("revenue > 0"))
    row_number_expr = "row_number() OVER (PARTITION BY experiment, arm ORDER BY revenue DESC, user_id)"
    return (
        payers.withColumns(expr_columns(place=row_number_expr))
        .where(f"place <= {places}")
        .join(
            payers.groupBy(_ARM_KEYS).agg(*aliased_columns(total="sum(revenue)")),
            _ARM_KEYS,
        )
        .selectExpr(
            *_ARM_KEYS,
            "place",
            "user_id",
            "revenue",
            "revenue / total AS revenue_share",
        )
    )


def sample_balanced_arms(cohorts: DataFrame, seed: int) -> DataFrame:
    """Downsample each arm uniformly at random to exactly the size of the smaller arm.

    The users with the lowest seeded hashes are selected. Hashes are counted in buckets that are
    included or excluded whole, so only each arm's cutoff bucket needs sorting.
    """
    hash_expr = f"xxhash64({seed}, experiment, user_id)"
    hash_cols = expr_columns(
        ticket=hash_expr, bucket=f"shiftright({hash_expr}, {64 - _BUCKET_BITS})"
    )
    users = materialize(cohorts).withColumns(hash_cols)

    n_a, n_b = (
        f"sum(if(arm = {arm}, count, 0)) OVER (PARTITION BY experiment)"
        for arm in (0, 1)
    )
    preceding_count = (
        "sum(count) OVER (PARTITION BY experiment, arm ORDER BY bucket) - count"
    )
    cutoffs = materialize_lookup_table(
        users.groupBy(*_ARM_KEYS, "bucket")
        .count()
        .withColumns(expr_columns(room=f"least({n_a}, {n_b}) - ({preceding_count})"))
        .where("room BETWEEN 1 AND count")
        .selectExpr(*_ARM_KEYS, "bucket AS border", "room")
    )

    with_cutoffs = users.join(cutoffs, _ARM_KEYS)
    row_number_expr = "row_number() OVER (PARTITION BY experiment, arm, bucket ORDER BY ticket, user_id)"
    below_cutoff = with_cutoffs.where("bucket < border")
    at_cutoff = with_cutoffs.where("bucket = border").withColumns(
        expr_columns(place=row_number_expr)
    )
    cutoff_sample = at_cutoff.where("place <= room")
    return below_cutoff.select(cohorts.columns).unionByName(
        cutoff_sample.select(cohorts.columns)
    )
