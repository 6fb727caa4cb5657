"""Sample sizes, means and variances of the two arms.

Columns that end in ``_a`` describe control (arm 0), and those in ``_b`` treatment (arm 1).
Variances are sample variances: null for fewer than two users, and exactly 0 for constant values.
"""

ARMS = {"a": 0, "b": 1}

SMALLER_ARM = "least(n_a, n_b)"
DELTA = "(mean_b - mean_a)"
# The variance and standard error of DELTA, without assuming equal variances.
DELTA_VARIANCE = "(try_divide(var_a, n_a) + try_divide(var_b, n_b))"
STD_ERROR = f"sqrt({DELTA_VARIANCE})"


def moment_aggregates(value: str, label: str) -> dict[str, str]:
    """Build ``n_<label>``, ``mean_<label>`` and ``var_<label>`` aggregates of non-null values."""
    aggregates = (
        f"{func}({value})" for func in ("count", "avg", "var_pop", "min", "max")
    )
    return finalize_moments(label, *aggregates)


def partial_moments(value: str) -> str:
    """Build a partial aggregate of the values for ``pool_moments``.

    Jobs that count a user under many keys pre-aggregate, then replicate the summaries instead of
    the user rows.
    """
    return _moments_struct(
        *(f"{func}({value})" for func in ("count", "sum", "var_pop", "min", "max"))
    )


def constant_partial_moments(value: str, count: str) -> str:
    """Return the ``partial_moments`` of a value repeated ``count`` times, or null if that is 0."""
    return f"if({count} > 0, {_moments_struct(count, f'({count}) * {value}', '0D', value, value)}, NULL)"


def split_by_arm(value: str) -> dict[str, str]:
    """Map each arm label to an expression that is ``value`` for that arm and null otherwise."""
    return {label: f"if(arm = {arm}, {value}, NULL)" for label, arm in ARMS.items()}


def finalize_moments(
    label: str, n: str, mean: str, var_pop: str, low: str, high: str
) -> dict[str, str]:
    """Build labelled size, mean and sample variance, avoiding rounding error for constant arms."""
    return {
        f"n_{label}": n,
        f"mean_{label}": f"if({low} = {high}, {low}, {mean})",
        f"var_{label}": f"try_divide(if({low} = {high}, 0, {var_pop}) * {n}, {n} - 1)",
    }


def population_sd(label: str) -> str:
    """Return a group's population standard deviation: 0 for one user and null for none."""
    return f"if(n_{label} = 1, 0, sqrt(var_{label} * try_divide(n_{label} - 1, n_{label})))"


def deterministic_sum(term: str) -> str:
    """Sum doubles in fixed-point arithmetic, so the result is independent of row order.

    The terms' absolute values must sum to less than 1,000.
    """
    scaled = f"(({term}) * {2**53}D)"
    fraction = f"bigint(({scaled} - bigint({scaled})) * {2**28}D)"
    return f"((sum(bigint({scaled})) + sum({fraction}) / {2**28}D) / {2**53}D)"


def _moments_struct(n: str, total: str, var_pop: str, low: str, high: str) -> str:
    return f"struct({n} AS n, {total} AS total, {var_pop} AS spread, {low} AS low, {high} AS high)"
