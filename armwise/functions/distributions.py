"""Tail probabilities, critical values and power. Null inputs produce null outputs."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import DataType, DoubleType, LongType

from armwise.functions import power
from armwise.settings import Settings


def normal_two_sided_p_value(z: str) -> str:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return f"if(({z}) IS NULL, NULL, {_call_commons_math('Erf', 'erfc', f'abs({z}) / sqrt(2)')})"


def t_two_sided_p_value(t: str, dof: str) -> str:
    """Return the two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom."""
    t_sq, dof = f"pow({t}, 2)", f"double({dof})"
    central = _call_commons_math(
        "Beta", "regularizedBeta", f"{t_sq} / ({dof} + {t_sq}), 0.5D, {dof} / 2"
    )
    tail = _call_commons_math(
        "Beta", "regularizedBeta", f"{dof} / ({dof} + {t_sq}), {dof} / 2, 0.5D"
    )
    return f"if({t_sq} + {dof} IS NULL, NULL, if({t_sq} < 3, 1 - {central}, {tail}))"


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Return the upper-tail p-value of a chi-square statistic with ``dof`` degrees of freedom."""
    tail = _call_commons_math(
        "Gamma", "regularizedGammaQ", f"({dof}) / 2D, ({statistic}) / 2D"
    )
    return f"if(({statistic}) + ({dof}) IS NULL, NULL, {tail})"


def t_critical_value(dof: str, settings: Settings) -> Column:
    """Return the t critical value: the confidence interval's half-width in standard errors."""
    return _apply_solver_udf(
        partial(power.critical_value, alpha=settings.alpha), DoubleType(), dof
    )


def required_sample_size(effect_size: str, ratio: str, settings: Settings) -> Column:
    """Return the control sample size needed to detect ``effect_size`` standard deviations.

    ``ratio`` is the treatment size divided by the control size.
    """
    solver = partial(power.required_size, alpha=settings.alpha, power=settings.power)
    return _apply_solver_udf(solver, LongType(), effect_size, ratio)


def detectable_noncentrality(dof: str, settings: Settings) -> Column:
    """Return a t-test's minimum detectable effect at the configured power, in standard errors."""
    solver = partial(
        power.detectable_noncentrality, alpha=settings.alpha, power=settings.power
    )
    return _apply_solver_udf(solver, DoubleType(), dof)


def _call_commons_math(class_name: str, method: str, args: str) -> str:
    """Call Commons Math, which ships with Spark, so that p-values need no Python worker."""
    return f"double(reflect('org.apache.commons.math3.special.{class_name}', '{method}', {args}))"


def _apply_solver_udf(
    solver: Callable[..., float], return_type: DataType, *args: str
) -> Column:
    @arrow_udf(return_type)
    def solve(rows: pa.Array) -> pa.Array:
        return pa.array(
            [None if None in row else solver(*row) for row in rows.to_pylist()]
        )

    return solve(expr(f"cast(array({', '.join(args)}) AS array<double>)"))
