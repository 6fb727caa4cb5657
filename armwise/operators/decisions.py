"""Derive a decision for each test and aggregate the decisions into a verdict per experiment.

Decisions are about the experiment, not the null hypothesis: ``REJECT`` means no difference was
found, ``ACCEPT`` means one was (even a harmful one), and ``KEEP_RUNNING`` means more data is needed.
"""

from pyspark.sql import DataFrame

from armwise.functions.moments import SMALLER_ARM
from armwise.functions.sql import expr_columns, aliased_columns
from armwise.settings import Settings

# An experiment's verdict is its highest-priority decision: ACCEPT > KEEP_RUNNING > REJECT.
_VERDICT = "max_by(decision, array_position(array('REJECT', 'KEEP_RUNNING', 'ACCEPT'), decision))"
# P-values below this are beyond the precision of their formulas and are treated as ties.
_MIN_P_VALUE = 1e-300


def with_decision(results: DataFrame, settings: Settings) -> DataFrame:
    """Add ``decision``, ``direction``, ``reason_code`` and a human-readable ``reason``.

    Requires ``n_a``, ``n_b``, ``null_value``, ``p_value``, ``ci_lo`` and ``ci_hi``. An arm smaller
    than the optional ``required_n`` forces ``KEEP_RUNNING`` but does not affect ``direction``.
    """
    if "required_n" not in results.columns:
        results = results.selectExpr("*", "bigint(NULL) AS required_n")
    is_significant = f"p_value <= {settings.alpha}D"
    ci_direction = (
        "CASE WHEN ci_hi < null_value THEN '-' WHEN ci_lo > null_value THEN '+' END"
    )
    reason_code = f"""CASE
        WHEN p_value IS NULL OR isnan(p_value) THEN 'INSUFFICIENT_DATA'
        WHEN {SMALLER_ARM} < required_n THEN 'UNDERPOWERED'
        WHEN NOT {is_significant} THEN 'NO_DIFFERENCE'
        WHEN {ci_direction} IS NULL THEN 'CI_CONTAINS_NULL'
        ELSE 'SIGNIFICANT'
    END"""
    decision = """CASE reason_code
        WHEN 'SIGNIFICANT' THEN 'ACCEPT' WHEN 'NO_DIFFERENCE' THEN 'REJECT' ELSE 'KEEP_RUNNING'
    END"""
    classification_cols = expr_columns(
        direction=f"if({is_significant}, {ci_direction}, NULL)", reason_code=reason_code
    )
    decision_cols = expr_columns(
        decision=decision, reason=_format_reason(is_significant, settings.alpha)
    )
    return results.withColumns(classification_cols).withColumns(decision_cols)


def _format_reason(is_significant: str, alpha: float) -> str:
    insufficient_data_msg = "printf('arms of %d and %d users are too small or too uniform to test', n_a, n_b)"
    underpowered_msg = "printf('arms of %d and %d users fall short of the %d needed', n_a, n_b, required_n)"
    comparison = f"if({is_significant}, 'at most', 'above')"
    p_value_msg = f"printf('p-value %.4g is %s alpha {alpha}', p_value, {comparison})"
    interval_msg = """printf(
        'the interval from %.4g to %.4g %s %s',
        ci_lo, ci_hi, if(direction IS NULL, 'includes', 'excludes'), null_value
    )"""
    reason_parts = (
        f"if(reason_code = 'UNDERPOWERED', {underpowered_msg}, NULL), {p_value_msg}"
    )
    reason_parts += f", if({is_significant}, {interval_msg}, NULL)"
    return f"if(reason_code = 'INSUFFICIENT_DATA', {insufficient_data_msg}, concat_ws('; ', {reason_parts}))"


def aggregate_verdicts(results: DataFrame, settings: Settings) -> DataFrame:
    """Return one verdict per experiment: ``ACCEPT`` if any test accepts, ``REJECT`` if all reject.

    In classic mode, ``effect`` uses the direction of every test, including underpowered ones. In
    corrected mode, it uses only accepted tests.
    """
    direction = (
        "if(decision = 'ACCEPT', direction, NULL)"
        if settings.corrected
        else "direction"
    )
    effect = f"""CASE
        WHEN count_if(decision = 'ACCEPT') = 0 THEN NULL
        WHEN count_if({direction} = '-') = 0 THEN 'positive'
        WHEN count_if({direction} = '+') = 0 THEN 'negative'
        ELSE 'mixed'
    END"""
    result_cols = aliased_columns(
        verdict=_VERDICT,
        effect=effect,
        n_accept="count_if(decision = 'ACCEPT')",
        n_reject="count_if(decision = 'REJECT')",
        n_keep_running="count_if(decision = 'KEEP_RUNNING')",
    )
    return results.groupBy("experiment").agg(*result_cols)


def build_evidence_report(results: DataFrame) -> DataFrame:
    """Return the test results supporting each verdict, numbered in display order.

    ``ACCEPT`` experiments list all results, accepted ones first. ``KEEP_RUNNING`` experiments
    list only the tests with that decision, and ``REJECT`` experiments are omitted.
    """
    report_window = (
        "PARTITION BY experiment ORDER BY decision <> 'ACCEPT', metric, test_name"
    )
    detail_cols = [
        "verdict",
        "metric",
        "test_name",
        "decision",
        "direction",
        "reason_code",
        "reason",
    ]
    return (
        results.selectExpr("*", f"{_VERDICT} OVER (PARTITION BY experiment) AS verdict")
        .where("verdict = 'ACCEPT' OR decision = 'KEEP_RUNNING'")
        .selectExpr(
            "experiment",
            f"row_number() OVER ({report_window}) AS line_no",
            *detail_cols,
        )
        .sortWithinPartitions("experiment", "line_no")
    )


def select_lowest_p_verdicts(results: DataFrame) -> DataFrame:
    """Select each experiment's lowest p-value result and flag conflicts among accepted tests."""
    sort_key = f"(greatest(p_value, {_MIN_P_VALUE}), metric, test_name)"
    accepted_direction = "if(decision = 'ACCEPT', direction, NULL)"
    result_cols = aliased_columns(
        lowest=f"min_by((metric, test_name, p_value, decision, direction), {sort_key})",
        conflicting=f"min({accepted_direction}) IS DISTINCT FROM max({accepted_direction})",
    )
    per_experiment = (
        results.where("p_value IS NOT NULL").groupBy("experiment").agg(*result_cols)
    )
    return per_experiment.select("experiment", "lowest.*", "conflicting")
