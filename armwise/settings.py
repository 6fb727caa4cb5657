"""Analysis configuration."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Thresholds, resample counts and the rule set of an analysis.

    Attributes:
        corrected: Use the statistically sound rules. The classic rules keep results comparable
            with earlier analyses; the README lists the six differences.
        alpha: Significance level. The confidence level of intervals is ``1 - alpha``.
        power: Target power to detect a metric's minimum effect, used to size the arms.
        resamples: Number of bootstrap resamples and of random permutations.
        max_resamples: Maximum number of resamples per metric in the classic t-test.
        seed: Seed for all random sampling.
        payment_gap_ms: A payment that follows another by less than this is dropped.
        experiment_prefix: Name prefix that identifies a flag as an experiment.
    """

    corrected: bool = False
    alpha: float = 0.12
    power: float = 0.8
    resamples: int = 10_000
    max_resamples: int = 100_000
    seed: int = 8
    payment_gap_ms: int = 300
    experiment_prefix: str = "exp"

    def __post_init__(self) -> None:
        if not 0 < self.alpha < self.power < 1:
            raise ValueError("expected 0 < alpha < power < 1")
        if not 2 <= self.resamples <= self.max_resamples:
            raise ValueError("expected 2 <= resamples <= max_resamples")
        if self.payment_gap_ms <= 0:
            raise ValueError("payment_gap_ms must be positive")


CLASSIC = Settings(corrected=False)
CORRECTED = Settings(corrected=True)
