"""Parameters of the wait-list analyses.

Every operator takes its thresholds and labels from a :class:`Params`
object, so the same code serves other periodic wait-list tables.  The
defaults describe the provincial surgical wait-list release.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Params:
    # Rollup sentinels: the label a published rollup row carries in place
    # of a real facility, procedure or authority.
    hospital_sentinel: str = "All Facilities"
    procedure_sentinel: str = "All Procedures"
    authority_sentinel: str = "All Health Authorities"
    # How small counts are masked, and the numbers a masked count may stand for.
    masked_count: str = "<5"
    masked_range: tuple[int, int] = (1, 4)
    # The residual procedure category, a real row but not a real procedure.
    residual_procedure: str = "All Other Procedures"
    # Fiscal years (start year) disrupted by the pandemic.
    disruption_years: tuple[int, ...] = (2020, 2021)
    # Label of the fiscal year whose figures are still provisional.
    provisional_year: str = "2024/25"
    # Year whose quarters form the recovery baseline.
    baseline_year: int = 2018
    # How many years back the trend view compares.
    comparison_offset: int = 5
    # Year, bucket count and kept bucket of the high-volume selection.
    ranking_year: int = 2023
    volume_buckets: int = 4
    kept_bucket: int = 4
    # Wait-time targets in days.
    p50_target_days: int = 182
    p90_target_days: int = 364
    # Absolute z-score above which a hospital is an outlier (strict).
    outlier_threshold: float = 2.0
    # Expected counts for the post-load validation.
    expected_fiscal_years: int = 16
    expected_anomalies: int = 54
    # Label prefix that marks a rollup or residual category.
    all_prefix: str = "All "
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def sentinels(self) -> dict[str, str]:
        """Fact column name -> rollup sentinel of that column."""
        return {
            "hospital_name": self.hospital_sentinel,
            "procedure_group": self.procedure_sentinel,
            "health_authority": self.authority_sentinel,
        }


DEFAULT = Params()
