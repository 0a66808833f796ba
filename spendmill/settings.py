"""Configurable business rules and their default values."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path


@dataclass(frozen=True)
class Targets:
    """Daily KPI targets for a shop. Amounts are in BDT and ranges are inclusive."""

    min_revenue: Decimal | int = 35_000
    min_orders: int = 30
    max_orders: int = 35
    min_spend: Decimal | int = 9_500
    max_spend: Decimal | int = 12_500
    min_roas: Decimal | int = 5
    max_cpa: Decimal | int = 300
    green_points: int = 4
    yellow_points: int = 2


@dataclass(frozen=True)
class Settings:
    """Business rules shared by all jobs. Keywords match as case-insensitive substrings."""

    # Fallback exchange rate (BDT per SGD) for shops without their own.
    default_rate: Decimal | int = 95
    # Campaign or ad set name keywords that indicate cold (new) and warm (known) audiences.
    cold_words: tuple[str, ...] = ("prospecting", "cold", "broad")
    warm_words: tuple[str, ...] = (
        "remarketing",
        "retarget",
        "retargeting",
        "rmk",
        "rm",
    )
    # Status keyword that excludes an order from revenue.
    cancelled_word: str = "cancelled"
    # Orders below this amount are classified as MCO, all others as PCMO.
    class_threshold: Decimal | int = 2_000
    # Minimum days of KPI history before a shop gets alerts.
    alert_history_days: int = 7
    targets: Targets = Targets()

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read overrides from a TOML file; targets go in its ``[targets]`` table."""
        values = tomllib.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        targets = Targets(**values.pop("targets", {}))
        overrides = {
            name: tuple(v) if isinstance(v, list) else v for name, v in values.items()
        }
        return cls(targets=targets, **overrides)


DEFAULTS = Settings()
