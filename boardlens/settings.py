"""Run settings that change results."""

from __future__ import annotations

from dataclasses import dataclass

OVERNIGHT_MODES = ("keep", "drop", "shift")
BOUND_MODES = ("overlap", "half_open")
MISSING_MODES = ("error", "skip")


@dataclass(frozen=True)
class Settings:
    """Knobs of the display-quality rules.

    margin_s: seconds after the (delayed) departure during which events still
        count (the cutoff is ``C = H + D + margin_s``).
    zone: the time zone of file names, periods and report texts.
    overnight: what to do with evening refreshes of morning trains that the
        feed misdates: ``keep`` them, ``drop`` them, or ``shift`` them back a day.
    evening_lookback: hourly runs also read hours 18..23 of the day before.
    bounds: how a cycle is assigned to a period, ``overlap`` (strict on both
        sides, a delay can span periods) or ``half_open`` (start <= H + d < end).
    missing: ``error`` when a needed landing file is absent, or ``skip`` it.
    """

    margin_s: int = 600
    zone: str = "Europe/Paris"
    overnight: str = "keep"
    evening_lookback: bool = False
    bounds: str = "overlap"
    missing: str = "error"

    def __post_init__(self) -> None:
        if self.overnight not in OVERNIGHT_MODES:
            raise ValueError(f"overnight must be one of {OVERNIGHT_MODES}")
        if self.bounds not in BOUND_MODES:
            raise ValueError(f"bounds must be one of {BOUND_MODES}")
        if self.missing not in MISSING_MODES:
            raise ValueError(f"missing must be one of {MISSING_MODES}")


DEFAULT = Settings()
