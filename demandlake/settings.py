"""Parameters of the demand pipeline.

The vendor keywords, modelling window, cutoff and horizon are business choices;
they are parameters here so that another vendor or period needs no code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class PipelineSettings:
    # Sender keywords of the vendor; matched as literal substrings, ignoring case.
    sender_keywords: tuple[str, ...] = ("TP LINK", "TP-LINK", "TPLINK")
    # Brand keywords of the vendor; matched as literal substrings, case respected.
    brand_keywords: tuple[str, ...] = ("TP LINK", "TP-LINK", "TPLINK", "T P LINK", "TP-Link")
    # Dictionary flag value that marks a model for deletion (exact match).
    delete_flag: str = "SI"
    # Modelling window, both ends inclusive as whole days.
    window_start: dt.date = dt.date(2016, 1, 1)
    window_end: dt.date = dt.date(2024, 6, 30)
    # Last training month end; later months form the holdout.
    cutoff: dt.date = dt.date(2022, 10, 31)
    # Number of months forecast after the last training month.
    horizon: int = 20
    # Significance level of the unit-root screen.
    alpha: float = 0.05
    # Model whose forecasts are published next to the actuals.
    published_model: str = "PROPHET"
    # Extra seasonalities of the additive model as (period in days, Fourier order).
    extra_seasonalities: tuple[tuple[float, int], ...] = field(default=((30.5, 5),))


DEFAULT_SETTINGS = PipelineSettings()
