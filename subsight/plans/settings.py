"""Parameters of the scheduled jobs.

The defaults describe the standard run over the current feed, which covers
2026-02-26 to 2026-07-25: a weekly snapshot and training date in mid June
with a 30-day label horizon, a 60-day history for trend reports, and a
scoring run on the last day of the feed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class JobSettings:
    as_of: dt.date = dt.date(2026, 6, 15)
    horizon_days: int = 30
    seed: int = 42
    holdout_share: float = 0.2
    history_first: dt.date = dt.date(2026, 5, 27)
    history_last: dt.date = dt.date(2026, 7, 25)
    backfill_chunk_days: int = 20
    scoring_date: dt.date = dt.date(2026, 7, 25)
    late_cutoff: dt.datetime = dt.datetime(2026, 6, 20)
    max_horizon_days: int = 60
    top_k: int = 100
    importance_repeats: int = 5
    backtest_dates: tuple[dt.date, ...] = field(
        default_factory=lambda: (
            dt.date(2026, 5, 27),
            dt.date(2026, 6, 5),
            dt.date(2026, 6, 15),
            dt.date(2026, 6, 25),
        )
    )
    saved_model_date: dt.date = dt.date(2026, 5, 27)
    retraining_date: dt.date = dt.date(2026, 6, 25)
    generator_end: dt.date = dt.date(2026, 7, 25)
    generator_days: int = 150


DEFAULTS = JobSettings()
