"""SQL cross-checks of the jobs, with the job parameters filled in.

Each text is plain SQL over the raw tables registered as views under their
own names (``subscribers``, ``usage_events``, ...). They restate what a job
returns so that another engine can check it; the SQL itself lives beside the
operator it checks.
"""

from __future__ import annotations

import datetime as dt

from subsight import schemas
from subsight.operators import bills, changes, conform, features, feed, kpis, labels, segments, synthetic
from subsight.plans.settings import DEFAULTS, JobSettings
from subsight.streaming import jobs as streaming_jobs


def _strip(sql: str) -> str:
    return sql.strip().rstrip(";")
