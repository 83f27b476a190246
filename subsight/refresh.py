"""Command for schedulers: ``python -m subsight.refresh TABLES_DIR [DATE]`` loads, checks and refreshes.

Prints the four check rows. Ends with status 1 when a check blocked the refresh.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import sys

from subsight.plans.quality import QualityGateFailed, scheduled_feature_refresh
from subsight.plans.settings import DEFAULTS
from subsight.session import build_session


def main(arguments: list[str]) -> int:
    if not 1 <= len(arguments) <= 2:
        print(__doc__, file=sys.stderr)
        return 2
    settings = DEFAULTS if len(arguments) == 1 else dataclasses.replace(DEFAULTS, as_of=dt.date.fromisoformat(arguments[1]))
    spark = build_session()
    try:
        scheduled_feature_refresh(spark, arguments[0], settings).show(truncate=False)
    except QualityGateFailed as failure:
        failure.results.show(truncate=False)
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
