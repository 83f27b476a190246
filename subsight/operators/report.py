"""The weekly report page, rendered per snapshot date inside Spark.

The page is for someone who decides what to do this week: first what to look at, then a short
reading of the week, then the figures with their units and periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.schemas import KPI_METRICS


def html_escape(c: Column) -> Column:
    """Escape &, <, >, double and single quotes."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, escaped in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def _element(tag: str, *content: Column) -> Column:
    return F.concat(F.lit(f"<{tag}>"), *content, F.lit(f"</{tag.split()[0]}>"))


def _label(metric: str) -> str:
    """A metric's name in words, with its unit and period."""
    words = metric.removeprefix("n_").replace("_pct", " (%)").replace("pct_", "% of ").replace("_mb", " (MB)").replace("_30d", ", last 30 days")
    return words.replace("_90d", ", last 90 days").replace("_", " ").capitalize()


def render_report(rows: DataFrame) -> DataFrame:
    """``rows`` (as_of_date, the six KPIs, summary, watch_items) with an ``html`` page each.

    Text is escaped; a null figure reads "not available", and without watch items the list is left out.
    """
    day = F.date_format("as_of_date", "d MMMM yyyy")
    items = F.transform("watch_items", lambda item: _element("li", html_escape(item)))
    watch = F.when(
        F.size("watch_items") > 0,
        _element('section class="watch"', _element("h2", F.lit("To look at this week")), _element("ol", F.array_join(items, ""))),
    ).otherwise(F.lit(""))
    figures = [
        F.concat(
            _element("dt", F.lit(_label(metric))),
            _element("dd", html_escape(F.coalesce(F.col(metric).cast("string"), F.lit("not available")))),
        )
        for metric in KPI_METRICS
    ]
    page = F.concat(
        F.lit("<!DOCTYPE html>"),
        _element(
            'html lang="en"',
            _element("head", F.lit('<meta charset="utf-8">'), _element("title", F.lit("Subscribers on "), day)),
            _element(
                "body",
                _element("h1", F.lit("Subscribers on "), day),
                watch,
                _element('p class="reading"', html_escape(F.col("summary"))),
                _element('dl class="figures"', *figures),
            ),
        ),
    )
    return rows.withColumn("html", page)
