"""Generated narratives for KPI reports, with a soft fallback on every failure.

A text generator is asked to summarise a KPI row as a JSON object
``{"summary": string, "watch_items": [string]}``. Its replies are unreliable,
so a reply is used only when it is a complete JSON object whose fields have
the right types; anything else falls back to a fixed sentence with no watch
items:

- the generator refused, or the reply has no text;
- the text as a whole is not valid JSON (surrounding white space is allowed;
  fenced or prefixed text is not), or the JSON is not an object;
- ``summary`` is present, not null and not a string, or ``watch_items`` is
  present, not null and not an array of strings.

Missing or null fields take their defaults (the fallback sentence, no watch
items); extra keys are ignored; any number of watch items is kept.

Spark's JSON functions accept trailing text after a complete value, which this
check must reject. Each text is therefore read twice: as the value of a field
and as the only item of an array. What may follow a value differs between the
two, so text that is valid in both holds nothing after its own value.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subsight.functions.columns import percent_of

# The client calls below run inside Spark's Python workers. Shipping them by
# value means workers need only PySpark, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FALLBACK_SUMMARY = "AI narrative unavailable this run."

# Standard JSON only, with texts and numbers of any length.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def with_narrative(rows: DataFrame) -> DataFrame:
    """Replace ``content`` and ``stop_reason`` of a reply by summary, watch_items and used_fallback."""
    as_field = F.concat(F.lit('{"v":'), "content", F.lit("}"))
    as_item = F.concat(F.lit('{"v":['), "content", F.lit("]}"))
    read = rows.withColumns(
        {
            "_field": F.from_json(
                as_field, "v struct<summary variant, watch_items variant>, _corrupt_record string", JSON_OPTIONS
            ),
            "_item": F.from_json(as_item, "v array<struct<summary string>>, _corrupt_record string", JSON_OPTIONS),
        }
    )
    summary, items = F.col("_field.v.summary"), F.col("_field.v.watch_items")
    texts = F.try_variant_get(items, "$", "array<string>")
    usable = (
        ~F.col("stop_reason").eqNullSafe("refusal")
        & F.col("_field.v").isNotNull()
        & F.col("_field._corrupt_record").isNull()
        & F.col("_item._corrupt_record").isNull()
        & _has_type(summary, "STRING")
        # An empty array, or one of nulls alone, has the item type VOID.
        & _has_type(items, "ARRAY<STRING>", "ARRAY<VOID>")
        & ~F.coalesce(F.exists(texts, F.isnull), F.lit(False))
    )
    found = F.when(usable, F.try_variant_get(summary, "$", "string"))
    return read.select(
        *[rows[c] for c in rows.columns if c not in ("content", "stop_reason")],
        F.coalesce(found, F.lit(FALLBACK_SUMMARY)).alias("summary"),
        F.coalesce(F.when(usable, texts), F.array().cast("array<string>")).alias("watch_items"),
        (~usable).alias("used_fallback"),
    )


def _has_type(value: Column, *types: str) -> Column:
    """Whether a variant is missing, null or of one of the types."""
    return F.coalesce(F.schema_of_variant(value).isin("VOID", *types), F.lit(True))


def narrative_validate(replies: DataFrame) -> DataFrame:
    """One usable narrative per stored reply (a map over the rows, no shuffle)."""
    return with_narrative(replies.select("reply_id", "report_date", "content", "stop_reason"))


def narrative_fallback_rate(validated: DataFrame) -> DataFrame:
    """Per report date: replies, replies that fell back, and their share in percent."""
    return (
        validated.groupBy("report_date")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.count_if(F.col("used_fallback")).alias("fallback_replies"),
        )
        .select(
            "report_date",
            F.col("replies").cast("bigint").alias("replies"),
            F.col("fallback_replies").cast("bigint").alias("fallback_replies"),
            percent_of("fallback_replies", "replies").alias("fallback_pct"),
        )
    )


class NarrativeClient(Protocol):
    """A text generator: takes the KPI row as JSON, returns (stop_reason, reply text)."""

    def complete(self, payload: str) -> tuple[str | None, str | None]: ...


def narrative_enrich(
    rows: DataFrame,
    client_factory: Callable[[], NarrativeClient] | None = None,
    payload_cols: list[str] | None = None,
) -> DataFrame:
    """Attach summary, watch_items and used_fallback to every row.

    Each row's payload is ``to_json`` of ``payload_cols`` (default: all
    columns). Without a client factory every row gets the fallback, computed
    in the JVM. With one, each partition builds one client (so concurrency is
    bounded by the partition count) and calls it once per row; a client that
    fails to build, raises, refuses or returns unusable text gives that row
    the fallback. Calls repeat when a task is retried, so store the result.
    """
    columns = payload_cols or rows.columns
    if client_factory is None:
        return rows.withColumns(
            {
                "summary": F.lit(FALLBACK_SUMMARY),
                "watch_items": F.array().cast("array<string>"),
                "used_fallback": F.lit(True),
            }
        )
    with_payload = rows.withColumn("_payload", F.to_json(F.struct(*columns)))
    replied = T.StructType(
        [*rows.schema.fields, T.StructField("stop_reason", T.StringType()), T.StructField("content", T.StringType())]
    )

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            client = client_factory()
        except Exception:
            client = None

        def reply(payload: str) -> tuple[str | None, str | None]:
            try:
                return client.complete(payload) if client else (None, None)
            except Exception:
                return None, None

        for batch in batches:
            replies = [reply(payload) for payload in batch["_payload"]]
            out = batch.drop(columns=["_payload"])
            out["stop_reason"] = pd.Series([r[0] for r in replies], index=out.index, dtype=object)
            out["content"] = pd.Series([r[1] for r in replies], index=out.index, dtype=object)
            yield out

    return with_narrative(with_payload.mapInPandas(ask, replied))


def latest_replies(replies: DataFrame) -> DataFrame:
    """The most recently requested stored reply per report date (ties: the larger reply id).

    One aggregate with partial aggregation; no window over a date's replies.
    """
    latest = F.max_by(
        F.struct("stop_reason", "content", "reply_id"), F.struct("requested_at", "reply_id")
    )
    return replies.groupBy("report_date").agg(latest.alias("r")).select(
        "report_date", "r.reply_id", "r.stop_reason", "r.content"
    )


def narrative_from_stored_replies(rows: DataFrame, replies: DataFrame, date_col: str = "as_of_date") -> DataFrame:
    """Attach to each row the validated latest stored reply of its date, or the fallback.

    Replays the text service's recorded answers instead of calling it: rows
    without a reply for their date, and unusable replies, get the fallback.
    """
    latest = latest_replies(replies)
    joined = rows.join(latest, rows[date_col] == latest["report_date"], "left")
    return with_narrative(joined.select(*[rows[c] for c in rows.columns], "reply_id", "stop_reason", "content"))
