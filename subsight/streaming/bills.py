"""Reminders for unpaid bills, from a stream of bills and a stream of payments.

The two streams may run apart and out of order. Each micro-batch stores its messages and moves a
clock to the latest day on which any message arrived. An alert is due once the clock has passed its
day, so it needs no further message about its customer. Stored messages are sorted by the day of
their bill: a batch reads the few days that have just come due instead of keeping every bill in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.sources.warehouse import Warehouse
from subsight.streaming.common import checkpoint_location, foreach_batch_writer, read_partials, run_available

BILLS = "bill_id string, customer_id string, bill_day date, arrived_on date"
PAYMENTS = "bill_id string, bill_day date, arrived_on date"

_MESSAGES = "bill_id string, customer_id string, bill_day date, alert_day date, paid_day date, arrived_on date, batch_id int"
_CLOCK = "latest date, batch_id int"
_ALERTS = "bill_id string, customer_id string, bill_day date, alert_day date, batch_id int"


def overdue_bill_alerts(bills: DataFrame, payments: DataFrame, warehouse: Warehouse, due_days: int = 14) -> DataFrame:
    """One alert per bill that is still unpaid ``due_days`` after its day.

    ``bills`` and ``payments`` are streams with the columns BILLS and PAYMENTS; a payment names its bill
    and arrives on the day of payment. The alert day is the first day after the term, or the day on which
    the bill arrived if that is later. Alerts are delivered to ``overdue_bill_alerts`` in the warehouse,
    each in one batch only: a batch that runs again replaces its own output.

    Returns all alerts with the day of payment, null while the bill is open. A bill that is sent again
    raises no second alert. An alert is withdrawn if an earlier payment turns up after it was delivered.
    Messages that name no bill or no day match nothing and raise no alert.
    """
    spark = bills.sparkSession
    messages_path, clock_path, alerts_path = (
        warehouse.path(name) for name in ("bill_messages", "bill_clock", "overdue_bill_alerts")
    )
    first_day = F.greatest(F.date_add("bill_day", due_days + 1), "arrived_on")
    day = F.lit(None).cast("date")
    stream = bills.select("bill_id", "customer_id", "bill_day", first_day.alias("alert_day"), day.alias("paid_day"), "arrived_on").unionByName(
        payments.select(
            "bill_id", F.lit(None).cast("string").alias("customer_id"), "bill_day", day.alias("alert_day"),
            F.col("arrived_on").alias("paid_day"), "arrived_on",
        )
    ).where("bill_id is not null and bill_day is not null")

    def stored(path: str, ddl: str) -> DataFrame:
        return read_partials(spark, path, spark.createDataFrame([], ddl).schema)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.sortWithinPartitions("bill_day").write.mode("overwrite").parquet(f"{messages_path}/batch_id={batch_id}")
        messages = stored(messages_path, _MESSAGES).where(F.col("batch_id") <= batch_id)
        own = F.col("batch_id") == batch_id
        before = stored(clock_path, _CLOCK).where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        now = max(filter(None, [before, messages.where(own).agg(F.max("arrived_on")).first()[0]]), default=None)
        spark.createDataFrame([(now,)], "latest date").coalesce(1).write.mode("overwrite").parquet(f"{clock_path}/batch_id={batch_id}")

        fresh = own if before is None else own | (F.col("alert_day") >= F.lit(before))
        due = messages.where(fresh & (F.col("alert_day") < F.lit(now))).groupBy("bill_id").agg(
            *[F.min(c).alias(c) for c in ("customer_id", "bill_day", "alert_day")]
        )
        first, last = due.agg(F.min("bill_day"), F.max("bill_day")).first()
        days = F.col("bill_day").between(F.lit(first), F.lit(last))
        paid = messages.where(days).groupBy("bill_id").agg(F.min("paid_day").alias("paid_day"))
        delivered = stored(alerts_path, _ALERTS).where(days & (F.col("batch_id") < batch_id)).select("bill_id")
        alerts = (
            due.join(paid, "bill_id", "left")
            .where("paid_day is null or paid_day >= alert_day")
            .drop("paid_day")
            .join(delivered, "bill_id", "left_anti")
        )
        alerts.sortWithinPartitions("bill_day").write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")

    name = "overdue_bill_alerts"
    run_available(foreach_batch_writer(stream, deliver, checkpoint_location(spark, warehouse, name), name))
    payment = stored(messages_path, _MESSAGES).where("paid_day is not null").groupBy("bill_id").agg(F.min("paid_day").alias("paid_day"))
    return (
        stored(alerts_path, _ALERTS)
        .join(payment, "bill_id", "left")
        .where("paid_day is null or paid_day >= alert_day")
        .select("customer_id", "bill_day", "alert_day", "paid_day")
    )
