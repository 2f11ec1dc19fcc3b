"""Follow-up consult alerts from a stream of sales lines.

A consult line is a follow-up when the whole days since the customer's
immediately preceding consult line (by time, then sale id) are at most N.
Lines can arrive late, with old invoice dates, and must be placed in their
customer's timeline. Inserting a line never removes a flag (the next line's
gap can only shrink), so alerts are only ever added: an alert once emitted
stays valid, and after the stream drains the alerted sale ids are exactly
those the batch insight flags.

A customer's time is cut into blocks as long as the gap that still counts. Of the consults in one
block, all but the first follow another one, and the first does if the block before ended late
enough. So the history of a customer is one short entry for each block, however many lines there are.
State is kept per ``CUSTOMERS`` neighbouring customer keys and ``BLOCKS`` blocks: few enough calls of
the pandas helper for millions of customers, while a large customer still spreads over tasks. The last
block of such a period is also sent to the next one, where it counts as a predecessor only. A line that
arrives again would be alerted again, so a second state, of alerted sale ids, lets each of them pass once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clinicscope.functions.expressions import contains_keyword
from clinicscope.operators import warehouse
from clinicscope.streaming.sales import read_sales_stream

DAY_US = 86_400_000_000
EPOCH = dt.datetime(1970, 1, 1)
CUSTOMERS, BLOCKS = 2048, 24
NO_ID = 2**63 - 1  # a line without an id comes last at its time

STATE_SCHEMA = "customer array<bigint>, first array<bigint>, sale_id array<bigint>, alerted array<boolean>, last array<bigint>"
ALERT_SCHEMA = "customer_tk bigint, sale_id bigint, invoice_date_us bigint"


def _micros(c):
    """Microseconds since 1970 of a timestamp without time zone (zone-free)."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), c)


def make_state_update(days: int):
    """The state update of a group of customers and a period for a follow-up threshold of ``days``."""
    limit_us = (days + 1) * DAY_US

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        def alerts(customer, sale, at, chosen):
            chosen = chosen & (sale != NO_ID) & (at // limit_us // BLOCKS == key[1])
            return pd.DataFrame({"customer_tk": customer[chosen], "sale_id": sale[chosen], "invoice_date_us": at[chosen]})

        # the first consult of each customer's blocks, and the time of the last one
        stored = state.get if state.exists else ([], [], [], [], [])
        customer, first, sale, alerted, last = (np.array(x, bool if k == 3 else np.int64) for k, x in enumerate(stored))
        for lines in batches:
            new = [lines[c].to_numpy(np.int64) for c in ("customer_tk", "ts_us", "sale_id")]
            customer, first, sale = (np.concatenate(x) for x in zip((customer, first, sale), new))
            alerted, last = np.concatenate([alerted, np.zeros(len(lines), bool)]), np.concatenate([last, new[1]])
            order = np.lexsort((~alerted, sale, first, customer))
            customer, first, sale, alerted, last = (x[order] for x in (customer, first, sale, alerted, last))
            block = first // limit_us
            leads = np.ones(len(block), bool)
            leads[1:] = (customer[1:] != customer[:-1]) | (block[1:] != block[:-1])
            yield alerts(customer, sale, first, ~leads & ~alerted)
            last = np.maximum.reduceat(last, np.flatnonzero(leads)) if len(last) else last
            customer, first, sale, alerted = (x[leads] for x in (customer, first, sale, alerted))
        follows = np.zeros(len(first), bool)
        follows[1:] = (customer[1:] == customer[:-1]) & (first[1:] - last[:-1] < limit_us)
        yield alerts(customer, sale, first, follows & ~alerted)
        state.update(tuple(x.tolist() for x in (customer, first, sale, alerted | follows, last)))

    return update


def consult_events(lines: DataFrame, tables: Mapping[str, DataFrame], keyword: str = "consult") -> DataFrame:
    """Consult lines with a customer and a date: (customer_tk, ts_us, sale_id).

    Lines are enriched exactly as the batch extract does (left joins of the
    stream to the static dimensions), so a key repeated in a dimension repeats
    the line here too; fixed-size dimensions are broadcast by the planner.
    """
    enriched = warehouse.enriched_sales({**tables, "f_sales": lines})
    consults = enriched.where(contains_keyword("product_name", keyword)
                              & F.col("customer_tk").isNotNull() & F.col("invoice_date").isNotNull())
    return consults.select("customer_tk", _micros(F.col("invoice_date")).alias("ts_us"), "sale_id")


def follow_up_alert_stream(events: DataFrame, days: int = 14) -> DataFrame:
    """Alerts (customer_tk, sale_id, invoice_date) from consult events, one for each sale id."""
    block = F.floor(F.col("ts_us") / F.lit((days + 1) * DAY_US)).cast("bigint")
    own, following = (F.floor(b / F.lit(BLOCKS)).cast("bigint") for b in (block, block + 1))
    events = events.select("customer_tk", "ts_us", F.coalesce("sale_id", F.lit(NO_ID)).alias("sale_id"),
                           F.floor(F.col("customer_tk") / F.lit(CUSTOMERS)).alias("customers"),
                           F.explode(F.sequence(own, following)).alias("period"))
    alerts = events.groupBy("customers", "period").applyInPandasWithState(
        make_state_update(days), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    when = F.timestamp_add("MICROSECOND", F.col("invoice_date_us"), F.lit(EPOCH).cast("timestamp_ntz")).alias("invoice_date")
    return alerts.select("customer_tk", "sale_id", when).dropDuplicates(["sale_id"])


def start_follow_up_alerts(
    spark: SparkSession, source_dir: str, tables: Mapping[str, DataFrame], alerts_dir: str,
    checkpoint_dir: str, days: int = 14, keyword: str = "consult", files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the alert stream into a Parquet file sink (exactly once)."""
    lines = read_sales_stream(spark, source_dir, files_per_batch)
    events = consult_events(lines, tables, keyword)
    return (follow_up_alert_stream(events, days).writeStream.format("parquet").option("path", alerts_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append")
            .trigger(availableNow=True).start())


def alerted_consult_lines(lines: DataFrame, tables: Mapping[str, DataFrame], alerts: DataFrame,
                          keyword: str = "consult") -> DataFrame:
    """Enriched consult lines whose sale id was alerted: after the stream has
    drained, the same rows as the batch follow-up insight."""
    enriched = warehouse.enriched_sales({**tables, "f_sales": lines})
    ids = alerts.select("sale_id").where(F.col("sale_id").isNotNull()).distinct()
    return enriched.where(contains_keyword("product_name", keyword)).join(
        ids, "sale_id", "left_semi").select(*enriched.columns)
