"""Budget pacing: alert on the first click that takes a product's spend over its daily budget."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.clock import date_from_micros
from adtrail.functions.measures import is_event_type
from adtrail.functions.numbers import finite_or_null
from adtrail.operators.activity import filter_not_null, with_event_time
from adtrail.operators.joins import lookup_join, prefilter, union_by_name
from adtrail.operators.timeline import Timeline, running_sum
from adtrail.schemas import CLICK
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import cached, materialize, create_scratch_dir
from adtrail.sources.tables import Batch, Table
from adtrail.sources.upserts import UpsertTable
from adtrail.streaming.arrivals import replay_events
from adtrail.streaming.runner import start_stream

BUDGET_ALERTS_SCHEMA = "product_id string, day date, seq bigint, budget double, spend double, clicks bigint"
SPEND_SCHEMA = (
    "day date, product_id string, spent decimal(38, 4), counted bigint, alerted boolean"
)

_BUDGET_KEY = ["day", "product_id"]

# Amounts are clamped to this magnitude so that their sums remain exact decimals.
_MAX_AMOUNT = 1e20


def _to_clamped_decimal(amount: Column) -> Column:
    return F.least(F.greatest(amount, F.lit(-_MAX_AMOUNT)), F.lit(_MAX_AMOUNT)).cast(
        "decimal(26, 4)"
    )


def compute_daily_budgets(bookings: DataFrame) -> DataFrame:
    """Sum the finite, non-negative budgets per product and day, and materialize the result for stream lookups."""
    valid_bookings = filter_not_null(bookings, *_BUDGET_KEY).filter(
        finite_or_null(F.col("budget")) >= 0
    )
    return materialize(
        valid_bookings.groupBy(*_BUDGET_KEY).agg(
            F.sum(_to_clamped_decimal(F.col("budget"))).alias("budget")
        )
    )


class BudgetPacer:
    """Tracks daily spend per product under ``root`` and appends to ``alerts``. Batches must be in ``seq`` order."""

    def __init__(self, budgets: DataFrame, root: str):
        self.alerts = Table(
            budgets.sparkSession, f"{root}/alerts", BUDGET_ALERTS_SCHEMA
        )
        self._spending = UpsertTable(
            budgets.sparkSession, f"{root}/spending", SPEND_SCHEMA, _BUDGET_KEY
        )
        self._budgets = budgets

    def start(
        self, events: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start tracking click spend, with no cutoff for late events. Alerts are never retracted or duplicated."""
        paid_clicks = with_event_time(events, "product_id").filter(
            is_event_type(CLICK) & finite_or_null(F.col("revenue")).isNotNull()
        )
        day = date_from_micros(F.col("at")).alias("day")
        amount = _to_clamped_decimal(F.col("revenue")).alias("amount")
        return start_stream(
            paid_clicks.select("seq", day, "product_id", amount),
            checkpoint,
            self._update,
            interval,
        )

    def _update(self, clicks: DataFrame, batch: Batch) -> None:
        stored = self._spending.read(lambda df: prefilter(df, clicks, _BUDGET_KEY))
        prior_aggs = (
            F.max(name).alias(name)
            for name in ("budget", "spent", "counted", "alerted")
        )
        prior_state = (
            union_by_name(prefilter(self._budgets, clicks, _BUDGET_KEY), stored)
            .groupBy(*_BUDGET_KEY)
            .agg(*prior_aggs)
        )
        sums = {"spend": running_sum(F.col("amount")), "clicks": running_sum(F.lit(1))}
        running_totals = lookup_join(
            Timeline(clicks, _BUDGET_KEY, ["seq"]).running(clicks, **sums),
            prior_state,
            _BUDGET_KEY,
        )
        spend = (
            (F.col("spend") + F.coalesce("spent", F.lit(0)))
            .cast("decimal(38, 4)")
            .alias("spend")
        )
        state = F.struct(
            "seq",
            spend,
            (F.col("clicks") + F.coalesce("counted", F.lit(0))).alias("clicks"),
        )
        state_aggs = F.min(F.when(spend > F.col("budget"), state)).alias("over"), F.max(
            state
        ).alias("last")
        was_alerted = F.coalesce("alerted", F.lit(False))
        is_over_budget = F.col("over").isNotNull()

        with cached(
            running_totals.groupBy(*_BUDGET_KEY, "budget", "alerted").agg(*state_aggs)
        ) as updates:
            alerts = updates.filter(is_over_budget & ~was_alerted).select(
                *_BUDGET_KEY, "budget", "over.*"
            )
            # Write alerts first, so a retried batch either reads the pre-batch spend or is already fully committed.
            self.alerts.append(
                alerts.select(
                    *(F.col(f.name).cast(f.dataType) for f in self.alerts.schema)
                ),
                batch,
            )
            totals = {
                "spent": F.col("last.spend"),
                "counted": F.col("last.clicks"),
                "alerted": was_alerted | is_over_budget,
            }
            self._spending.upsert(updates.withColumns(totals), batch)


def stream_budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events in order, alerting when a product's click spend first exceeds its daily budget."""
    pacer = BudgetPacer(
        compute_daily_budgets(read_table(spark, data_dir, "product_budgets")),
        create_scratch_dir(spark, "pacing"),
    )
    replay_events(spark, data_dir, pacer.start, "event_id", "user_id")
    return pacer.alerts.read()
