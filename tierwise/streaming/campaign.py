"""Streaming campaign totals per month and cohort.

Every campaign row is split into its cohort rows (all, paid, free; counters
masked to null outside the kept rows and the cohort) and summed per
``(month, cohort)`` in streaming state, so a late row updates its own month and
repeated rows count each time, as in the batch totals. The result table is
small (months x cohorts); each trigger writes it whole, which makes replays of a
batch after a restart idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import COUNTERS, CampaignFilter, Cohort, product_cohorts
from tierwise.functions.columns import funnel_rates
from tierwise.operators.campaign import cohort_condition, kept_condition


def cohort_rows(campaign: DataFrame, cohorts: Sequence[Cohort] = product_cohorts(), cfilter: CampaignFilter = CampaignFilter()) -> DataFrame:
    """``(month, cohort, sent, clicked, filledform)`` per input row and cohort."""
    kept = kept_condition(cfilter)
    parts = [
        F.struct(
            F.lit(c.name).alias("cohort"),
            *[F.when(kept & cohort_condition(c), F.col(x)).alias(x) for x in COUNTERS],
        )
        for c in cohorts
    ]
    return campaign.select("month", F.explode(F.array(*parts)).alias("c")).select("month", "c.*")


def cohort_totals(rows: DataFrame) -> DataFrame:
    """Sums and rates per ``(month, cohort)``."""
    sums = rows.groupBy("month", "cohort").agg(*[F.sum(x).alias(x) for x in COUNTERS])
    rates = funnel_rates(F.col("sent"), F.col("clicked"), F.col("filledform"))
    return sums.select("month", "cohort", *COUNTERS, *[rates[r].alias(r) for r in ("ctr", "cvr", "lead10k")])


def start_cohort_totals(
    campaign_stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    cohorts: Sequence[Cohort] = product_cohorts(),
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the totals table at ``output_path`` (rewritten whole at each trigger)."""
    totals = cohort_totals(cohort_rows(campaign_stream, cohorts))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
