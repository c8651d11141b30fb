"""Scrape targets: job assignment, uptime and health metrics."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    when,
)

from tillflow.functions.numbers import floor_divide
from tillflow.functions.times import SECOND, interval_index, to_micros, micros_between
from tillflow.operators.ordered import BlockedWindow, Lag, RunningSum
from tillflow.storage import materialize

SCRAPE_INTERVAL = 10 * SECOND


@dataclass(frozen=True)
class ScrapeJob:
    """A group of hosts scraped on the same port. A host entry ending in ``*`` matches by prefix."""

    name: str
    port: int
    hosts: Sequence[str]

    @property
    def named_hosts(self) -> list[str]:
        return [host for host in self.hosts if not host.endswith("*")]

    def lists(self, host: Column) -> Column:
        is_match = host.isin(self.named_hosts)
        for pattern in sorted(set(self.hosts) - set(self.named_hosts)):
            is_match |= host.startswith(pattern[:-1])
        return is_match


# Default jobs and port for a cluster whose host roles are identified by hostname alone.
SCRAPE_JOBS = (
    ScrapeJob("kafka-controllers", 9300, ["controller*"]),
    ScrapeJob("kafka-brokers", 9300, ["*"]),
)


def parse_scrape_jobs(text: str) -> list[ScrapeJob]:
    """Parse jobs from a JSON list of objects with ``name``, ``port`` and ``hosts``."""
    return [ScrapeJob(**entry) for entry in json.loads(text)]


def with_target(df: DataFrame, jobs: Sequence[ScrapeJob] = SCRAPE_JOBS) -> DataFrame:
    """Add ``job`` and ``instance`` from the first job matching each row's ``host``, or nulls if none matches."""
    host = col("host")
    null_string = lit(None).cast("string")
    job_names = (when(job.lists(host), job.name) for job in jobs)
    ports = (when(job.lists(host), f":{job.port}") for job in jobs)
    return df.withColumns(
        {
            "job": coalesce(*job_names, null_string),
            "instance": concat(host, coalesce(*ports, null_string)),
        }
    )


def target_uptime(
    samples: DataFrame, jobs: Sequence[ScrapeJob], interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Return each host's up and down periods over the full time range of ``samples``.

    A host is up in each ``interval``-long slot in which it has a sample. Hosts explicitly named in a job are reported
    even if they have no samples. Down periods are derived from gaps between slots, without generating empty slots.
    """
    slot = col("slot")
    readings = samples.select("host", "bean", "scraped_at").distinct()
    with_slot = readings.withColumn("slot", interval_index("scraped_at", interval))
    slot_counts = materialize(with_slot.groupBy("host", "slot").count(), "slots")
    first_slot, end_slot = (
        lit(bound).cast("bigint")
        for bound in slot_counts.agg(F.min(slot), F.max(slot) + 1).first()
    )

    # Append a sentinel slot at the end of the range to close each host's trailing gap.
    named_hosts = lit([host for job in jobs for host in job.named_hosts]).cast(
        "array<string>"
    )
    hosts = slot_counts.select("host").union(
        samples.sparkSession.range(1, numPartitions=1).select(explode(named_hosts))
    )
    with_sentinel = slot_counts.unionByName(
        hosts.distinct().withColumn("slot", end_slot), allowMissingColumns=True
    )
    lagged = BlockedWindow.numbered(with_sentinel, ["host"], ["slot"]).annotate(
        with_sentinel, before=Lag("slot"), number=RunningSum(lit(1))
    )
    gap_start = coalesce(col("before") + 1, first_slot)

    def build_period(is_up: bool, start: Column, stop: Column, count: Column) -> Column:
        return struct(
            lit(is_up).alias("is_up"),
            start.alias("start"),
            stop.alias("stop"),
            count.alias("samples"),
        )

    segments = array(
        when(
            gap_start < slot,
            build_period(False, gap_start, slot, lit(0).cast("bigint")),
        ),
        when(slot < end_slot, build_period(True, slot, slot + 1, col("count"))),
    )
    periods = (
        lagged.select(
            "host",
            (slot - col("number")).alias("stretch"),
            inline(array_compact(segments)),
        )
        .groupBy("host", "stretch", "is_up")
        .agg(
            timestamp_micros(F.min("start") * to_micros(interval)).alias(
                "period_start"
            ),
            timestamp_micros(F.max("stop") * to_micros(interval)).alias("period_end"),
            F.sum("samples").alias("samples"),
        )
    )
    labelled = with_target(periods, jobs)
    return labelled.select(
        "host", "job", "instance", "period_start", "period_end", "is_up", "samples"
    )


def compute_target_health(
    samples: DataFrame,
    jobs: Sequence[ScrapeJob] = SCRAPE_JOBS,
    interval: timedelta = SCRAPE_INTERVAL,
) -> DataFrame:
    """Count each host's samples, series, scrapes and missed scrapes, expecting one scrape per ``interval``."""
    readings = samples.select("host", "bean", "scraped_at").distinct()
    scrapes = readings.groupBy("host", "scraped_at").agg(F.count("*").alias("samples"))
    lagged = BlockedWindow.balanced(samples, ["host"], ["scraped_at"]).annotate(
        scrapes, before=Lag("scraped_at")
    )

    # Round to the nearest interval to tolerate jitter.
    intervals = floor_divide(
        micros_between("before", "scraped_at") + to_micros(interval) // 2,
        to_micros(interval),
    )
    host_stats = lagged.groupBy("host").agg(
        F.sum("samples").alias("samples"),
        F.count("*").alias("scrapes"),
        F.max("scraped_at").alias("last_scrape_at"),
        F.sum(greatest(intervals - 1, lit(0))).alias("missed_scrapes"),
    )
    series_counts = samples.groupBy("host").agg(count_distinct("bean").alias("series"))
    return with_target(host_stats.join(series_counts, "host"), jobs).select(
        "host",
        "job",
        "instance",
        "samples",
        "series",
        "scrapes",
        "last_scrape_at",
        "missed_scrapes",
    )
