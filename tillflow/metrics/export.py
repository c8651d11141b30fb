"""Metrics export job: converts raw readings into named, typed and labelled time series."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillflow.metrics.rules import SERVER_RULES, NamingRule
from tillflow.metrics.targets import SCRAPE_JOBS, ScrapeJob, with_target
from tillflow.operators.rows import with_computed
from tillflow.operators.skew import join_dimension
from tillflow.sinks.warehouse import Table, TableSpec
from tillflow.storage import materialize

SAMPLE_KEY = ("scraped_at", "host", "bean")
TIME_SERIES_TABLE = TableSpec(
    "time_series",
    "scraped_at timestamp, host string, bean string, job string, instance string, "
    "metric_name string, metric_type string, labels string, sample_value double",
    SAMPLE_KEY,
)


def map_samples_to_metrics(
    samples: DataFrame,
    rules: Sequence[NamingRule],
    *,
    taken_by: Sequence[NamingRule] = (),
) -> DataFrame:
    """Return the distinct samples that match a rule, with ``metric_name``, ``metric_type`` and ``labels``.

    Beans that match a rule in ``taken_by`` are excluded, as those rules take precedence.
    """
    mapped = join_dimension(
        samples, map_beans_to_metrics(samples, rules, taken_by), ["bean"], "inner"
    )
    return mapped.select(
        *SAMPLE_KEY, "metric_name", "metric_type", "labels", "sample_value"
    ).distinct()


def export_metrics(
    readings: Sequence[DataFrame],
    table: Table,
    rules: Sequence[NamingRule] = SERVER_RULES,
    jobs: Sequence[ScrapeJob] = SCRAPE_JOBS,
) -> None:
    """Union the readings of all scrape targets, map them to metrics, and upsert them into the time-series table."""
    table.refresh(
        with_target(
            map_samples_to_metrics(reduce(DataFrame.unionByName, readings), rules), jobs
        )
    )


def map_beans_to_metrics(
    samples: DataFrame, rules: Sequence[NamingRule], taken_by: Sequence[NamingRule] = ()
) -> DataFrame:
    """Return the ``metric_name``, ``metric_type`` and ``labels`` of each bean in ``samples`` that matches a rule.

    The patterns backtrack heavily, so they run once per distinct bean rather than once per sample. Materializing
    the mapping gives it a known size, which determines whether it can be broadcast.
    """
    return materialize(
        _apply_naming_rules(samples.select("bean").distinct(), rules, taken_by),
        "metric-names",
    )


def _apply_naming_rules(
    beans: DataFrame, rules: Sequence[NamingRule], taken_by: Sequence[NamingRule]
) -> DataFrame:
    if not rules:
        raise ValueError("give at least one rule")
    first_match = coalesce(
        *(
            when(col("bean").rlike(_anchored_pattern(rule)), _build_metric_struct(rule))
            for rule in rules
        )
    )
    for rule in taken_by:
        first_match = when(~col("bean").rlike(_anchored_pattern(rule)), first_match)
    return (
        with_computed(beans, "metric", first_match)
        .filter(col("metric").isNotNull())
        .select(
            "bean",
            regexp_replace(lower("metric.name"), "[^a-z0-9]+", "_").alias(
                "metric_name"
            ),
            col("metric.type").alias("metric_type"),
            array_join(sort_array("metric.labels"), ",").alias("labels"),
        )
    )


def _anchored_pattern(rule: NamingRule) -> str:
    return rf"(?d)^(?:{rule.pattern})\z"


def _build_metric_struct(rule: NamingRule) -> Column:
    def render_template(template: str) -> Column:
        return regexp_replace("bean", _anchored_pattern(rule), template)

    labels = array(
        *(render_template(f"{name}={value}") for name, value in rule.labels.items())
    )
    return struct(
        render_template(rule.name).alias("name"),
        lit(rule.type).alias("type"),
        labels.cast("array<string>").alias("labels"),
    )
