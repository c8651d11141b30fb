"""Rules that map JMX beans to metric names. A bean has the form ``domain<key=value, ...><>Attribute``."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class NamingRule:
    """A Java regex that must match the whole bean, and templates in which ``$n`` refers to capture group n."""

    pattern: str
    name: str
    type: str = "GAUGE"
    labels: Mapping[str, str] = field(default_factory=dict)


def parse_rules(text: str) -> list[NamingRule]:
    """Parse rules from a JSON list of objects with ``pattern``, ``name`` and optionally ``type`` and ``labels``."""
    return [NamingRule(**entry) for entry in json.loads(text)]


# Standard metric names for Kafka server beans, which dashboards rely on. The first matching rule applies.

CLIENT_GAUGES = (
    NamingRule(
        r"kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>Value",
        "kafka_server_$1_$2",
        labels={"clientId": "$3", "topic": "$4", "partition": "$5"},
    ),
    NamingRule(
        r"kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>Value",
        "kafka_server_$1_$2",
        labels={"clientId": "$3", "broker": "$4:$5"},
    ),
    NamingRule(
        r"kafka.coordinator.(\w+)<type=(.+), name=(.+)><>Value",
        "kafka_coordinator_$1_$2_$3",
    ),
)

RATE_COUNTERS = (
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, (.+)=(.+), (.+)=(.+)><>Count",
        "kafka_$1_$2_$3_total",
        "COUNTER",
        labels={"$4": "$5", "$6": "$7"},
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, (.+)=(.+)><>Count",
        "kafka_$1_$2_$3_total",
        "COUNTER",
        labels={"$4": "$5"},
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*><>Count",
        "kafka_$1_$2_$3_total",
        "COUNTER",
    ),
)

QUOTA_GAUGES = (
    NamingRule(
        r"kafka.server<type=(.+), user=(.+), client-id=(.+)><>([a-z-]+)",
        "kafka_server_quota_$4",
        labels={"resource": "$1", "user": "$2", "clientId": "$3"},
    ),
    NamingRule(
        r"kafka.server<type=(.+), client-id=(.+)><>([a-z-]+)",
        "kafka_server_quota_$3",
        labels={"resource": "$1", "clientId": "$2"},
    ),
    NamingRule(
        r"kafka.server<type=(.+), user=(.+)><>([a-z-]+)",
        "kafka_server_quota_$3",
        labels={"resource": "$1", "user": "$2"},
    ),
)

GENERIC_GAUGES = (
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+)><>Value",
        "kafka_$1_$2_$3",
        labels={"$4": "$5", "$6": "$7"},
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+)><>Value",
        "kafka_$1_$2_$3",
        labels={"$4": "$5"},
    ),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)><>Value", "kafka_$1_$2_$3"),
)

SUMMARIES = (
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+)><>Count",
        "kafka_$1_$2_$3_count",
        "COUNTER",
        labels={"$4": "$5", "$6": "$7"},
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*), (.+)=(.+)><>(\d+)thPercentile",
        "kafka_$1_$2_$3",
        labels={"$4": "$5", "$6": "$7", "quantile": "0.$8"},
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+)><>Count",
        "kafka_$1_$2_$3_count",
        "COUNTER",
        labels={"$4": "$5"},
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*)><>(\d+)thPercentile",
        "kafka_$1_$2_$3",
        labels={"$4": "$5", "quantile": "0.$6"},
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+)><>Count", "kafka_$1_$2_$3_count", "COUNTER"
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+)><>(\d+)thPercentile",
        "kafka_$1_$2_$3",
        labels={"quantile": "0.$4"},
    ),
)

PERCENT_GAUGES = (
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+)Percent\w*><>MeanRate",
        "kafka_$1_$2_$3_percent",
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+)Percent\w*><>Value", "kafka_$1_$2_$3_percent"
    ),
    NamingRule(
        r"kafka.(\w+)<type=(.+), name=(.+)Percent\w*, (.+)=(.+)><>Value",
        "kafka_$1_$2_$3_percent",
        labels={"$4": "$5"},
    ),
)

SERVER_RULES = (
    *CLIENT_GAUGES,
    *RATE_COUNTERS,
    *QUOTA_GAUGES,
    *GENERIC_GAUGES,
    *SUMMARIES,
    *PERCENT_GAUGES,
)
