-- The standard naming rules of a Kafka server's beans, in order, with \n for the n-th capture.
SELECT * FROM (VALUES
    (1, 'client', 'kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>Value',
        'kafka_server_\1_\2', 'GAUGE', ['clientId=\3', 'topic=\4', 'partition=\5']),
    (2, 'client', 'kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>Value',
        'kafka_server_\1_\2', 'GAUGE', ['clientId=\3', 'broker=\4:\5']),
    (3, 'client', 'kafka.coordinator.(\w+)<type=(.+), name=(.+)><>Value',
        'kafka_coordinator_\1_\2_\3', 'GAUGE', []),
    (4, 'rate', 'kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, (.+)=(.+), (.+)=(.+)><>Count',
        'kafka_\1_\2_\3_total', 'COUNTER', ['\4=\5', '\6=\7']),
    (5, 'rate', 'kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, (.+)=(.+)><>Count',
        'kafka_\1_\2_\3_total', 'COUNTER', ['\4=\5']),
    (6, 'rate', 'kafka.(\w+)<type=(.+), name=(.+)PerSec\w*><>Count',
        'kafka_\1_\2_\3_total', 'COUNTER', []),
    (7, 'quota', 'kafka.server<type=(.+), user=(.+), client-id=(.+)><>([a-z-]+)',
        'kafka_server_quota_\4', 'GAUGE', ['resource=\1', 'user=\2', 'clientId=\3']),
    (8, 'quota', 'kafka.server<type=(.+), client-id=(.+)><>([a-z-]+)',
        'kafka_server_quota_\3', 'GAUGE', ['resource=\1', 'clientId=\2']),
    (9, 'quota', 'kafka.server<type=(.+), user=(.+)><>([a-z-]+)',
        'kafka_server_quota_\3', 'GAUGE', ['resource=\1', 'user=\2']),
    (10, 'generic', 'kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+)><>Value',
        'kafka_\1_\2_\3', 'GAUGE', ['\4=\5', '\6=\7']),
    (11, 'generic', 'kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+)><>Value',
        'kafka_\1_\2_\3', 'GAUGE', ['\4=\5']),
    (12, 'generic', 'kafka.(\w+)<type=(.+), name=(.+)><>Value',
        'kafka_\1_\2_\3', 'GAUGE', []),
    (13, 'summary', 'kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+)><>Count',
        'kafka_\1_\2_\3_count', 'COUNTER', ['\4=\5', '\6=\7']),
    (14, 'summary', 'kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*), (.+)=(.+)><>(\d+)thPercentile',
        'kafka_\1_\2_\3', 'GAUGE', ['\4=\5', '\6=\7', 'quantile=0.\8']),
    (15, 'summary', 'kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+)><>Count',
        'kafka_\1_\2_\3_count', 'COUNTER', ['\4=\5']),
    (16, 'summary', 'kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*)><>(\d+)thPercentile',
        'kafka_\1_\2_\3', 'GAUGE', ['\4=\5', 'quantile=0.\6']),
    (17, 'summary', 'kafka.(\w+)<type=(.+), name=(.+)><>Count',
        'kafka_\1_\2_\3_count', 'COUNTER', []),
    (18, 'summary', 'kafka.(\w+)<type=(.+), name=(.+)><>(\d+)thPercentile',
        'kafka_\1_\2_\3', 'GAUGE', ['quantile=0.\4']),
    (19, 'percent', 'kafka.(\w+)<type=(.+), name=(.+)Percent\w*><>MeanRate',
        'kafka_\1_\2_\3_percent', 'GAUGE', []),
    (20, 'percent', 'kafka.(\w+)<type=(.+), name=(.+)Percent\w*><>Value',
        'kafka_\1_\2_\3_percent', 'GAUGE', []),
    (21, 'percent', 'kafka.(\w+)<type=(.+), name=(.+)Percent\w*, (.+)=(.+)><>Value',
        'kafka_\1_\2_\3_percent', 'GAUGE', ['\4=\5'])
) AS rules (place, family, pattern, name, metric_type, labels)
