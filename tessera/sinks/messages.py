"""Publishing keyed or unkeyed messages.

A broker topic takes rows of (key, value) strings. Where no broker is reachable,
the same rows can be written to a folder of Parquet files shaped like broker
messages, which :mod:`tessera.sources.streams` replays as a stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tessera.sources.streams import security_options


@dataclass
class BrokerTopic:
    brokers: str
    topic: str
    security_protocol: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.brokers, "topic": self.topic}
        opts.update(security_options(self.security_protocol))
        opts.update(self.extra)
        return opts


def publish(messages: DataFrame, target: BrokerTopic | str) -> None:
    """Write (key, value) rows to a broker topic, or to a new message folder."""
    rows = messages.select("key", "value")
    if isinstance(target, BrokerTopic):
        rows.write.format("kafka").options(**target.options()).save()
    else:
        rows.write.mode("errorifexists").parquet(target)
