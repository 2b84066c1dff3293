"""Log source backed by a live Kafka broker. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logcellar import schemas
from logcellar.sources.positions import Positions, Reset, TopicPartition

SETTINGS_PREFIX = "spark.logcellar.kafka."
"""Prefix of the Spark config keys that hold client settings, such as `...bootstrap.servers`."""

# Sentinel values for the latest and earliest offsets in the connector's `startingOffsets`.
_OFFSET_SENTINELS = {Reset.LATEST: -1, Reset.EARLIEST: -2}

# Split a high-volume partition's offset range across several tasks in each batch.
_READER_DEFAULTS = {"failOnDataLoss": "true", "maxRecordsPerPartition": "1000000"}

# Client settings that the connector rejects, mapped to the values compatible with its behavior.
_DESERIALIZERS = ("StringDeserializer", "ByteArrayDeserializer")
_IMPLIED_SETTINGS = {
    "auto.offset.reset": (Reset.LATEST.value, Reset.EARLIEST.value),
    "enable.auto.commit": ("false",),
    "key.deserializer": _DESERIALIZERS,
    "value.deserializer": _DESERIALIZERS,
}


@dataclass(frozen=True)
class KafkaLog:
    """A log source that reads Kafka topics without committing offsets to the broker.

    `client` holds Kafka client settings and must include `bootstrap.servers`. Common settings are
    accepted unless they would commit offsets or deserialize as anything other than UTF-8. `reader`
    holds Spark connector options, such as `maxOffsetsPerTrigger`. Partitions are discovered from
    the broker unless `partitions` is provided.
    """

    spark: SparkSession
    client: Mapping[str, object] = field(repr=False)
    reader: Mapping[str, str] = field(default_factory=dict)
    partitions: Sequence[TopicPartition] | None = None

    def __post_init__(self) -> None:
        if not self.client.get("bootstrap.servers"):
            raise ValueError("the client setting bootstrap.servers is required")
        for name, accepted in _IMPLIED_SETTINGS.items():
            if (
                _format_option_value(self.client.get(name, accepted[0])).rpartition(
                    "."
                )[2]
                not in accepted
            ):
                raise ValueError(
                    f"the client setting {name} must be {' or '.join(accepted)}"
                )

    @classmethod
    def from_session(cls, spark: SparkSession) -> KafkaLog | None:
        """Create a source from the session config, or return None if it has no client settings."""
        client_config = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, client_config) if client_config else None

    @property
    def reset(self) -> Reset | None:
        policy = self.client.get("auto.offset.reset")
        return Reset(policy) if policy else None

    def limited_to(self, max_records: int) -> KafkaLog:
        """Return a copy of this source that reads at most `max_records` per micro-batch."""
        limit = min(
            max_records, int(self.reader.get("maxOffsetsPerTrigger", max_records))
        )
        return replace(self, reader={**self.reader, "maxOffsetsPerTrigger": str(limit)})

    def open(
        self,
        positions: Positions,
        reset_policy: Reset,
        topics: Sequence[str] | None = None,
    ) -> DataFrame:
        options = self.options(positions, reset_policy, topics)
        records_df = self.spark.readStream.format("kafka").options(**options).load()
        return records_df.select(*StructType.fromDDL(schemas.LOG_SCHEMA).names)

    def options(
        self,
        positions: Positions,
        reset_policy: Reset,
        topics: Sequence[str] | None = None,
    ) -> dict[str, str]:
        """Build connector options that seek directly to `positions` on the broker.

        An offset already removed by retention fails the job rather than silently losing records.
        """
        start_offsets = {
            tp: offset
            for tp, offset in positions.items()
            if _matches_topics(tp, topics)
        }
        if reset_policy is not Reset.SKIP:
            partitions = (
                self._ask_broker(topics) if self.partitions is None else self.partitions
            )
            sentinel = _OFFSET_SENTINELS[reset_policy]
            start_offsets = {
                tp: start_offsets.get(tp, sentinel)
                for tp in partitions
                if _matches_topics(tp, topics)
            }
        if not start_offsets:
            raise ValueError(f"no partition to read in {topics or 'any topic'}")

        offsets_by_topic = defaultdict(dict)
        for (topic, partition), offset in sorted(start_offsets.items()):
            offsets_by_topic[topic][partition] = offset
        if reset_policy is Reset.SKIP:
            subscription = {
                "assign": json.dumps(
                    {
                        topic: list(offsets)
                        for topic, offsets in offsets_by_topic.items()
                    }
                )
            }
        else:
            subscription = {"subscribe": ",".join(offsets_by_topic)}
        return {
            **_READER_DEFAULTS,
            **self.reader,
            **{f"kafka.{name}": value for name, value in self._passed_on().items()},
            **subscription,
            "startingOffsets": json.dumps(offsets_by_topic),
        }

    def _passed_on(self) -> dict[str, str]:
        names = self.client.keys() - _IMPLIED_SETTINGS.keys()
        return {name: _format_option_value(self.client[name]) for name in names}

    def _ask_broker(self, topics: Iterable[str] | None) -> list[TopicPartition]:
        """List partitions with the bundled AdminClient; the connector needs an offset for each."""
        admin_class = getattr(
            self.spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        )
        if not isinstance(admin_class, JavaClass):
            raise RuntimeError(
                "Spark's Kafka connector, spark-sql-kafka-0-10, is not installed"
            )
        admin = admin_class.create(self._passed_on())
        try:
            names = admin.listTopics().names().get() if topics is None else list(topics)
            return [
                TopicPartition(topic, partition.partition())
                for topic, description in admin.describeTopics(names)
                .allTopicNames()
                .get()
                .items()
                for partition in description.partitions()
            ]
        finally:
            admin.close()


def _format_option_value(value: object) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


def _matches_topics(
    topic_partition: TopicPartition, topics: Sequence[str] | None
) -> bool:
    return topics is None or topic_partition[0] in topics
