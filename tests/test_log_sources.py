import json
import os
from unittest.mock import MagicMock, Mock

import pytest
from py4j.java_gateway import JavaClass

from logcellar import FileLog, KafkaLog, Reset, TopicPartition
from logcellar.sources.kafka import SETTINGS_PREFIX
from logcellar.sources.positions import seek
from logcellar.streaming import topic_job
from logcellar.streaming.batches import materialize_stream
from tests.building import StreamInputFolder, make_records, table, write_table
from tests.comparing import assert_rows

RECORD_KEYS = [
    (topic, partition, offset)
    for topic in "tu"
    for partition in range(4)
    for offset in (0, 5, 9)
]


@pytest.mark.parametrize("keep_unlisted", [True, False])
@pytest.mark.parametrize(
    "positions",
    [
        {},
        {("t", 1): 5},
        {("t", 0): 6, ("t", 2): 1},
        {("t", 0): 5, ("u", 1): 10, ("T", 2): 0, ("u", 2): 9},
    ],
)
def test_seek_is_inclusive_and_per_partition(spark, positions, keep_unlisted):
    log_df = table(spark, "topic_records", RECORD_KEYS).select(
        "topic", "partition", "offset"
    )
    expected = [
        key
        for key in RECORD_KEYS
        if (key[2] >= positions[key[:2]] if key[:2] in positions else keep_unlisted)
    ]
    assert_rows(seek(log_df, positions, keep_unlisted), expected)


@pytest.mark.parametrize(
    ("unlisted", "others"),
    [
        (Reset.SKIP, []),
        (Reset.LATEST, [(1, 2), (2, 0)]),
        (Reset.EARLIEST, [(1, 0), (1, 1), (1, 2), (2, 0)]),
    ],
)
def test_offset_reset_policy_is_resolved_when_log_is_opened(
    spark, tmp_path, unlisted, others
):
    inbox = StreamInputFolder(spark, tmp_path / "log")
    inbox.deliver(
        make_records([0, 1])
        + make_records([0, 1], partition=1)
        + make_records([7], topic="other")
    )
    stream_df = inbox.log().open({TopicPartition("t", 0): 1}, unlisted, ["t"])
    inbox.deliver(make_records([2], partition=1) + make_records([0], partition=2))
    consumed_df = materialize_stream(stream_df, str(tmp_path / "out"))
    assert_rows(consumed_df.select("partition", "offset"), [(0, 1), *others])


def test_streams_single_file_with_glob_characters_in_name(spark, tmp_path):
    path = tmp_path / "log [a,b] {1}*.parquet"
    write_table(path, "topic_records", make_records([3]))
    log = FileLog(spark, str(path))
    assert_rows(
        materialize_stream(log.stream(), str(tmp_path / "out")), make_records([3])
    )
    assert_rows(log.read(), make_records([3]))


def test_rate_limited_log_accepts_redeliveries_but_rejects_out_of_order_files(
    spark, tmp_path
):
    inbox = (
        StreamInputFolder(spark, tmp_path / "log")
        .deliver(make_records([5, 70]))
        .deliver(make_records([5, 71]))
    )
    inbox.log(max_files=1).open({}, Reset.EARLIEST)
    inbox.deliver(make_records([0], topic="u")).deliver(
        make_records([1], topic="u") + make_records([6])
    )
    inbox.log(max_files=1).open({}, Reset.EARLIEST, ["u"])
    os.utime(inbox.path / "4.parquet", (3, 3))
    for topic in "tu":
        with pytest.raises(ValueError, match="do not rise"):
            inbox.log(max_files=1).open({}, Reset.EARLIEST, [topic])
    inbox.log().open({}, Reset.EARLIEST)


def make_kafka_log(spark, **reader_options):
    # The broker address and consumer group are test placeholders.
    client_config = {
        "bootstrap.servers": "broker.example:9092",
        "group.id": "archivers",
    }
    partitions = [
        TopicPartition("t", 0),
        TopicPartition("t", 1),
        TopicPartition("u", 0),
    ]
    return KafkaLog(spark, client_config, reader_options, partitions)


@pytest.mark.parametrize(
    ("unlisted", "marker"), [(Reset.LATEST, -1), (Reset.EARLIEST, -2)]
)
def test_subscription_sets_starting_offset_for_every_partition(spark, unlisted, marker):
    positions = {("t", 0): 2**40, ("u", 0): 1, ("t", 9): 3}
    options = make_kafka_log(spark, maxOffsetsPerTrigger="500").options(
        positions, unlisted, ["t"]
    )
    assert json.loads(options.pop("startingOffsets")) == {
        "t": {"0": 2**40, "1": marker}
    }
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.group.id": "archivers",
        "subscribe": "t",
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "true",
        "maxRecordsPerPartition": "1000000",
    }


def test_subscription_excludes_deleted_topics(spark):
    assert (
        make_kafka_log(spark).options({("gone", 0): 4}, Reset.EARLIEST)["subscribe"]
        == "t,u"
    )


def test_skip_policy_assigns_only_listed_partitions(spark):
    options = make_kafka_log(spark).options({("t", 1): 7}, Reset.SKIP, ["t"])
    assert "subscribe" not in options
    assert json.loads(options["assign"]) == {"t": [1]}
    assert json.loads(options["startingOffsets"]) == {"t": {"1": 7}}


@pytest.mark.parametrize(
    "conflict",
    [
        {"bootstrap.servers": ""},
        {"enable.auto.commit": "true"},
        {"auto.offset.reset": "none"},
        {
            "value.deserializer": "org.apache.kafka.common.serialization.LongDeserializer"
        },
    ],
)
def test_rejects_conflicting_client_config(spark, conflict):
    with pytest.raises(ValueError, match="client setting"):
        KafkaLog(spark, {"bootstrap.servers": "broker.example:9092", **conflict})


@pytest.mark.usefixtures("spark")
def test_job_accepts_standard_consumer_config_and_subscribes_to_all_partitions(
    tmp_path, monkeypatch
):
    session, admin = MagicMock(), MagicMock()
    admin_class = Mock(__class__=JavaClass, create=Mock(return_value=admin))
    setattr(session._jvm, "org.apache.kafka.clients.admin.AdminClient", admin_class)
    topic_description = Mock(
        partitions=lambda: [Mock(partition=Mock(return_value=n)) for n in range(3)]
    )
    admin.describeTopics.return_value.allTopicNames.return_value.get.return_value = {
        "t": topic_description
    }
    monkeypatch.setattr(topic_job, "each_batch", Mock())
    monkeypatch.setattr(topic_job, "offset_and_value", Mock())
    deserializer = "org.apache.kafka.common.serialization.StringDeserializer"
    forwarded_config = {
        "bootstrap.servers": "broker.example:9092",
        "group.id": "archivers",
    }
    consumer_config = {
        "key.deserializer": deserializer,
        "value.deserializer": deserializer,
        "enable.auto.commit": False,
    }

    for reset_config, sentinel in [({}, -1), ({"auto.offset.reset": "earliest"}, -2)]:
        log = KafkaLog(session, forwarded_config | consumer_config | reset_config)
        topic_job.archive_topic(log, str(tmp_path), "t", 3000, start_offset=7)
        options = session.readStream.format.return_value.options.call_args.kwargs
        assert json.loads(options["startingOffsets"]) == {
            "t": {"0": 7, "1": sentinel, "2": sentinel}
        }
        assert options["subscribe"] == "t"
        assert {name[6:] for name in options if name.startswith("kafka.")} == set(
            forwarded_config
        )
    session.readStream.format.assert_called_with("kafka")
    admin_class.create.assert_called_with(forwarded_config)
    admin.describeTopics.assert_called_with(["t"])
    assert admin.close.call_count == 2


def test_batch_limit_sets_max_offsets_per_trigger(spark):
    assert (
        make_kafka_log(spark)
        .limited_to(9)
        .options({}, Reset.EARLIEST)["maxOffsetsPerTrigger"]
        == "9"
    )
    log_with_lower_limit = make_kafka_log(spark, maxOffsetsPerTrigger="5")
    assert log_with_lower_limit.limited_to(9) == log_with_lower_limit


def test_missing_connector_error_names_the_package():
    session_without_connector = Mock()
    log = KafkaLog(
        session_without_connector, {"bootstrap.servers": "broker.example:9092"}
    )
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        log.open({}, Reset.EARLIEST)


def test_reads_client_config_from_session(spark):
    session = spark.newSession()
    assert KafkaLog.from_session(session) is None
    session.conf.set(f"{SETTINGS_PREFIX}bootstrap.servers", "broker.example:9092")
    assert KafkaLog.from_session(session).client == {
        "bootstrap.servers": "broker.example:9092"
    }
