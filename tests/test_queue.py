"""Tests for writes to the Kafka connector. A fake data source records the writes, so no cluster is required."""

import json
import shutil
import time
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from logflow.jobs.sending import deliver_topics
from logflow.operators.routing import Destination
from logflow.operators.topics import Topic, build_keyed_records
from logflow.plans.sending import configured_destinations
from logflow.scripting.sender import Sender
from logflow.sinks.queue import Producer
from logflow.sources.tables import read_stream_with_schema
from logflow.streaming.forwarding import TopicDelivery
from logflow.streaming.ordered import OrderedTopicSend
from tests.support import create_df, create_messages_df, values

TOPICS = [
    Destination(i, name, "topic", ["s"], name, key_template="${MESSAGE}", width=8)
    for i, name in enumerate("ab")
]


@pytest.fixture(scope="module")
def connector(spark) -> str:
    class Recorder(DataSource):
        """Fake connector that saves records to the directory given as its brokers and fails on the value "refuse"."""

        def writer(self, schema, overwrite):
            options = dict(self.options)

            class Writer(DataSourceWriter):
                def write(self, rows):
                    captured_rows = [
                        {**row.asDict(), "key": row.key.hex(), **options}
                        for row in rows
                    ]
                    if any(row["value"] == "refuse" for row in captured_rows):
                        raise OSError("not acknowledged")
                    filename = f"{time.time_ns()}-{uuid.uuid4()}.json"
                    Path(options["kafka.bootstrap.servers"], filename).write_text(
                        json.dumps(captured_rows)
                    )
                    return WriterCommitMessage()

            return Writer()

    spark.dataSource.register(Recorder)
    return Recorder.name()


def read_received_records(directory: Path) -> list[dict]:
    return [
        row
        for path in sorted(directory.glob("*.json"))
        for row in json.loads(path.read_text())
    ]


def test_connector_receives_records_and_properties(spark, connector, tmp_path, output):
    producer = Producer(
        str(tmp_path),
        {"linger.ms": "5"},
        {"b": {"linger.ms": "9"}},
        sync=True,
        connector=connector,
    )
    job = deliver_topics(
        create_messages_df(spark, [{"source": "s", "message": "hello"}]),
        TOPICS,
        output,
        producer,
    )

    assert values(job.records, "is_sent", "topic") == [True, True]
    field_names = (
        "topic",
        "partition",
        "key",
        "value",
        "kafka.acks",
        "kafka.linger.ms",
    )
    assert sorted(
        [row[name] for name in field_names] for row in read_received_records(tmp_path)
    ) == [
        ["a", 6, "86a61036", "hello", "all", "5"],
        ["b", 6, "86a61036", "hello", "all", "9"],
    ]


def test_rejected_record_fails_job(spark, connector, tmp_path, output):
    rejected_df = create_messages_df(spark, [{"source": "s", "message": "refuse"}])
    with pytest.raises(Exception, match="not acknowledged"):
        deliver_topics(
            rejected_df, TOPICS, output, Producer(str(tmp_path), connector=connector)
        )


def test_acknowledged_batch_is_not_resent(
    spark, connector, small_dir, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{small_dir}/log_messages.parquet", input_dir)
    producer = Producer(str(tmp_path), connector=connector)
    job = TopicDelivery(
        spark, output, configured_destinations(spark, small_dir), producer
    )

    job.start(
        read_stream_with_schema(spark, str(input_dir), "log_messages")
    ).awaitTermination()
    job.process(job.read(), 0)
    assert len(read_received_records(tmp_path)) == job.read().count() > 0


def test_sync_mode_preserves_partition_order_and_limits_batch_size(
    spark, connector, tmp_path, output
):
    messages_df = create_messages_df(
        spark,
        [{"source": "s", "host": "aad"[i % 3], "message": str(i)} for i in range(150)],
    )
    topic = Destination(1, "t", "topic", ["s"], "t", key_template="${HOST}", width=2)
    producer = Producer(str(tmp_path), sync=True, connector=connector, slice_records=40)
    deliver_topics(messages_df.repartition(5), [topic], output, producer)

    received = [
        [
            int(row["value"])
            for row in read_received_records(tmp_path)
            if row["partition"] == partition
        ]
        for partition in (0, 1)
    ]
    assert received == [list(range(2, 150, 3)), [i for i in range(150) if i % 3 != 2]]
    assert (
        len(
            [
                path
                for path in tmp_path.glob("*.json")
                if '"partition": 1' in path.read_text()
            ]
        )
        == 3
    )


def test_producer_and_topic_properties_are_read_from_session_config(spark):
    session = spark.newSession()
    assert Producer.of_session(session) is None
    for name, value in {
        "brokers": "queue.test:9092",
        "property.linger.ms": "5",
        "property.a:acks": "1",
    }.items():
        session.conf.set(f"spark.logflow.{name}", value)
    assert Producer.of_session(session) == Producer(
        "queue.test:9092", {"linger.ms": "5"}, {"a": {"acks": "1"}}, True
    )


@pytest.mark.parametrize("sync, in_flight", [(True, [1, 1, 1]), (False, [2, 1, 1])])
def test_sender_receives_config_and_rejected_record_is_not_counted(
    spark, output, sync, in_flight
):
    @contextmanager
    def open_sender(channel):
        pending = []

        def acknowledge():
            receipt = (
                len(pending),
                channel.acknowledged,
                channel.properties["p"] + channel.topic_properties["t"],
            )
            pending.pop()
            return receipt

        def send(record):
            if record.value == "refuse":
                raise OSError("not acknowledged")
            pending.append(record)
            return SimpleNamespace(result=acknowledge)

        yield send

    sender = Sender(
        open_sender,
        {"p": "1"},
        {"t": "2"},
        sync,
        "struct<waiting:int,before:int,settings:string>",
    )
    topic = Topic("t", 1, "key")
    job = OrderedTopicSend(
        spark, output, topic, sender, create_df(spark, "partition_outages", [])
    )
    keyed_df = build_keyed_records(
        create_messages_df(spark, ["a", "refuse", "b", "c"]), topic, ["recvd", "msg_id"]
    )
    for batch_id, condition in enumerate(["msg_id < 4", "false", "msg_id = 4"]):
        job.process(keyed_df.filter(condition), batch_id)

    assert [tuple(receipt.values()) for receipt in values(job.read(), "receipt")] == [
        *zip(in_flight, [0, 0, 2], ["12"] * 3)
    ]
    assert values(job.refused(), "error_text") == ["OSError: not acknowledged"]
