"""Tests for file-backed tables, connectors and work directories. Host names are fake and no connections are opened."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from blockwait.operators.documents import document_id
from blockwait.session import CHECKPOINT_SETTING, get_shared_folder, resolve_work_dir
from blockwait.sources.folders import BatchTable, UpsertTable, VersionedTable
from blockwait.sources.indexes import FolderIndex, open_index
from blockwait.sources.node import LiveNode
from blockwait.sources.schemas import TOPIC_MESSAGES_SCHEMA
from blockwait.sources.topics import FolderTopic, open_topic
from blockwait.streaming.job import Job
from tests.feed import at
from tests.results import collect_sorted_rows, table

KEY_VALUE_SCHEMA = "key string, value int"
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)


def test_batch_table_append_is_idempotent(spark, folder):
    batch_table = BatchTable(folder, KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(batch_table.read()) == []
    assert batch_table.append(table(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "001")
    assert not batch_table.append(table(spark, KEY_VALUE_SCHEMA, [("a", 2)]), "001")
    assert collect_sorted_rows(batch_table.read_labelled()) == [("a", 1, "001")]


def test_upsert_table_returns_latest_rows_before_and_after_compaction(spark, folder):
    upsert_table = UpsertTable(folder, KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    expected = {}
    for batch_id, updates in enumerate(
        [
            {"a": 1, "b": 1},
            {"a": None},
            {"c": 3},
            {"b": 4},
            {"a": 5},
            {"c": 6},
            {"a": 7},
        ]
    ):
        upsert_table.upsert(
            table(spark, KEY_VALUE_SCHEMA, updates.items()), f"{batch_id:03d}"
        )
        expected |= updates
        assert (
            dict(collect_sorted_rows(upsert_table.read())),
            upsert_table.latest(),
        ) == (expected, f"{batch_id:03d}")
    assert [name.removeprefix("batch=") for name in folder.names()] == [
        "003++",
        "004",
        "005",
        "005+",
        "006",
    ]


def test_versioned_table_prunes_only_its_own_versions(spark, folder):
    VersionedTable(folder, KEY_VALUE_SCHEMA).replace(
        table(spark, KEY_VALUE_SCHEMA, [("earlier run", 0)]), "0"
    )
    versioned_table = VersionedTable(folder, KEY_VALUE_SCHEMA, versions_kept=2)
    for version in (1, 2, 3):
        versioned_table.replace(
            table(spark, KEY_VALUE_SCHEMA, [("a", version)]), str(version)
        )
    assert folder.names() == ["batch=0", "batch=2", "batch=3"]
    assert (
        collect_sorted_rows(versioned_table.read()),
        versioned_table.latest(before="3"),
    ) == ([("a", 3)], "2")


@pytest.fixture
def connector(monkeypatch):
    """Stub Spark's readers and writers and capture their calls, since the real connectors aren't installed."""
    captured = SimpleNamespace(options={}, records=None)
    for builder in (DataFrameWriter, DataStreamReader):
        monkeypatch.setattr(
            builder,
            "format",
            lambda self, name: setattr(captured, "format", name) or self,
        )
        monkeypatch.setattr(
            builder,
            "options",
            lambda self, **options: captured.options.update(options) or self,
        )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: setattr(captured, "records", self._df)
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda self: captured.records)
    return captured


def test_kafka_topic_reads_from_latest_offsets(spark, connector):
    connector.records = table(
        spark, KAFKA_RECORD_SCHEMA, [(None, b"{}", 3, 7, at(0), None)]
    )
    messages = open_topic(
        spark, "kafka://one:9092,two:9092/pending?maxOffsetsPerTrigger=5"
    ).stream()
    assert (
        ", ".join(map(" ".join, messages.dtypes))
        == f"{TOPIC_MESSAGES_SCHEMA}, origin string"
    )
    assert collect_sorted_rows(messages) == [(3, 7, at(0), None, b"{}", None)]
    assert connector.format == "kafka"
    assert connector.options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "pending",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
        "includeHeaders": "true",
    }


def test_kafka_topic_publishes_messages_without_keys(spark, connector):
    transactions = table(spark, "frame_id bigint, msg_value string", [(5, "{}")])
    open_topic(spark, "kafka://one:9092/pending").publish(transactions, "0")
    assert connector.format == "kafka"
    assert connector.options == {
        "kafka.bootstrap.servers": "one:9092",
        "topic": "pending",
    }
    assert connector.records.columns == ["value", "headers"]
    assert collect_sorted_rows(connector.records) == [
        ("{}", [{"key": "batch", "value": b"0"}, {"key": "frame_id", "value": b"5"}])
    ]


def test_document_ids_repeat_only_for_republished_batches(spark, folder, connector):
    topic = open_topic(spark, "kafka://one:9092/pending")
    records = [(None, b"{}", 0, 9, at(0), [])]
    for offset, label in enumerate(["first-0", "first-0", "other-0"]):
        topic.publish(
            table(spark, "frame_id bigint, msg_value string", [(5, "{}")]), label
        )
        records += [
            (None, b"{}", 0, offset, at(0), headers)
            for (headers,) in collect_sorted_rows(connector.records, "headers")
        ]
    connector.records = table(spark, KAFKA_RECORD_SCHEMA, records)
    messages = topic.stream()

    def collect_ids(job_name: str) -> list[str]:
        ids_df = messages.select(
            "msg_offset", document_id(messages, Job(folder / job_name).identity())
        )
        return [doc_id for _, doc_id in collect_sorted_rows(ids_df)]

    original_id, republished_id, *other_ids = collect_ids("one topic")
    assert original_id == republished_id and len({original_id, *other_ids}) == 3
    assert collect_ids("one topic") == [original_id, republished_id, *other_ids]
    assert not set(collect_ids("one topic")) & set(collect_ids("another topic"))


def test_elasticsearch_index_sets_auto_create_and_id_mapping(spark, connector):
    index = open_index(spark, "es://search:9200/waits?es.nodes.wan.only=true")
    index.append(table(spark, "hash string, document_id string", [("0x1", "0-1")]), "0")
    assert connector.format == "es"
    assert connector.options == {
        "es.nodes": "search:9200",
        "es.resource": "waits",
        "es.index.auto.create": "true",
        "es.mapping.id": "document_id",
        "es.mapping.exclude": "document_id",
        "es.nodes.wan.only": "true",
    }


def test_urls_are_validated(spark, folder):
    assert isinstance(open_topic(spark, folder.path), FolderTopic)
    assert isinstance(open_index(spark, folder.path), FolderIndex)
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        open_topic(spark, "kafka://one")
    with pytest.raises(ValueError, match="es://host:port/name"):
        open_index(spark, "es:///waits")
    with pytest.raises(ValueError, match="https://"):
        LiveNode("ftp://node.invalid")


def test_live_node_retries_after_network_error(spark):
    failed_requests = set()

    def flaky_send(url: str, request: str) -> str:
        if request not in failed_requests:
            failed_requests.add(request)
            raise ConnectionResetError
        return f"{url} {request}"

    requests = table(
        spark,
        "frame_id bigint, connection_id bigint, request string",
        [(1, 1, "a"), (2, 1, "b")],
    )
    responses = LiveNode("https://node.invalid", pauses_seconds=(0,), send=flaky_send)(
        requests
    )
    assert collect_sorted_rows(responses, "frame_id", "frame") == [
        (1, "https://node.invalid a"),
        (2, "https://node.invalid b"),
    ]


def test_default_work_dir_is_under_shared_folder(spark):
    get_shared_folder(spark)
    assert Path(resolve_work_dir(spark).path).parent == Path(get_shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
