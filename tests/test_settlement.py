"""Tests for updating the index with transaction outcomes as blocks arrive."""

from hashlib import sha256
from pathlib import Path

import pytest

from blockwait.cli import main
from blockwait.plans.inputs import fit_archive_model
from blockwait.plans.scoring.streams import settle_predictions
from blockwait.session import overriding
from blockwait.sources.archive import Archive
from blockwait.streaming.pairing import salt_hot_keys
from blockwait.streaming.settlement import Settlement
from tests.crashes import delete_last_commit
from tests.feed import make_gas_table, make_transaction
from tests.results import collect_sorted_rows, get_job_metrics


@pytest.fixture
def settlement(spark, feed, folder, job):
    feed.snapshots((0, make_gas_table((1, 7))))
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield Settlement(folder / "fates", job)


def catch_up(spark, feed, settlement):
    archive = Archive(spark, feed.path)
    streams = map(
        archive.stream, ("topic_messages", "node_transactions", "block_heads")
    )
    return settlement.start(*streams, fit_archive_model(archive))


def add_node_transactions(feed, *transactions):
    columns = ("tx_hash", "from_address", "nonce", "block_hash")
    feed.add("node_transactions", [dict(zip(columns, row)) for row in transactions])


def collect_outcomes(settlement):
    return [
        row[1:]
        for row in collect_sorted_rows(
            settlement.read(), "msg_offset", "fate", "settled_by", "remaining_seconds"
        )
    ]


def test_settles_late_blocks_and_late_messages_across_crash(
    spark, feed, job, settlement
):
    add_node_transactions(
        feed,
        ("0x1", "0xAB", "0x07", "0xb1"),
        ("0x2", "0xab", "0x7", "0xb2"),
        ("0x5", "0xab", "7", "0xb2"),
    )
    feed.messages(
        *(
            (10, make_transaction(tx_hash, sender="0xaB", nonce="0x7"))
            for tx_hash in ("0x1", "0x2", "0x3")
        )
    )
    feed.messages((10, make_transaction("0x4", sender="0xab", nonce="7")), (10, None))
    catch_up(spark, feed, settlement)
    assert collect_outcomes(settlement) == [("pending", None, None)] * 4

    feed.blocks(*[("0xb2", "0xb1", 2, 40)] * 2)
    catch_up(spark, feed, settlement)
    replaced = ("replaced", "0x2", 30)
    assert collect_outcomes(settlement) == [
        replaced,
        ("mined", "0x2", 30),
        replaced,
        ("pending", None, None),
    ]

    for stage in ("collect", "match", "index"):
        delete_last_commit(job.stage(stage))
    feed.blocks(("0xb1", "0xb0", 1, 4))
    feed.messages((50.5, make_transaction("0x2")))
    catch_up(spark, feed, settlement)
    updated_outcomes = [
        ("mined", "0x1", -6),
        ("mined", "0x2", 30),
        ("replaced", "0x1", -6),
        ("pending", None, None),
    ]
    assert collect_outcomes(settlement) == [*updated_outcomes, ("mined", "0x2", -10.5)]


def test_new_block_processes_only_affected_documents(spark, feed, settlement):
    history_size = 3000
    add_node_transactions(
        feed, *((hex(i), "0xf1", hex(i), f"0xb{i}") for i in range(history_size))
    )
    feed.messages(*((0, make_transaction(hex(i % 2 * i))) for i in range(history_size)))
    feed.blocks(("0xb0", "0x0", 0, 5))
    catch_up(spark, feed, settlement)
    feed.blocks(("0xb7", "0xb6", 7, 90))
    metrics = [
        get_job_metrics(spark, query.runId)
        for query in catch_up(spark, feed, settlement)
    ]
    assert (
        all(stage.read < 20 and stage.shuffled < 20 for stage in metrics)
        and metrics[-1].wrote == 1
    )
    assert settlement.read().where("fate = 'mined'").count() == history_size // 2 + 1


def make_fake_hash(*seed):
    return f"0x{sha256(repr(seed).encode()).hexdigest()}"


def test_work_dir_uses_under_one_kilobyte_per_message(spark, feed, folder, settlement):
    # The synthetic hashes and addresses are as hard to compress as real ones.
    count = 20_000
    blocks = [make_fake_hash("block", number) for number in range(4000)]
    transactions = [
        (make_fake_hash(n), make_fake_hash("from", n)[:42], hex(n % 9), blocks[n // 5])
        for n in range(count)
    ]
    add_node_transactions(feed, *transactions)
    feed.messages(
        *(
            (0, make_transaction(tx_hash, sender=sender, nonce=nonce))
            for tx_hash, sender, nonce, _ in transactions
        )
    )
    feed.blocks(
        *((block, "0x0", number, number) for number, block in enumerate(blocks))
    )
    outcomes_df = settle_predictions(spark, feed.path, work_dir=folder.path)
    assert outcomes_df.where("fate = 'mined' and settled_by = tx_hash").count() == count
    assert (
        sum(
            path.stat().st_size
            for path in Path(folder.path).rglob("*")
            if path.is_file()
        )
        < 1000 * count
    )


def test_only_hot_keys_are_salted(spark):
    batch_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    salted_df = batch_df.withColumn("salt", salt_hot_keys(batch_df, 30_000, "key"))
    assert salted_df.where("key >= 0 and salt is not null").count() < 20
    assert salted_df.groupBy("key", "salt").count().where("count > 30").isEmpty()


def test_settles_all_messages_when_key_is_hot_in_only_one_batch(
    spark, feed, settlement
):
    conflicting_message = (0, make_transaction("0xaa", nonce="0x7"))
    add_node_transactions(
        feed, ("0xbb", "0xf1", "0x7", "0xb2"), ("0xcc", "0xf1", "0x7", "0xb1")
    )
    feed.messages(
        conflicting_message,
        *((0, make_transaction(f"0x{i:08x}", nonce=hex(8 + i))) for i in range(5000)),
    )
    feed.blocks(("0xb2", "0xb1", 2, 40))
    catch_up(spark, feed, settlement)
    feed.messages(*[conflicting_message] * 50)
    feed.blocks(("0xb1", "0xb0", 1, 4))
    catch_up(spark, feed, settlement)
    replaced = [("replaced", "0xcc", 4)]
    assert (
        collect_outcomes(settlement)
        == replaced + [("pending", None, None)] * 5000 + replaced * 50
    )


def test_hashes_are_stored_compared_and_ranked_without_normalization(
    spark, feed, settlement
):
    # Synthetic hashes that either decode to the same bytes or contain no hex digits.
    mined_hashes = ["0x0a", "0x0A"]
    other_hashes = ["0xa", "0X0a", "0a", "\n", "0x0a\n", "0x", "", "0xé"]
    add_node_transactions(
        feed,
        *((tx_hash, "0xf1", "0x1", "0xb1") for tx_hash in mined_hashes),
        ("0xa", "0xf1", "0x1", "0xB1"),
    )
    feed.messages(
        *(
            (0, make_transaction(tx_hash, nonce="0x1"))
            for tx_hash in mined_hashes + other_hashes
        )
    )
    feed.blocks(("0xb1", "0xb0", 1, 4))
    catch_up(spark, feed, settlement)
    expected = [(tx_hash, "mined", tx_hash) for tx_hash in mined_hashes] + [
        (tx_hash, "replaced", "0x0A") for tx_hash in other_hashes
    ]
    assert collect_sorted_rows(
        settlement.read(), "tx_hash", "fate", "settled_by"
    ) == sorted(expected)


def test_settle_command_populates_output_table(spark, feed, folder, job, settlement):
    feed.messages((1, make_transaction("0x1")))
    feed.known(("0x1", 5, "0xb1"))
    feed.blocks(("0xb1", "0xb0", 1, 4))
    path_args = [
        "--data",
        feed.path,
        "--table",
        (folder / "fates").path,
        "--work-dir",
        job.folder.path,
    ]
    assert main(["settle", "--catch-up", *path_args], spark) == 0
    assert collect_outcomes(settlement) == [("mined", "0x1", 3)]
