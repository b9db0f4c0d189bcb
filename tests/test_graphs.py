"""Tests for fork detection and address clustering against pure-Python reference implementations."""

import random
from collections import Counter

import pytest

from blockwait.operators.chain import chain_positions
from blockwait.operators.components import connected_components
from blockwait.operators.messages import decode_valid_messages
from blockwait.plans.dashboard.queries import address_clusters
from blockwait.plans.fees.queries import reorged_messages
from blockwait.sources.archive import Archive
from tests.feed import make_transaction
from tests.results import assert_same_rows, collect_sorted_rows, table


def walk_chain(blocks: list[tuple]) -> dict[str, tuple]:
    parents = {block: parent for block, parent, _ in blocks}

    def trace_ancestors(block, stop_at=()):
        visited = {}
        while block in parents and block not in visited and block not in stop_at:
            visited[block] = True
            block = parents[block]
        return visited, block

    main_chain, _ = trace_ancestors(
        min(blocks, key=lambda block: (-block[2], block[0]))[0]
    )
    positions = dict.fromkeys(main_chain, (True, None))
    for block in parents.keys() - main_chain.keys():
        path, end_block = trace_ancestors(block, main_chain)
        positions[block] = (False, len(path) if end_block in main_chain else None)
    return positions


def reference_connected_components(edges: list[tuple]) -> dict[str, str]:
    components = {node: {node} for edge in edges for node in edge}
    for edge in edges:
        smaller, larger = sorted((components[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def line(prefix: str, parent_hash: str, first_height: int, length: int) -> list[tuple]:
    return [
        (f"{prefix}{n}", f"{prefix}{n - 1}" if n else parent_hash, first_height + n)
        for n in range(length)
    ]


def generate_random_blocks(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(f"b{n}", f"b{rng.randrange(63)}", rng.randrange(20)) for n in range(60)]


CHAINS = {
    "deep forks, a rival tip and an orphan": [
        *line("a", "lost", 0, 30),
        *line("b", "a4", 5, 25),
        *line("c", "b7", 13, 4),
        *line("d", "lost", 3, 3),
    ],
    "circles": [
        *line("a", "a2", 0, 5),
        ("x", "y", 1),
        ("y", "x", 1),
        ("z", "z", 1),
        ("w", "x", 2),
        ("v", "a0", 1),
    ],
    "parents unrelated to heights": generate_random_blocks(3),
    "a single block": [("a", "lost", 0)],
}


def assert_positions_match_reference(spark, blocks: list[tuple]) -> None:
    positions = chain_positions(
        table(
            spark,
            "block_hash string, parent_hash string, block_number bigint",
            blocks * 2,
        )
    )
    assert_same_rows(
        collect_sorted_rows(positions),
        [(block, *position) for block, position in walk_chain(blocks).items()],
    )


@pytest.mark.parametrize("blocks", CHAINS.values(), ids=CHAINS)
def test_chain_positions(spark, blocks):
    assert_positions_match_reference(spark, blocks)


def test_chain_positions_without_broadcast(spark, as_if_large):
    assert_positions_match_reference(
        spark, [*CHAINS["circles"], *line("f", "a1", 0, 4)]
    )


def test_reorged_messages_match_reference_on_sample_archive(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.01"))
    positions = walk_chain(
        collect_sorted_rows(archive.blocks, "block_hash", "parent_hash", "block_number")
    )
    messages = decode_valid_messages(archive.messages, strings=["block_hash"])
    expected = [
        (
            *message,
            block,
            "abandoned" if block in positions else "unknown",
            positions.get(block, (False, None))[1],
        )
        for *message, block in collect_sorted_rows(
            messages, "topic_partition", "msg_offset", "tx_hash", "block_hash"
        )
        if block is not None and positions.get(block) != (True, None)
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(reorged_messages(spark, str(data_root / "sf0.01"))),
        expected,
    )


def test_connected_components_using_only_graph_contraction(spark, as_if_large):
    path = [(f"p{n}", f"p{n + 1}") for n in range(14)]
    edges = [
        *path,
        *(("hub", f"s{n}") for n in range(30)),
        ("self", "self"),
        ("x", "y"),
        ("y", "x"),
    ]
    labels = dict(
        collect_sorted_rows(
            connected_components(table(spark, "a string, b string", edges))
        )
    )
    actual = {
        node: min(other for other in labels if labels[other] == label)
        for node, label in labels.items()
    }
    assert actual == reference_connected_components(edges)


def test_address_clusters_use_only_ether_transfers(spark, feed):
    valid_transfers = [("0xB", "0xa", 1), ("0xb", "0xC", 2), ("0xe", "0xE", 1)]
    ignored_transfers = [("0xc", "0xd", 0), ("0xf", None, 1), (7, "0xf", 1)]
    feed.messages(
        *(
            (0, make_transaction("0x1", sender=sender, to=to, wei=wei))
            for sender, to, wei in valid_transfers + ignored_transfers
        )
    )
    expected = [
        ("0xa", "0xa", 3),
        ("0xb", "0xa", 3),
        ("0xc", "0xa", 3),
        ("0xe", "0xe", 1),
    ]
    assert collect_sorted_rows(address_clusters(spark, feed.path)) == expected


def test_address_clusters_match_reference_on_sample_archive(spark, data_root):
    transfers = decode_valid_messages(
        Archive(spark, str(data_root / "sf0.01")).messages
    ).where("value_wei > 0")
    cluster_ids = reference_connected_components(
        collect_sorted_rows(
            transfers.selectExpr("lower(from_address)", "lower(to_address)").dropna()
        )
    )
    sizes = Counter(cluster_ids.values())
    expected = sorted(
        (address, cluster_id, sizes[cluster_id])
        for address, cluster_id in cluster_ids.items()
    )
    assert (
        collect_sorted_rows(address_clusters(spark, str(data_root / "sf0.01")))
        == expected
    )
