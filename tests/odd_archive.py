"""Synthetic edge-case archive with malformed records, wrong types, duplicates, ties and boundary values."""

from __future__ import annotations

import json
import random

from tests.feed import (
    ETHER,
    GWEI,
    Feed,
    announcement,
    at,
    error,
    make_gas_table,
    reply,
    make_transaction,
)

DAY = 86_400


def fill(feed: Feed) -> Feed:
    _add_edge_case_frames(feed)
    _add_edge_case_messages(feed)
    _add_edge_case_snapshots(feed)
    _add_edge_case_transactions(feed)
    _add_skewed_traffic(feed)
    return feed


def _add_edge_case_frames(feed: Feed) -> None:
    payloads = [
        None,
        "",
        "not json ✕",
        "null",
        '[{"params":{"result":"0xin-array"}}]',
        '{"params":{"result":"0xcut',
        '{"jsonrpc":"2.0"}',
        '{"Error":{"code":1}}',
        ' {\n "params": {"result": "0xspaced"}\n}\n',
        '{"\\u0070arams":{"result":"0xescaped"}}',
        '{"params":{"result":"0xboth"},"result":{"hash":"0xboth"}}',
        '{"params":null,"result":{"hash":"0xhidden"}}',
        *map(announcement, ["", 'say "é"', "17", 17, None, {"hash": "0x1"}]),
        *map(reply, [None, "0xack", '{"hash":"0x1"}', True, 2.5, [{}]]),
        *map(reply, [{}, {"hash": 17}, {"hash": "17", "blockHash": 3}]),
    ]
    feed.frames(*enumerate(payloads), connection=7)
    errors = [
        '{"error":null,"params":{"result":"0xno"}}',
        '{"error":"text"}',
        error("5", 5),
        error(2**31),
        error(1.5),
    ]
    feed.frames(
        (10, reply({})),
        *((10, payload) for payload in errors),
        (10, reply({})),
        (9, reply({})),
        connection=8,
    )
    feed.frames(
        (3, error(-(2**31), 'line\n"two"')),
        *((4, reply(None)) for _ in range(38)),
        connection=-9,
    )
    replies = [
        (100 + delay, reply({"hash": "0xtimed"}))
        for delay in (29.999999, 30, 90, 90.000001)
    ]
    feed.frames(
        (100, announcement("0xtimed")), (100, announcement("0xtimed")), *replies
    )
    feed.frames((150, reply({"hash": "0xtimed", "blockHash": "0xb1"})), connection=2)
    feed.frames(
        *(
            (DAY + t, announcement("0xquiet"))
            for t in (9000, 9060, 9120.000001, 9970, 9970.000001, 10_000)
        )
    )


def _add_edge_case_messages(feed: Feed) -> None:
    prices = [
        hex(2**63 - 1),
        hex(2**63),
        "0x" + "0" * 40 + "1F",
        "0x",
        "0X1",
        "0x1\n",
        "12",
        12,
        None,
    ]
    values = [
        hex(2**120 - 1),
        hex(2**120),
        hex(2**64),
        "0x1",
        hex(ETHER // 20),
        " 0x1",
        "0x1g",
        ["0x1"],
    ]
    payloads = [
        None,
        b"",
        b" ",
        b"null",
        b'{"hash":"0xcut',
        json.dumps([make_transaction("0xlisted")]).encode(),
        {},
        *(
            make_transaction(tx_hash)
            for tx_hash in [None, 5, "5", "", "{}", {}, "0x" + "long" * 9]
        ),
        *(
            make_transaction(f"0xp{n}", gasPrice=price)
            for n, price in enumerate(prices)
        ),
        *(make_transaction(f"0xv{n}", value=value) for n, value in enumerate(values)),
        make_transaction(
            "0xtypes",
            sender=True,
            to={"z": 1, "a": [2]},
            input=1234,
            blockHash=7,
            nonce=3,
        ),
        make_transaction(
            "0xnulls", sender=None, to=None, input=None, blockHash=None, nonce=None
        ),
        make_transaction(
            "0xextra",
            sender="0xF1",
            gasprice="0x1",
            accessList=[],
            chainId="0x1",
            input="0xab",
        ),
    ]
    feed.messages(
        *((n * 0.6, payload) for n, payload in enumerate(payloads)), partition=5
    )


def _add_edge_case_snapshots(feed: Feed) -> None:
    entries = [
        ("12", "1.5e1"),
        (True, 1),
        (3, "NaN"),
        (" 4", 1),
        (5, None),
        ("1e999", 1),
        ("0x10", 1),
    ]
    entries += [(-2, 0), (30, 2)]
    mixed_table = json.dumps(
        [
            7,
            None,
            [],
            '{"gasprice":1,"expectedTime":1}',
            *json.loads(make_gas_table(*entries)),
        ]
    )
    valid_table = make_gas_table(
        (10, 30), (20, 12), (20, 10), (30, 5), (40, 2), (60, 0.5)
    )
    invalid_payloads = [
        None,
        None,
        "[]",
        valid_table[:-9],
        "<html>",
        '{"status":"denied"}',
        '[{"gasPrice":1,"expectedTime":1}]',
    ]
    feed.snapshots(
        *enumerate(invalid_payloads),
        (10, mixed_table),
        (10, valid_table),
        (11, valid_table),
        (3610, make_gas_table((7, 0.1), (7, 0.4))),
    )
    feed.snapshots(
        (DAY + 10, make_gas_table((1, 0.1), (2, 0.1), (3, 0.1))),
        (7200, make_gas_table((25, 3))),
    )
    feed.add(
        "gas_snapshots",
        [
            dict(
                snapshot_id=-3,
                fetched_at=at(30_000),
                payload=make_gas_table((1, 1), (50, 40)),
            )
        ],
    )


def _add_edge_case_transactions(feed: Feed) -> None:
    amounts = [
        hex(2**63 - 1),
        hex(2**63),
        hex(2**120 - 1),
        hex(2**120),
        "0x0",
        "0x",
        None,
    ]
    rows = [
        dict(
            tx_hash=f"0xq{n}",
            gas_price=amount,
            gas=amount,
            nonce=amount,
            tx_value=amount,
            block_hash="0xb1",
        )
        for n, amount in enumerate(amounts)
    ]
    feed.add("node_transactions", rows * 2)
    feed.known(
        ("0xtimed", 5, "0xb-unknown"),
        ("", 0, "0xb0"),
        ("0xquiet", 9, None),
        ("17", 2**63 // GWEI, "0xb3"),
    )


def _add_skewed_traffic(feed: Feed) -> None:
    """Add valid traffic with few distinct timestamps and prices, producing many ties and skewed keys."""
    rng = random.Random(1)
    block_times = [0, 60, 60, 600, 660, 3600, 4200, DAY, DAY + 600, DAY + 9600]
    blocks = [(f"0xb{n}", f"0xb{n - 1}", n, time) for n, time in enumerate(block_times)]
    feed.blocks(*blocks, *blocks[:3])

    def sample_timestamp() -> float:
        return rng.choice([0, 0, 3540, DAY - 60]) + rng.choice(
            [0, 0, 0.5, 59.999999, 60, 120, 180, 240.000001]
        )

    def sample_tx_hash() -> str:
        return rng.choice(["0x0", f"0x{rng.randrange(60)}", f"0x{rng.randrange(60)}"])

    def sample_gas_bid() -> dict:
        return dict(
            sender=rng.choice(["0xaa", "0xAA", "0xbb"]),
            gwei=rng.choice([0, 9, 10, 10, 20, 31, 250]),
        )

    feed.frames(
        *((sample_timestamp(), announcement(sample_tx_hash())) for _ in range(150))
    )
    results = (
        {"hash": sample_tx_hash(), "blockHash": rng.choice([None, "0xb1"])}
        for _ in range(80)
    )
    feed.frames(*((sample_timestamp(), reply(result)) for result in results))
    for partition in (0, 0, 1, 0):
        payloads = (
            make_transaction(
                sample_tx_hash(),
                nonce=rng.choice(["0x1", "0x01", "0x2"]),
                **sample_gas_bid(),
            )
            for _ in range(40)
        )
        feed.messages(
            *((sample_timestamp(), payload) for payload in payloads),
            partition=partition,
        )
    node_transactions = [
        dict(
            tx_hash=f"0x{n}",
            from_address=bid["sender"],
            gas_price=hex(bid["gwei"] * GWEI + n),
            tx_value=hex(n),
            nonce=hex(n // 3),
            block_hash=rng.choice(blocks)[0] if n < 40 and n % 7 != 3 else None,
        )
        for n, bid in enumerate(sample_gas_bid() for _ in range(56))
    ]
    feed.add("node_transactions", node_transactions + node_transactions[:1] * 25)
