"""Builders for small test archives. All hashes, addresses, frames and malformed text in the tests are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blockwait.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)
GWEI = 10**9
ETHER = 10**18


def arrow_schema(table: str) -> pa.Schema:
    types = {
        "bigint": pa.int64(),
        "string": pa.string(),
        "binary": pa.binary(),
        "timestamp": pa.timestamp("us", "UTC"),
    }
    return pa.schema(
        (name, types[data_type])
        for name, data_type in map(str.split, TABLE_SCHEMAS[table].split(", "))
    )


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def announcement(tx_hash) -> str:
    params = {"subscription": "0x5ab", "result": tx_hash}
    return json.dumps(
        {"jsonrpc": "2.0", "method": "eth_subscription", "params": params},
        separators=(",", ":"),
    )


def reply(result) -> str:
    return json.dumps(
        {"jsonrpc": "2.0", "id": 1, "result": result}, separators=(",", ":")
    )


def error(code=-32000, message="refused") -> str:
    return json.dumps(
        {"jsonrpc": "2.0", "id": 1, "error": {"code": code, "message": message}}
    )


def make_transaction(
    tx_hash, gwei: int = 20, wei: int = ETHER, sender="0xf1", **fields
) -> dict:
    return {
        "hash": tx_hash,
        "from": sender,
        "to": "0xe1",
        "gasPrice": hex(gwei * GWEI),
        "value": hex(wei),
        **fields,
    }


def make_gas_table(*entries) -> str:
    return json.dumps(
        [{"gasprice": price, "expectedTime": time} for price, time in entries]
    )


class Feed:
    """A test archive that writes one Parquet file per call. Times are seconds after ``START``; IDs auto-increment."""

    def __init__(self, root: Path):
        self.path = str(root)
        self._root = root
        self._files = itertools.count()
        self._ids = {table: itertools.count(1) for table in TABLE_SCHEMAS}
        for table in TABLE_SCHEMAS:
            (root / f"{table}.parquet").mkdir(parents=True)

    def add(self, table: str, rows: list[dict]) -> None:
        target_path = (
            self._root / f"{table}.parquet" / f"part-{next(self._files):04d}.parquet"
        )
        staging_path = target_path.with_name(f"_{target_path.name}")
        pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), staging_path)
        staging_path.rename(target_path)

    def frames(self, *events: tuple[float, str | None], connection: int = 1) -> None:
        ids = self._ids["rpc_frames"]
        rows = [
            dict(
                frame_id=next(ids),
                connection_id=connection,
                received_at=at(t),
                frame=text,
            )
            for t, text in events
        ]
        self.add("rpc_frames", rows)

    def messages(
        self, *events: tuple[float, dict | bytes | None], partition: int = 0
    ) -> None:
        offsets = self._ids["topic_messages"]
        rows = [
            dict(
                topic_partition=partition,
                msg_offset=next(offsets),
                sent_at=at(t),
                msg_value=json.dumps(body).encode() if isinstance(body, dict) else body,
            )
            for t, body in events
        ]
        self.add("topic_messages", rows)

    def snapshots(self, *events: tuple[float, str | None]) -> None:
        ids = self._ids["gas_snapshots"]
        self.add(
            "gas_snapshots",
            [
                dict(snapshot_id=next(ids), fetched_at=at(t), payload=text)
                for t, text in events
            ],
        )

    def known(self, *transactions: tuple[str, int, str | None]) -> None:
        """Add node transactions from (hash, gas price in gwei, block hash) tuples."""
        rows = [
            dict(
                tx_hash=tx_hash,
                gas_price=hex(gwei * GWEI),
                tx_value="0x1",
                from_address="0xf1",
                block_hash=block,
            )
            for tx_hash, gwei, block in transactions
        ]
        self.add("node_transactions", rows)

    def blocks(self, *blocks: tuple[str, str, int, float]) -> None:
        """Add blocks from (hash, parent hash, block number, time) tuples."""
        rows = [
            dict(block_hash=b, parent_hash=parent, block_number=n, mined_at=at(t))
            for b, parent, n, t in blocks
        ]
        self.add("block_heads", rows)
