"""Schemas for all datasets that the jobs read."""

RPC_FRAMES_SCHEMA = (
    "frame_id bigint, connection_id bigint, received_at timestamp, frame string"
)

# Frames in the landing zone. Frames without received_date can also be read with this schema.
LANDED_FRAMES_SCHEMA = f"{RPC_FRAMES_SCHEMA}, received_date date"

TOPIC_MESSAGES_SCHEMA = "topic_partition bigint, msg_offset bigint, sent_at timestamp, msg_key binary, msg_value binary"

GAS_SNAPSHOTS_SCHEMA = "snapshot_id bigint, fetched_at timestamp, payload string"

BLOCK_HEADS_SCHEMA = (
    "block_hash string, parent_hash string, block_number bigint, mined_at timestamp, "
    "miner string, gas_used bigint, gas_limit bigint"
)

# Maps column names to the fields of a JSON-RPC transaction object.
TRANSACTION_FIELDS = {
    "tx_hash": "hash",
    "from_address": "from",
    "to_address": "to",
    "tx_value": "value",
    "gas_price": "gasPrice",
    "gas": "gas",
    "nonce": "nonce",
    "tx_input": "input",
    "block_hash": "blockHash",
    "block_number": "blockNumber",
    "transaction_index": "transactionIndex",
    "sig_v": "v",
    "sig_r": "r",
    "sig_s": "s",
}

NODE_TRANSACTIONS_SCHEMA = ", ".join(
    f"{column} string" for column in TRANSACTION_FIELDS
)

TABLE_SCHEMAS = {
    "rpc_frames": RPC_FRAMES_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "node_transactions": NODE_TRANSACTIONS_SCHEMA,
    "gas_snapshots": GAS_SNAPSHOTS_SCHEMA,
    "block_heads": BLOCK_HEADS_SCHEMA,
}

# Document schema for the prediction index.
DOCUMENT_SCHEMA = (
    "`from` string, `to` string, hash string, value double, "
    "gas_price struct<type:int,values:array<double>>, expected_time double, timestamp string"
)

# Row schema for the index that stores each transaction's latest message.
LATEST_BY_HASH_SCHEMA = (
    "tx_hash string, first_sent_at timestamp, last_sent_at timestamp, messages bigint, "
    "topic_partition bigint, msg_offset bigint, ether double, gwei double, expected_time double"
)
