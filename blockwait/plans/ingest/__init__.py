"""Ingest the node's RPC frames into the topic."""
