"""JSON-RPC lookups against a live node, run on the executors."""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from blockwait.session import runs_on_executors
from blockwait.sources.schemas import RPC_FRAMES_SCHEMA

_TIMEOUT_SECONDS = 10


@runs_on_executors
def post_json(url: str, body: str) -> str:
    """POST a JSON request and return the response body as text."""
    request = urllib.request.Request(
        url, body.encode(), {"Content-Type": "application/json"}
    )
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveNode:
    """Client for a node's HTTP endpoint. Lookups are read-only, so task retries are safe."""

    url: str
    calls_per_task: int = 8
    pauses_seconds: tuple[float, ...] = (0.5, 2.0, 8.0)
    send: Callable[[str, str], str] = post_json

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError("The node's address must begin with http:// or https://.")

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Send each row's ``request``, and return the responses as frames with the IDs of their announcements."""
        request_frames = requests.select(
            "frame_id",
            "connection_id",
            current_timestamp().alias("received_at"),
            col("request").alias("frame"),
        )
        return request_frames.mapInPandas(
            lambda batches: self._answer_all(batches), RPC_FRAMES_SCHEMA
        )

    def _answer_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            for batch in batches:
                yield batch.assign(frame=list(pool.map(self._answer, batch["frame"])))

    def _answer(self, request: str) -> str:
        for retry_delay in self.pauses_seconds:
            try:
                return self.send(self.url, request)
            except OSError:
                time.sleep(retry_delay)
        return self.send(self.url, request)
