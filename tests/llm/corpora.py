"""Builders for small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally. Every test corpus includes them to catch name collisions.
CLASHING_COLUMNS = (
    "version row _place _slice _word _bits block bucket digest length size label weight shard slot line kept score "
    "group cell spans position source_key"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "x",
    "two words",
    "naïve 😀 中文 \u00a0 \x00 \x1c end",
    "a" * 200,
    "\n\nend\n",
]

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang, source])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_columns = {name: lit("extra") for name in [*CLASHING_COLUMNS, "dotted.name"]}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Documents numbered from 0, and a row without an id that every operator must leave out."""
    return make_documents_df(spark, [*enumerate(texts), (None, "a row without an id")])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate lines of random synthetic words with few repeats."""
    syllables = "an be co di é fu ga hi jo ku la me ni ö pa qui ro sa te vu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ".\n"], [20, 1])[0] for word in words
    ).strip()


def perturb_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
