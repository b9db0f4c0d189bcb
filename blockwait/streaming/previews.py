"""Console previews of each batch: a few truncated messages and a larger sample of full predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from blockwait.operators.messages import POSITION_COLUMNS, SEND_ORDER
from blockwait.session import built_once
from blockwait.sources.folders import BatchTable
from blockwait.streaming.job import Job

RAW_PREVIEW_ROWS = 20
SCORED_PREVIEW_ROWS = 100
_CELL_WIDTH = 20


def truncate_cell(text: Column) -> Column:
    """Truncate text that exceeds the cell width, ending it with an ellipsis."""
    truncated = concat(substring(text, 1, _CELL_WIDTH - 3), lit("..."))
    return when(length(text) > _CELL_WIDTH, truncated).otherwise(text)


@built_once
def raw_line() -> Column:
    """Format the raw values of a decoded message's five scoring fields as truncated, pipe-delimited cells."""
    columns = ("from_address", "gas_price", "tx_hash", "to_address", "tx_value")
    return concat_ws(
        "|", *(truncate_cell(coalesce(column, lit("null"))) for column in columns)
    )


def get_preview_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the first ``SCORED_PREVIEW_ROWS`` rows in send order, with a 1-based ``line_number``."""
    first_rows = df.orderBy(*SEND_ORDER).limit(SCORED_PREVIEW_ROWS)
    lines = first_rows.select(
        posexplode(sort_array(collect_list(struct(*SEND_ORDER, *columns))))
    )
    return lines.selectExpr("pos + 1 as line_number", "col.*")


class Previews:
    """Prints a scoring job's batch previews and persists them in the job directory."""

    _SCHEMA = "line_number int, topic_partition bigint, msg_offset bigint, raw_line string, document string"

    def __init__(self, job: Job):
        self._shown = BatchTable(job.folder / "previews", self._SCHEMA)

    def show(self, valid_messages: DataFrame, label: str) -> None:
        """Persist and print a preview of a batch with ``raw_line`` and ``document`` columns."""
        lines = get_preview_rows(
            valid_messages, "raw_line", to_json("document").alias("document")
        )
        raw_preview = when(col("line_number") <= RAW_PREVIEW_ROWS, col("raw_line"))
        self._shown.append(lines.withColumn("raw_line", raw_preview), label)
        preview = self._shown.read([label]).orderBy("line_number")
        for column in ("raw_line", "document"):
            preview.select(*POSITION_COLUMNS, column).dropna().show(
                SCORED_PREVIEW_ROWS, truncate=False
            )

    def read(self) -> DataFrame:
        """Return all previewed messages. ``raw_line`` is null if only the document was shown."""
        return self._shown.read()
