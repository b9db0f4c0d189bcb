"""Training job that fits the wait model on stored gas-price snapshots and saves it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, transform, when

from blockwait.models import mllib
from blockwait.models.wait_model import ModelStore, evaluate, fit
from blockwait.operators.gas_tables import (
    explode_entries,
    health,
    is_usable,
    training_entries,
    with_elements,
)
from blockwait.operators.parsing import with_computed_once
from blockwait.session import materialize
from blockwait.sources.folders import BatchTable, generate_batch_label
from blockwait.sources.schemas import GAS_SNAPSHOTS_SCHEMA
from blockwait.sources.storage import Location

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = (
    f"{GAS_SNAPSHOTS_SCHEMA}, health string, unusable_positions array<int>"
)
_PREVIEW_ROWS = 100


class MalformedSnapshotError(ValueError):
    """Raised in strict mode when a snapshot has an unusable payload or element."""


def set_aside(model_dir: Location) -> BatchTable:
    """Return the quarantine table of fully or partly unusable snapshots and their unusable element positions."""
    return BatchTable(model_dir / "set_aside", _QUARANTINE_SCHEMA)


def train(
    snapshots: DataFrame,
    model_dir: Location,
    strict: bool = False,
    preview: bool = False,
) -> DataFrame:
    """Fit the wait model on all usable entries, save it as a new version in ``model_dir`` and return its metrics.

    Raises :class:`NoTrainingDataError` if there are no usable entries, and :class:`MalformedSnapshotError` if
    ``strict`` is set and any snapshot was quarantined. With ``preview``, the first entries are printed.
    """
    unusable_positions = transform(
        "elements", lambda element, position: when(~is_usable(element), position)
    )
    parsed = materialize(
        with_computed_once(with_elements(snapshots), "health", health()).select(
            "snapshot_id",
            "fetched_at",
            "health",
            when(col("health") != "ok", col("payload")).alias("payload"),
            array_compact(unusable_positions).alias("unusable_positions"),
            F.filter("elements", is_usable).alias("entries"),
        )
    )
    label = generate_batch_label()
    set_aside(model_dir).append(parsed.where(col("health") != "ok"), label)
    if strict and (malformed_count := set_aside(model_dir).read([label]).count()):
        raise MalformedSnapshotError(
            f"{malformed_count} gas-price table(s) can't be used in full; see {set_aside(model_dir).location}."
        )
    entries = explode_entries(parsed.select("entries"))
    if preview:
        entries.show(_PREVIEW_ROWS, truncate=False)
    model = fit(entries)
    ModelStore(model_dir).save(model, label)
    log.info("Saved %s as version %s in %s", model, label, model_dir)
    return evaluate(model, entries)


def train_with_mllib(snapshots: DataFrame, model_dir: Location) -> DataFrame:
    """Fit the wait model with MLlib's solver, save it in ``model_dir`` as an MLlib pipeline and return its metrics."""
    entries = materialize(
        training_entries(snapshots).select("gasprice", "expected_time")
    )
    model = mllib.fit(entries)
    mllib.save(model, model_dir)
    return mllib.evaluate(model, entries)
