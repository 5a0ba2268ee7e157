"""Incremental refresh of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.models.marts import MARTS
from tremorlake.models.presentation import read_mart
from tremorlake.models.refresh import refresh_marts
from tremorlake.operators.joins import union_all
from tremorlake.places.gazetteer import PlaceDescriber
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming.jobs import Batch, StreamJob
from tremorlake.streaming.ranges import make_range_writer

# Approximate on-disk size of a raw row.
_ESTIMATED_ROW_BYTES = 128


def build_marts_refresh_job(
    warehouse: Warehouse, magnitude_types_df: DataFrame, place_describer: PlaceDescriber
) -> StreamJob:
    """Build a job that incrementally refreshes existing marts with each load appended to the main table.

    The checkpoint tracks processed loads, so none are missed after an interruption. The job's result
    is the row count of each mart.
    """

    def refresh_batch(batch: Batch) -> None:
        # The first batch may contain pre-existing history, where an event's revisions can span several loads.
        refresh_marts(
            warehouse,
            batch.rows,
            magnitude_types_df,
            place_describer,
            whole_events=batch.number > 0,
        )

    def count_mart_rows() -> DataFrame:
        return union_all(
            read_mart(warehouse, name).select(
                F.lit(name).alias("mart"), F.count("*").alias("row_count")
            )
            for name in MARTS
        )

    # All rows of an event arrive in one load. Bound batches by load time, since a file limit could split a load.
    loads_df, folder = warehouse.main.follow(
        warehouse.folder("admin", "marts_stream"), bounded=False
    )
    return StreamJob(
        loads_df,
        folder,
        make_range_writer(
            refresh_batch,
            F.unix_millis(LOAD_TIME_COLUMN),
            F.lit(_ESTIMATED_ROW_BYTES),
            folder,
        ),
        count_mart_rows,
    )
