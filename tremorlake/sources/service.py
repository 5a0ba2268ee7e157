"""Client for fetching the feed from a live FDSN-compliant event web service."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.times import (
    DAY_MS,
    epoch_ms_to_timestamp,
    to_epoch_ms,
    utc_now,
)
from tremorlake.scratch import materialize

TIMEOUT_S = 120
# FDSN services return this status when no events match the query.
HTTP_NO_CONTENT = 204

# Requests a URL and returns (status code, text). The status is None if no response was received.
HttpGet = Callable[[str], tuple[int | None, str]]


def http_client(timeout_s: float = TIMEOUT_S) -> HttpGet:
    """Create an HTTP GET function that returns HTTP and network errors instead of raising them."""

    def get(url: str) -> tuple[int | None, str]:
        try:
            with urlopen(url, timeout=timeout_s) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except OSError as error:
            return None, str(error)

    return get


@dataclass(frozen=True)
class EventService:
    """Client for the query endpoint. Long time ranges are split into slices and fetched by `connections` tasks."""

    url: str
    slice_ms: int = 7 * DAY_MS
    connections: int = 4
    get: HttpGet = field(default_factory=http_client)

    def requests(
        self, spark: SparkSession, start_ms: int, now_ms: int, min_magnitude: float
    ) -> DataFrame:
        """Build one request `url` per time slice. Both bounds are inclusive, and the last slice is open-ended."""
        num_slices = max(0, now_ms - start_ms) // self.slice_ms + 1
        slice_start_ms = start_ms + F.col("id") * self.slice_ms
        url = F.concat_ws(
            "&",
            F.lit(f"{self.url}?format=geojson&minmagnitude={min_magnitude}"),
            _format_time_parameter("starttime", slice_start_ms),
            F.when(
                F.col("id") < num_slices - 1,
                _format_time_parameter("endtime", slice_start_ms + self.slice_ms - 1),
            ),
        )
        return spark.range(
            num_slices, numPartitions=min(num_slices, self.connections)
        ).select(url.alias("url"))

    def fetch(
        self, spark: SparkSession, start_ms: int, min_magnitude: float
    ) -> DataFrame:
        """Fetch responses for all events from `start_ms` onward, materializing them to avoid repeating requests."""
        get = self.get

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for url in pdf["url"]:
                    yield pd.DataFrame(
                        [(url, *get(url))], columns=["url", "http_status", "body"]
                    )

        requests_df = self.requests(
            spark, start_ms, to_epoch_ms(datetime.now(UTC)), min_magnitude
        )
        return materialize(
            requests_df.mapInPandas(
                fetch_partition, "url string, http_status int, body string"
            ).select(
                F.xxhash64("url", utc_now()).alias("response_id"),
                utc_now().alias("fetched_at"),
                "http_status",
                F.when(F.col("http_status") == HTTP_NO_CONTENT, "{}")
                .otherwise(F.col("body"))
                .alias("body"),
            )
        )


def _format_time_parameter(name: str, epoch_ms: Column) -> Column:
    return F.concat(
        F.lit(f"{name}="),
        F.translate(epoch_ms_to_timestamp(epoch_ms).cast("string"), " ", "T"),
    )
