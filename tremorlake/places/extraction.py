"""Extract region and country from place descriptions using an LLM, with cached replies.

Model calls are by far the most expensive part of a build. Each distinct place is therefore sent once,
replies are persisted after each chunk, and later builds only query places with no cached reply.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.joins import lookup_join, filter_to_batch_keys
from tremorlake.operators.latest import latest_rows
from tremorlake.places.gazetteer import gazetteer
from tremorlake.places.replies import clean_replies
from tremorlake.scratch import materialize, materialize_counted, materialize_partitions
from tremorlake.sources.tables import Table
from tremorlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PROMPT = """\
Below is the description of where an earthquake happened. Answer with JSON only, in the form
{"response": {"region": ..., "country": ...}}.
"country" is the name of the country, or null if the text names none.
"region" is the town, province or area without the country, or null for open sea or a mere direction.

"""

# Sends a batch of prompts to a model and returns one reply per prompt, in order.
CompletionFn = Callable[[Sequence[str]], Sequence[str]]


class ModelUnavailableError(RuntimeError):
    """Raised when model calls fail for some places. All replies received so far have been persisted."""


@dataclass(frozen=True)
class Model:
    """An extraction backend. `ask` maps distinct `place` values to (place, reply, error) rows; reply is null on error.

    Replies from a heuristic model (`is_guess`) are never cached, so a better model can still be queried later.
    """

    name: str
    ask: Callable[[DataFrame], DataFrame]
    is_guess: bool = False


def hosted_model(
    name: str,
    client_factory: Callable[[], CompletionFn],
    *,
    connections: int = 8,
    prompts_per_call: int = 32,
    attempts: int = 4,
    first_pause_s: float = 1.0,
    max_failures_in_a_row: int = 3,
) -> Model:
    """Create a model backed by any completion client. `client_factory` runs once in each of `connections` tasks.

    Failed calls are retried with exponential backoff. Once retries are exhausted, the error is recorded for each
    place in the batch. After `max_failures_in_a_row` consecutive failed batches, a circuit breaker stops the task's
    calls. The task still completes, so replies already paid for are persisted before the error is raised.
    """
    prompt = PROMPT

    def call_with_retry(
        complete: CompletionFn, places: list[str], attempt: int = 1
    ) -> list[str]:
        try:
            return [
                reply
                for _, reply in zip(
                    places, complete([prompt + place for place in places]), strict=True
                )
            ]
        except Exception:
            if attempt == attempts:
                raise
        time.sleep(first_pause_s * 2 ** (attempt - 1))
        return call_with_retry(complete, places, attempt + 1)

    def query_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        complete, errors = client_factory(), []
        for pdf in batches:
            for start in range(0, len(pdf), prompts_per_call):
                places = pdf["place"].iloc[start : start + prompts_per_call].tolist()
                if len(errors) < max_failures_in_a_row:
                    try:
                        replies, errors = call_with_retry(complete, places), []
                    except Exception as error:
                        errors.append(repr(error))
                result = (
                    {"reply": None, "error": errors[-1]}
                    if errors
                    else {"reply": replies, "error": None}
                )
                yield pd.DataFrame({"place": places, **result})

    def query_model(places_df: DataFrame) -> DataFrame:
        repartitioned_df = places_df.repartition(connections, "place")
        return repartitioned_df.mapInPandas(
            query_partition, "place string, reply string, error string"
        )

    return Model(name, query_model)


def offline_model(countries_df: DataFrame) -> Model:
    """Create an offline fallback model that applies the gazetteer rules and replies in the service's format."""
    reply = F.to_json(F.struct(F.struct("region", "country").alias("response")))
    columns = ["place", reply.alias("reply"), F.lit(None).cast("string").alias("error")]
    return Model(
        "offline",
        lambda places_df: gazetteer(countries_df)(places_df).select(columns),
        is_guess=True,
    )


def open_reply_store(
    warehouse: Warehouse, archive_df: DataFrame | None = None
) -> Table:
    """Open the warehouse's reply cache table, seeded with the (place, reply) rows of `archive_df`."""
    seed_df = archive_df and archive_df.selectExpr(
        "place", "reply", "string(NULL) AS error", "'archive' AS answered_by"
    )
    schema = "place string, reply string, error string, answered_by string"
    return Table(
        warehouse.spark, warehouse.folder("staging", "place_replies"), schema, seed_df
    )


@dataclass(frozen=True)
class PlaceExtractor:
    """A `PlaceDescriber` that reads cached replies from `store` and queries `model` on cache misses.

    Multiple replies for a place are resolved to the most frequent answer. A lost task or interrupted job repeats
    at most its part of one chunk. Persistent call failures raise `ModelUnavailableError`, so a build never
    completes with unqueried places; the next build resumes where it stopped.
    """

    store: Table
    model: Model
    places_per_chunk: int = 20_000

    def __call__(self, places_df: DataFrame) -> DataFrame:
        places_df = materialize(places_df)
        answers_df = self._stored_answers(places_df)
        uncached_df = (
            places_df.select("place")
            .where("place IS NOT NULL")
            .join(answers_df, "place", "left_anti")
        )
        if self.model.is_guess:
            answers_df = answers_df.unionByName(
                _parse_answers(self._replies(uncached_df))
            )
        elif self._ask_and_store(uncached_df):
            answers_df = self._stored_answers(places_df)
        return lookup_join(places_df, answers_df, ["place"])

    def _stored_answers(self, places_df: DataFrame) -> DataFrame:
        return materialize(
            _majority_answers(
                filter_to_batch_keys(self.store.read(), places_df, ["place"])
            )
        )

    def _replies(self, places_df: DataFrame) -> DataFrame:
        return self.model.ask(places_df).withColumn(
            "answered_by", F.lit(self.model.name)
        )

    def _ask_and_store(self, places_df: DataFrame) -> int:
        """Query the model in chunks, persist the replies and return the number of places queried."""
        places_df, place_count = materialize_counted(places_df)
        num_chunks = max(1, math.ceil(place_count / self.places_per_chunk))
        for chunk_df in materialize_partitions(
            places_df, F.pmod(F.xxhash64("place"), F.lit(num_chunks))
        ).values():
            write_result = self.store.append(self._replies(chunk_df))
            stats_df = clean_replies(write_result.rows).agg(
                F.count("error"), F.max("error"), F.count_if("answered")
            )
            failed_count, sample_error, parsed_count = stats_df.first()
            if failed_count:
                raise ModelUnavailableError(
                    f"{self.model.name} failed for {failed_count} places: {sample_error}"
                )
            if parsed_count < write_result.count:
                logger.warning(
                    "%s gave %d unreadable replies.",
                    self.model.name,
                    write_result.count - parsed_count,
                )
        return place_count


def archive_extractor(
    warehouse: Warehouse, archive_df: DataFrame, model: Model | None = None
) -> PlaceExtractor:
    """Create an extractor seeded with archived replies. Defaults to an offline model using the archive's countries."""
    countries_df = (
        clean_replies(archive_df)
        .where("country != ''")
        .selectExpr("country AS country_name")
    )
    return PlaceExtractor(
        open_reply_store(warehouse, archive_df), model or offline_model(countries_df)
    )


def _parse_answers(replies_df: DataFrame) -> DataFrame:
    parsed_df = clean_replies(replies_df.where("place IS NOT NULL")).where("answered")
    return parsed_df.selectExpr(
        "place", "region", "country", "1L AS votes", "answered_by"
    )


def _majority_answers(replies_df: DataFrame) -> DataFrame:
    votes_df = (
        _parse_answers(replies_df)
        .groupBy("place", "region", "country")
        .agg(F.sum("votes").alias("votes"), F.min("answered_by").alias("answered_by"))
    )
    return latest_rows(votes_df, ["place"], ["votes", "country", "region"])
