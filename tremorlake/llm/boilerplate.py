"""Extract the main text of web pages by removing boilerplate that repeats across a host's pages.

A host's pages are concatenated into one token stream, and a suffix array finds the long n-grams shared by distinct
pages. A large host is split into partitions of bounded size. Their suffix arrays generate every candidate n-gram
that could be frequent host-wide, and a second pass counts the candidates over all of the host's pages (as in
Savasere et al., 1995). The result is therefore independent of the partitioning.

Repetition alone would keep an advert that appears once on a small host, and would drop an article shared by two
pages, so markup features are used as well: see `_PageFeatures.main_blocks`.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tremorlake.llm.arrays import (
    find_in_sorted,
    hash_rows,
    hash_windows,
    sizes_to_offsets,
    runs,
    batch_slices,
)
from tremorlake.llm.html_blocks import (
    ARTICLE,
    BOX,
    FURNITURE,
    LINKS,
    TITLE,
    split_blocks,
)
from tremorlake.llm.text import SLICE_BYTES, TokenizedTexts, make_text_udf
from tremorlake.llm.url_filter import host_labels
from tremorlake.operators.joins import lookup_join
from tremorlake.scratch import materialize
from tremorlake.session import get_shuffle_partitions

# Target HTML size of one host partition. A task needs up to twenty times as much memory.
PARTITION_BYTES = 6 << 20

_ROW_BYTES = 256
_PARSED_SCHEMA = "struct<blocks: binary, flags: array<tinyint>, paths: array<int>, containers: array<int>>"
_COUNTS_SCHEMA = "host string, run long, pages long"
_PARTITION_KEY = ["host", "part"]


@dataclass(frozen=True)
class RepetitionRule:
    """Boilerplate thresholds: frequent n-grams of length `run_tokens` must cover `coverage` of a block's tokens.

    Outside the article, frequent means on at least two pages and `min_share` of the host's pages. Inside it, where
    quotations and reprints also repeat, it means at least `template_pages` pages and more than `template_share`.
    """

    run_tokens: int = 8
    coverage: float = 0.7
    min_share: float = 0.01
    template_pages: int = 5
    template_share: float = 0.5


class _TokenStream:
    """The distinct pages of a host partition as one token stream, with a separator token after each block."""

    def __init__(self, part: pa.Table):
        _, distinct_rows, self.page_of_row = np.unique(
            part["page"].to_numpy(), return_index=True, return_inverse=True
        )
        page_blocks = [
            zlib.decompress(blocks).decode().split("\n")[:-1]
            for blocks in part["blocks"].take(distinct_rows).to_pylist()
        ]
        self.first_block = sizes_to_offsets([len(blocks) for blocks in page_blocks])
        self.texts = [text for blocks in page_blocks for text in blocks]
        tokens = [np.zeros(0, np.uint64)]
        sizes = [np.zeros(0, np.int64)]
        self.lengths = np.array([len(text) for text in self.texts], np.int64)
        for batch in batch_slices(self.lengths, SLICE_BYTES):
            tokenized = TokenizedTexts(self.texts[batch])
            tokens.append(np.insert(tokenized.hashes, tokenized.first[1:], 0))
            sizes.append(np.diff(tokenized.first) + 1)
        self.tokens = np.concatenate(tokens)
        self.first_token = sizes_to_offsets(np.concatenate(sizes))
        self.pages = len(page_blocks)
        self.page = np.repeat(
            np.arange(self.pages), np.diff(self.first_token[self.first_block])
        )

    def within_page(self, starts: np.ndarray, length: int) -> np.ndarray:
        last = starts + length - 1
        return (last < len(self.page)) & (
            self.page[starts] == self.page.take(last, mode="clip")
        )

    def occurrences(
        self, sorted_hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each matching n-gram and its index in `sorted_hashes`."""
        starts, ngram_indices = find_in_sorted(
            hash_windows(self.tokens, length).view(np.int64), sorted_hashes
        )
        in_page = self.within_page(starts, length)
        return starts[in_page], ngram_indices[in_page]

    def distinct_pages(
        self, starts: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Count the distinct pages in each group of token positions."""
        pairs = np.sort(group_ids * self.pages + self.page[starts])
        return np.bincount(pairs[runs(pairs)[0]] // self.pages, minlength=num_groups)

    def covered_share(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the fraction of each block's tokens covered by the n-grams that begin at `starts`."""
        num_bins = len(self.tokens) + 1
        overlap_counts = np.cumsum(
            np.bincount(starts, minlength=num_bins)
            - np.bincount(starts + length, minlength=num_bins)
        )
        return np.diff(
            sizes_to_offsets(overlap_counts[:-1] > 0)[self.first_token]
        ) / np.diff(self.first_token)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first `depth` tokens, and their ranks. Equal prefixes share a rank.

    Uses prefix doubling (Manber and Myers, 1993), re-sorting only the suffixes that are still tied.
    """
    order = np.arange(len(tokens))
    rank = np.zeros(len(tokens) + depth, np.int64)
    prefix_len = 0
    tied, keys = order.copy(), tokens
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        starts, sizes = runs(keys[key_order])
        rank[order[tied]] = np.repeat(tied[starts] + 1, sizes)
        prefix_len = min(depth, 2 * prefix_len or 1)
        tied = tied[np.repeat(sizes > 1, sizes) & (prefix_len < depth)]
        keys = (
            rank[order[tied]] * (len(tokens) + 1)
            + rank[order[tied] + min(prefix_len, depth - prefix_len)]
        )
    return order, rank[order]


def _find_candidate_ngrams(part: pa.Table, rule: RepetitionRule) -> pa.Table:
    """Return (host, run, pages) for the n-grams found on at least `min_share / 2` of the partition's pages.

    The counts omitted across all partitions then total less than half of a frequent n-gram's minimum page count.
    """
    stream = _TokenStream(part)
    starts, ranks = suffix_array(stream.tokens, rule.run_tokens)
    in_page = stream.within_page(starts, rule.run_tokens)
    starts, (group_starts, group_sizes) = starts[in_page], runs(ranks[in_page])
    page_counts = stream.distinct_pages(
        starts, np.repeat(np.arange(len(group_starts)), group_sizes), len(group_starts)
    )
    is_whole_host = part["parts"][0].as_py() == 1
    is_candidate = page_counts >= max(
        1 + is_whole_host, rule.min_share / 2 * stream.pages
    )
    hashes = hash_rows(
        stream.tokens[starts[group_starts[is_candidate]] + offset]
        for offset in range(rule.run_tokens)
    )
    return _build_counts_table(part, hashes.view(np.int64), page_counts[is_candidate])


def _count_candidate_ngrams(
    part: pa.Table, candidates: pa.Table, rule: RepetitionRule
) -> pa.Table:
    stream = _TokenStream(part if len(candidates) else part[:0])
    sorted_hashes = np.sort(candidates["run"].to_numpy())
    page_counts = stream.distinct_pages(
        *stream.occurrences(sorted_hashes, rule.run_tokens), len(sorted_hashes)
    )
    return _build_counts_table(
        part, sorted_hashes[page_counts > 0], page_counts[page_counts > 0]
    )


def _build_counts_table(
    part: pa.Table, hashes: np.ndarray, page_counts: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "host": part["host"].take(np.zeros(len(hashes), np.intp)),
            "run": hashes,
            "pages": page_counts,
        }
    )


@dataclass(frozen=True)
class _PageFeatures:
    """Per-block features: markup, text length, and whether repeated or template n-grams cover the block."""

    flags: np.ndarray
    paths: np.ndarray
    containers: np.ndarray
    lengths: np.ndarray
    repeated: np.ndarray
    templated: np.ndarray

    def main_blocks(self) -> np.ndarray:
        """Return a mask of the article's unique blocks, plus repeated blocks with matching markup (quotations).

        Excludes the host's template, link blocks and blocks that the markup identifies as boilerplate.
        """
        has_article_markup = self._has(ARTICLE).any()
        is_candidate = ~self._has(FURNITURE | LINKS) & (
            self._has(ARTICLE) | ~has_article_markup
        )
        # If every candidate block appears on most pages, treat the text as a reprint rather than a template.
        if (is_candidate & ~self.templated).any():
            is_candidate &= ~self.templated
        is_unique = is_candidate & ~self.repeated
        # A reprint has almost no unique text, so fall back to all candidate blocks.
        if 10 * self.lengths[is_unique].sum() < self.lengths[is_candidate].sum():
            is_unique = is_candidate
        if not is_unique.any():
            return is_unique
        in_article = (
            is_unique if has_article_markup else is_unique & self._article(is_unique)
        )
        matches_markup = self._like(in_article, self.containers) & (
            ~self._has(BOX) | self._like(in_article, self.paths)
        )
        return in_article | is_candidate & (
            matches_markup | has_article_markup & self._has(TITLE)
        )

    def _article(self, is_unique: np.ndarray) -> np.ndarray:
        """Infer an unmarked article's span: from the title through the first container with substantial unique text.

        Reader comments and teasers are also unique, but appear later and in many small containers.
        """
        container_lengths = np.bincount(self.containers, self.lengths * is_unique)[
            self.containers
        ]
        in_main_container = (
            self.containers
            == self.containers[
                np.argmax(3 * container_lengths >= container_lengths.max())
            ]
        )
        body_indices = np.flatnonzero(
            is_unique & self._like(is_unique & in_main_container, self.paths)
        )
        if 4 * self.lengths[body_indices].sum() < self.lengths[is_unique].sum():
            return is_unique
        title_indices = np.flatnonzero(
            (is_unique & self._has(TITLE))[: body_indices[0]]
        )
        positions = np.arange(len(is_unique))
        return (
            positions >= (title_indices[-1] if len(title_indices) else body_indices[0])
        ) & (positions <= body_indices[-1])

    def _has(self, bitmask: int) -> np.ndarray:
        return self.flags & bitmask != 0

    @staticmethod
    def _like(is_selected: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks that share a group ID with any selected block."""
        return np.bincount(group_ids, is_selected)[group_ids] > 0


def _extract_partition(
    part: pa.Table, frequent_ngrams: pa.Table, rule: RepetitionRule
) -> pa.Table:
    stream = _TokenStream(part)
    frequent_ngrams = frequent_ngrams.sort_by("run")
    page_counts = frequent_ngrams["pages"].to_numpy()
    total_pages = frequent_ngrams["all_pages"].to_numpy()
    is_template = (page_counts >= rule.template_pages) & (
        page_counts > rule.template_share * total_pages
    )
    starts, ngram_indices = stream.occurrences(
        frequent_ngrams["run"].to_numpy(), rule.run_tokens
    )
    repeated = stream.covered_share(starts, rule.run_tokens) >= rule.coverage
    templated = (
        stream.covered_share(starts[is_template[ngram_indices]], rule.run_tokens)
        >= rule.coverage
    )
    texts, repeated_counts = [], []
    for page_index, *markup in zip(
        stream.page_of_row,
        part["flags"],
        part["paths"],
        part["containers"],
        strict=True,
    ):
        span = slice(*stream.first_block[page_index : page_index + 2])
        page = _PageFeatures(
            *[feature.values.to_numpy() for feature in markup],
            stream.lengths[span],
            repeated[span],
            templated[span],
        )
        main_indices = np.flatnonzero(page.main_blocks())
        texts.append(
            "\n\n".join(
                stream.texts[block] for block in (span.start + main_indices).tolist()
            )
        )
        repeated_counts.append(repeated[span].sum())
    result_columns = {
        "text": pa.array(texts, pa.string()),
        "repeated_blocks": pa.array(repeated_counts, pa.int64()),
    }
    return pa.table({"page_id": part["page_id"], "url": part["url"], **result_columns})


def _parse_pages(htmls: list[str]) -> list[tuple]:
    """Parse each page into newline-delimited text blocks (compressed for the shuffle) and their markup features."""
    return [
        (
            zlib.compress("\n".join([*page.texts, ""]).encode(), 1),
            page.flags,
            page.paths,
            page.containers,
        )
        for page in map(split_blocks, htmls)
    ]


def extract_main_text(
    pages: DataFrame,
    rule: RepetitionRule = RepetitionRule(),
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Remove boilerplate from each (page_id, url, html) row and return (page_id, url, text, repeated_blocks).

    `text` holds the retained blocks in page order, separated by two newlines; `repeated_blocks` counts the page's
    blocks shared with other pages of the host. Null or empty HTML yields empty text. A page whose URL is null or has
    no host is processed in isolation. Duplicate rows each get a result, and pages with identical HTML count as one.
    Pages are never truncated, empty input yields no rows, and extra columns are ignored.
    """
    page_hash = F.xxhash64("html")
    host = F.coalesce(
        F.nullif(F.array_join(host_labels("url"), "."), F.lit("")),
        F.concat(F.lit("/"), F.hex(page_hash)),
    )
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        host.alias("host"),
        page_hash.alias("page"),
    )
    num_partitions = F.ceil(
        F.sum(F.zeroifnull(F.octet_length("html")) + _ROW_BYTES) / part_bytes
    )
    host_stats = materialize(
        keyed_pages.groupBy("host").agg(
            num_partitions.alias("parts"), F.count_distinct("page").alias("all_pages")
        )
    )
    # All three passes reuse this shuffle, so each page is parsed only once.
    grouped_pages = (
        lookup_join(
            keyed_pages,
            materialize(host_stats.where("parts > 1").select("host", "parts")),
            ["host"],
        )
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumns(
            {
                "part": F.pmod("page", "parts"),
                "parsed": make_text_udf(_parse_pages, _PARSED_SCHEMA)("html"),
            }
        )
        .select("page_id", "url", "page", "parts", *_PARTITION_KEY, "parsed.*")
        .repartition(get_shuffle_partitions(pages.sparkSession), *_PARTITION_KEY)
        .groupBy(*_PARTITION_KEY)
    )

    def find_candidates(part: pa.Table) -> pa.Table:
        return _find_candidate_ngrams(part, rule)

    def count_candidates(part: pa.Table, candidates: pa.Table) -> pa.Table:
        return _count_candidate_ngrams(part, candidates, rule)

    def extract_text(part: pa.Table, frequent_ngrams: pa.Table) -> pa.Table:
        return _extract_partition(part, frequent_ngrams, rule)

    def replicate_frequent_ngrams(counts: DataFrame, min_support: float) -> GroupedData:
        """Copy n-grams with 2+ pages and `min_support` to each host partition: at most 1 / min_support pages' worth."""
        return (
            lookup_join(
                counts.groupBy("host", "run").agg(F.sum("pages").alias("pages")),
                host_stats,
                ["host"],
                "inner",
            )
            .where(
                F.col("pages") >= F.greatest(F.lit(2), min_support * F.col("all_pages"))
            )
            .withColumn(
                "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
            )
            .groupBy(*_PARTITION_KEY)
        )

    candidates = replicate_frequent_ngrams(
        grouped_pages.applyInArrow(find_candidates, _COUNTS_SCHEMA), rule.min_share / 2
    )
    frequent_ngrams = replicate_frequent_ngrams(
        grouped_pages.cogroup(candidates).applyInArrow(
            count_candidates, _COUNTS_SCHEMA
        ),
        rule.min_share,
    )
    return grouped_pages.cogroup(frequent_ngrams).applyInArrow(
        extract_text, "page_id long, url string, text string, repeated_blocks long"
    )
