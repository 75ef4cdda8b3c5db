"""Main-text extraction as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, using weights learned from labelled pages. A
linear scan finds the contiguous token span with the highest sum, and its blocks are extracted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import require_columns
from cohortsmith.llm.html_tokens import (
    FURNITURE,
    INLINE_TAGS,
    INSIDE,
    LINK_WORDS,
    OUTSIDE,
    UNMARKED,
    WORDS,
    Token,
    extract_block_texts,
    tokenize,
)
from cohortsmith.llm.tasks import (
    add_batch_columns,
    map_batches,
    iter_text_slices,
    to_utf8_bytes,
)

# Elements that structure body text, as opposed to those that lay out a page.
PROSE_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 p pre".split())
LIST_AND_TABLE_TAGS = frozenset(
    "dd dl dt figcaption figure li ol tbody td th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article body center div head hr html main section table".split()
)
_KNOWN_TAGS = INLINE_TAGS | PROSE_TAGS | LIST_AND_TABLE_TAGS | LAYOUT_TAGS
_KNOWN_KINDS = {
    WORDS,
    LINK_WORDS,
    FURNITURE,
    *_KNOWN_TAGS,
    *("/" + name for name in _KNOWN_TAGS),
}
_OTHER_TAG = "#tag"

# Weights are relative to one plain word. The defaults act as a prior worth DEFAULT_PAGES pages.
MIN_WEIGHT = 1e-4
DEFAULT_PAGES = 5


@dataclass(frozen=True)
class TokenWeights:
    """Per-word and per-tag weights, keyed by `(place, kind)`. Missing keys use a default."""

    learned: Mapping[tuple[str, str], float] = field(default_factory=dict)

    @classmethod
    def train(cls, labelled_df: DataFrame) -> TokenWeights:
        """Learn weights from pages with their `html` and expected `main_text`.

        A word's weight is its probability of being content. A tag's penalty is the log ratio of
        its frequency outside content to its frequency inside. Pages whose main text is null, empty
        or not a contiguous span of their blocks are skipped. If none remain, the defaults apply.
        """
        require_columns(
            labelled_df, ["html", "main_text"], "training extraction weights"
        )
        pages_df = labelled_df.select(
            to_utf8_bytes("html"), to_utf8_bytes("main_text").alias("main_text")
        )
        schema = "place string, kind string, content long, other long, pages long"
        sum_exprs = [F.sum(name).alias(name) for name in ("content", "other", "pages")]
        counts_df = (
            map_batches(pages_df, _count_tokens, schema)
            .groupBy("place", "kind")
            .agg(*sum_exprs)
        )
        counts = counts_df.collect()
        total_content = sum(row.content for row in counts if row.place == UNMARKED)
        total_other = sum(row.other for row in counts if row.place == UNMARKED)
        learned = {}
        for place, kind, content_count, other_count, page_count in counts:
            default = _default_weight(place, kind)
            if kind in (WORDS, LINK_WORDS):
                weight = max(content_count / (content_count + other_count), MIN_WEIGHT)
            else:
                freq_ratio = (other_count / max(total_other, 1)) / (
                    (content_count + 1) / total_content
                )
                weight = -max(log(max(freq_ratio, 1)), MIN_WEIGHT)
                # Cap the penalty for tags that can occur mid-article so they never split it.
                if place == INSIDE or (
                    place == UNMARKED and kind.lstrip("/") not in LAYOUT_TAGS
                ):
                    weight = max(weight, default)
            confidence = page_count / (page_count + DEFAULT_PAGES)
            learned[place, kind] = confidence * weight + (1 - confidence) * default
        return cls(learned)

    def score(self, token: Token) -> float:
        key = token.place, _normalize_token_kind(token)
        weight = self.learned.get(key) or _default_weight(*key)
        return weight * token.words if token.text else weight

    def main_text(self, page: str) -> str:
        """Return the full text of every block that overlaps the highest-scoring token span."""
        tokens = tokenize(page)
        start, end = max_sum_subarray(map(self.score, tokens))
        if start == end:
            return ""
        first = tokens[start].block
        last = tokens[end - 1].block
        return " ".join(
            text
            for block, text in extract_block_texts(tokens).items()
            if first <= block <= last
        )


def max_sum_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return `(start, end)` of the first maximum-sum subarray, or `(0, 0)` if no sum is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = (start, position + 1)
            best_sum = running_sum
    return best_span


def label_by_markup(pages_df: DataFrame, max_pages: int = 2_000) -> DataFrame:
    """Return `html, main_text` for pages that mark their content with `<article>` or `<main>`.

    These weak labels substitute for hand-labelled pages. Only the `max_pages` distinct pages with
    the smallest hashes are sampled, which bounds the cost of training.
    """
    require_columns(pages_df, ["html"], "labelling pages")
    marked_df = pages_df.select("html").filter(
        F.col("html").rlike("(?i)<(article|main)")
    )
    hashed_df = marked_df.withColumn("hash", F.xxhash64("html"))
    sample_hashes_df = (
        hashed_df.select("hash").distinct().orderBy("hash").limit(max_pages)
    )
    sample_df = (
        hashed_df.join(F.broadcast(sample_hashes_df), "hash").select("html").distinct()
    )

    def extract_marked_text(page: bytes) -> str:
        content_tokens = [
            token for token in tokenize(_decode_page(page)) if token.place == INSIDE
        ]
        return " ".join(extract_block_texts(content_tokens).values())

    return add_batch_columns(
        sample_df,
        "html",
        lambda batch: [map(extract_marked_text, batch)],
        "main_text string",
    )


def extract_main_text(
    pages_df: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add or replace a `text` column with the main text of each full `html` document.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. Boilerplate such as menus, adverts, forms and comments is removed even within the
    article. All rows are preserved; null pages, empty pages and pages without content produce an
    empty string. If several regions have the same score, the first is used.
    """
    require_columns(pages_df, ["html"], "HTML extraction")

    def extract_batch(batch: list[bytes]) -> list[list[str]]:
        return [[weights.main_text(_decode_page(page)) for page in batch]]

    return add_batch_columns(pages_df, "html", extract_batch, "text string")


def _decode_page(page: bytes) -> str:
    return page.decode("utf-8-sig", errors="replace")


def _normalize_token_kind(token: Token) -> str:
    """Map all unknown tags to a single kind so that the model has a fixed size."""
    return token.kind if token.kind in _KNOWN_KINDS else _OTHER_TAG


def _default_weight(place: str, kind: str) -> float:
    name = kind.lstrip("/")
    if kind in (WORDS, LINK_WORDS):
        if place == OUTSIDE:
            return MIN_WEIGHT
        return 0.1 if kind == LINK_WORDS and place == UNMARKED else 1.0
    if place == INSIDE:
        return -MIN_WEIGHT
    if place == OUTSIDE or name in LAYOUT_TAGS:
        return -5.0
    return -0.05 if name in PROSE_TAGS or name in INLINE_TAGS else -0.25


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Count content and non-content tokens, under both their own place and `UNMARKED`."""
    content_counts = Counter()
    other_counts = Counter()
    page_counts = Counter()
    for batch, rows in iter_text_slices(batches):
        for page, main_text in zip(batch, rows["main_text"].to_pylist()):
            tokens = tokenize(_decode_page(page))
            region = _find_region(tokens, _decode_page(main_text))
            seen_keys = set()
            for position, token in enumerate(tokens if region else ()):
                counter = content_counts if position in region else other_counts
                for place in {token.place, UNMARKED}:
                    counter[place, _normalize_token_kind(token)] += (
                        token.words if token.text else 1
                    )
                    seen_keys.add((place, _normalize_token_kind(token)))
            page_counts.update(seen_keys)
    rows = [
        (*key, content_counts[key], other_counts[key], page_counts[key])
        for key in content_counts + other_counts
    ]
    if rows:
        yield list(zip(*rows))


def _find_region(tokens: list[Token], main_text: str) -> range:
    """Return the token range from the first to the last word of the blocks matching `main_text`."""
    target = " ".join(main_text.split()) + " "
    blocks = extract_block_texts(tokens)
    page_text = " ".join(blocks.values()) + " "
    block_by_offset = {}
    offset = 0
    for block, text in blocks.items():
        block_by_offset[offset] = block
        offset += len(text) + 1
    block_by_offset[offset] = len(tokens) + 1
    for offset, first_block in block_by_offset.items():
        if offset + len(target) in block_by_offset and page_text.startswith(
            target, offset
        ):
            block_range = range(first_block, block_by_offset[offset + len(target)])
            word_indices = [
                i
                for i, token in enumerate(tokens)
                if token.words and token.block in block_range
            ]
            return range(word_indices[0], word_indices[-1] + 1)
    return range(0)
