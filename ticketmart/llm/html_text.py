"""Main content extraction from web pages using tag path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path with high text length and punctuation counts, both in total
and per block, whereas menus and teasers have many short blocks. Scoring is therefore per path rather
than per block: the four features are combined, smoothed over neighboring paths, and compared with a
threshold. Pages are processed independently, so the job is a single pass without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from ticketmart.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TagPath,
    parse_blocks,
)

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？]")
# Score multipliers for paths outside the page's article, if it has one, and for scores propagated
# to the parent container.
OUTSIDE_ARTICLE_PRIOR = 0.05
SCORE_DECAY = 0.3


def extract_main_text(pages: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Extract the article text from each page (``page_id``, ``url``, ``html``), removing boilerplate.

    A path is content if its smoothed score is at least ``threshold`` times the page's highest score.
    Character references are decoded, whitespace is collapsed, and the blocks of all content paths
    are joined with spaces in document order.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in code points.

    Null or empty HTML and pages without an article produce empty text. Long and malformed pages are
    parsed in full. Tied paths are all included. Duplicate rows and null ids or URLs pass through.
    Other columns are ignored. Empty input returns no rows.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", threshold) for html in htmls),
            pa.string(),
        )

    text = arrow_udf(extract, "string")(make_valid_utf8("html"))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, threshold: float = 0.45) -> str:
    """Extract the main text from one page."""
    paths, blocks = parse_blocks(html)
    texts = [" ".join("".join(block.pieces).split()) for block in blocks]
    path_stats = defaultdict(_PathStats)
    for block, text in zip(blocks, texts):
        path_stats[block.path].add(
            text, 0 if block.path.tag in HEADING_TAGS else block.link_chars
        )

    priors = _compute_priors(paths)
    smoothed = _smooth_scores(
        paths,
        {path: stats.fused() * priors[path] for path, stats in path_stats.items()},
    )
    scores = {
        path: smoothed[path] * stats.prose_share() * bool(priors[path])
        for path, stats in path_stats.items()
    }
    min_score = threshold * max(scores.values(), default=0)
    return " ".join(
        text
        for block, text in zip(blocks, texts)
        if text and 0 < min_score <= scores[block.path]
    )


@dataclass
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    def add(self, text: str, link_chars: int) -> None:
        self.blocks += 1
        self.chars += len(text)
        self.link_chars += min(link_chars, len(text))
        self.marks += len(_PUNCTUATION_PATTERN.findall(text))

    def prose_share(self) -> float:
        return 1 - self.link_chars / max(self.chars, 1)

    def fused(self) -> float:
        """Return the geometric mean of total and per-block text length and punctuation, excluding links."""
        length = self.chars - self.link_chars
        punctuation = self.marks * self.prose_share()
        return (
            length
            * (length / self.blocks)
            * (1 + punctuation)
            * (1 + punctuation / self.blocks)
        ) ** 0.25


def _compute_priors(paths: list[TagPath]) -> dict[TagPath, float]:
    """Compute each path's prior from the markup: 0 in boilerplate, and low outside ``article`` or ``main``.

    A heading in an article's own header counts as part of the article.
    """
    wrappers = _find_content_wrappers(paths)
    in_article = {None: False}
    in_boilerplate = {None: False}
    for path in paths:
        parent = path.parent
        if path.tag in HEADING_TAGS and parent.tag == "header" and in_article[parent]:
            parent = parent.parent
        in_boilerplate[path] = in_boilerplate[parent] or (
            path.furniture and path not in wrappers
        )
        opens_article = path.tag in ("article", "main") and not (
            in_boilerplate[path] or path.unseen
        )
        in_article[path] = in_article[parent] or opens_article
    return {
        path: (
            0.0
            if in_boilerplate[path]
            else 1.0 if in_article[path] else OUTSIDE_ARTICLE_PRIOR
        )
        for path in paths
    }


def _find_content_wrappers(paths: list[TagPath]) -> set[TagPath]:
    """Find the elements that wrap the main content and so are not boilerplate, regardless of their names."""
    headline_ancestors = _find_ancestors(
        path for path in paths if path.tag in ("h1", "article")
    )
    article_ancestors = _find_ancestors(
        path for path in headline_ancestors if path.tag == "article"
    )
    return (
        _find_ancestors(path for path in paths if path.tag == "main")
        | {path for path in headline_ancestors if path.tag == "form"}
        | {path for path in article_ancestors if path.tag == "div"}
    )


def _find_ancestors(paths: Iterable[TagPath]) -> set[TagPath]:
    ancestors = set()
    for path in paths:
        while (path := path.parent) and path not in ancestors:
            ancestors.add(path)
    return ancestors


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate the highest nearby score to each path, so headings and lists are kept with their paragraphs.

    A score propagates unchanged within its container and decays each time it moves up out of one.
    An ``article`` element is treated as a single unit, so no decay applies inside it.
    """
    smoothed = defaultdict(float, scores)
    within_article = set()
    for path in paths[1:]:
        if path.parent.tag == "article" or path.parent in within_article:
            within_article.add(path)
    for path in reversed(paths[1:]):
        leaves_container = path.tag in CONTAINER_TAGS and path not in within_article
        smoothed[path.parent] = max(
            smoothed[path.parent],
            smoothed[path] * (SCORE_DECAY if leaves_container else 1.0),
        )
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return smoothed
