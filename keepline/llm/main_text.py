"""Main content extraction from web pages, based on line-block text density.

Once the markup is stripped, an article is a dense run of long lines, while menus and link lists produce short
or blank ones. Text lengths are summed over a sliding window of lines. The article starts where that sum rises
sharply and ends where it drops to zero.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from keepline.llm.markup import IN_ARTICLE, OUTSIDE, Box, Line, strip_markup
from keepline.llm.texts import map_text_batches

_BLANK_LINE = Line("", 0, OUTSIDE, False)


class _LineSpan(NamedTuple):
    """The line range ``[first, end)``, with its total weight (``mass``) and maximum window weight (``peak``)."""

    first: int
    end: int
    mass: int
    peak: int


@dataclass(frozen=True)
class LineBlockRules:
    """Rules for extracting the text from an article's title or first span to its last span, excluding link lists.

    A span is a run of lines with nonzero window sums. It counts as dense if some ``window`` consecutive lines
    contain at least ``surge`` non-link characters; on sparse pages the threshold drops to the largest span's peak.
    An ``<article>`` element is kept or dropped as a whole. Without one, every dense span in the largest span's
    container is included, regardless of size. Only content outside that container, or in another ``<article>``,
    must have at least ``min_share`` of the largest span's character count.
    """

    window: int = 3
    surge: int = 80
    min_share: float = 0.4

    def extract(self, page: str) -> str:
        lines, boxes = strip_markup(page)
        scope = _select_content_scope(lines)
        lines = [line if line.scope == scope else _BLANK_LINE for line in lines]
        spans = list(self._stretches(lines, boxes))
        if not spans:
            return ""

        largest_span = max(spans, key=lambda span: span.mass)
        if scope == IN_ARTICLE:
            candidates, article_start, container = (
                _merge_spans_by_article(spans, boxes),
                largest_span.first,
                range(0),
            )
        else:
            article_start = max(
                (i for i in range(largest_span.end) if lines[i].is_title),
                default=largest_span.first,
            )
            candidates, container = spans, _find_container_range(
                largest_span, article_start, lines, boxes
            )
        min_peak = min(self.surge, largest_span.peak)
        min_weight = self.min_share * largest_span.mass
        main_spans = [
            s
            for s in candidates
            if s.peak >= min_peak and (s.first in container or s.mass >= min_weight)
        ]

        start = min(main_spans[0].first, article_start)
        output_lines = [line for line in lines[:start] if line.weight][-1:]
        output_lines = [line for line in output_lines if line.is_title]
        for span in spans:
            if start < span.end <= main_spans[-1].end:
                output_lines += lines[max(start, span.first) : span.end]
        return "\n".join(line.text for line in output_lines if line.text)

    def _stretches(self, lines: list[Line], boxes: list[Box]) -> Iterator[_LineSpan]:
        """Yield the spans with nonzero window sums, treating each box boundary as a full window of blank lines."""
        boundaries, indices = {
            boundary for box in boxes for boundary in (box.first, box.end)
        }, []
        for index in range(len(lines)):
            if index in boundaries:
                indices += [None] * self.window
            indices.append(index)
        cumsum = [
            0,
            *accumulate(
                0 if index is None else lines[index].weight for index in indices
            ),
        ]
        window_sums = [
            cumsum[min(start + self.window, len(indices))] - cumsum[start]
            for start in range(len(indices))
        ]
        for has_text, run in groupby(range(len(indices)), lambda i: window_sums[i] > 0):
            if has_text:
                text_positions = [i for i in run if cumsum[i + 1] > cumsum[i]]
                first = text_positions[0]
                last = text_positions[-1]
                peak = max(window_sums[i] for i in text_positions)
                yield _LineSpan(
                    indices[first],
                    indices[last] + 1,
                    cumsum[last + 1] - cumsum[first],
                    peak,
                )


def _merge_spans_by_article(
    spans: list[_LineSpan], boxes: list[Box]
) -> Iterator[_LineSpan]:
    """Merge the spans of each ``<article>`` element into a single span."""
    article_starts = sorted(box.first for box in boxes if box.tag == "article")
    for _, article_spans in groupby(
        spans, lambda span: bisect_right(article_starts, span.first)
    ):
        starts, ends, weights, peaks = zip(*article_spans, strict=True)
        yield _LineSpan(starts[0], ends[-1], sum(weights), max(peaks))


def _find_container_range(
    span: _LineSpan, article_start: int, lines: list[Line], boxes: list[Box]
) -> range:
    """Return the line range of the box that contains ``span``, its siblings and the ``article_start`` line.

    ``<section>`` elements and the span's own box are skipped because they are part of a larger container. If no
    title marks the article's extent, wrappers that add at most a heading to the span are skipped too.
    """
    text_indices = [i for i, line in enumerate(lines) if line.weight]

    def count_text_lines(region: Box | _LineSpan) -> int:
        return bisect_right(text_indices, region.end - 1) - bisect_right(
            text_indices, region.first - 1
        )

    ancestors = [
        box for box in boxes if box.first <= span.first and span.end <= box.end
    ]
    if not lines[article_start].is_title:
        ancestors = [
            box
            for box in ancestors
            if count_text_lines(box) > count_text_lines(span) + 1
        ]
    elif ancestors and count_text_lines(ancestors[0]) == count_text_lines(span):
        ancestors = ancestors[1:]
    ranges = (
        range(box.first, box.end)
        for box in ancestors
        if box.tag != "section" and box.first <= article_start
    )
    return next(ranges, range(len(lines)))


def _select_content_scope(lines: list[Line]) -> int:
    """Return the most specific scope, unless another has the title and more text (e.g. teasers in ``<article>``)."""
    weights: Counter[int] = Counter()
    for line in lines:
        weights[line.scope] += line.weight
    semantic_scope = max(+weights, default=OUTSIDE)
    title_scope = max(
        (line.scope for line in lines if line.is_title), default=semantic_scope
    )
    return (
        title_scope
        if weights[title_scope] > weights[semantic_scope]
        else semantic_scope
    )


def extract_main_text(
    pages: DataFrame, rules: LineBlockRules = LineBlockRules()
) -> DataFrame:
    """Add a ``text`` column with the article extracted from each row's ``html``, one block per line in page order.

    Markup, scripts and styles are removed, along with boilerplate identified by tags, attributes or headings:
    menus, headers, footers, sidebars, notices, ads, forms and comments. Character references are decoded, and
    whitespace within a block is collapsed. A null page, or one without an article, yields an empty string.
    Malformed HTML is parsed on a best-effort basis. An existing ``text`` column is overwritten, other columns are
    preserved, and duplicate rows get the same text.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [rules.extract(page) for page in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", map_text_batches(extract_batch, "html", pa.string())
    )
