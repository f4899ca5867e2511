"""Extract the main text of web pages using the line-block distribution method (Chen, 2010).

After stripping markup, text lengths are summed over a sliding window of lines. The article starts
where the sum rises to a threshold and ends where it drops to zero. Link-heavy lines have zero
weight. Pages often have no line breaks, so blank lines are inserted between layout containers. Each
page is processed once, within the scan, with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from pricetrail.llm.frames import limit_arrow_batch_size
from pricetrail.llm.markup import Line, HtmlTextExtractor
from pricetrail.llm.words import as_bytes, text_chunk_slices
from pricetrail.plans.skew import repartition_if_small

# Score multiplier applied for each hint: the region is marked up as content, or it has the title.
_HINT_FACTOR = 4


@dataclass(frozen=True)
class _TextRegion:
    """A contiguous run of lines over which the window sum is positive."""

    lines: list[Line]
    weight: int
    peak: int

    @property
    def frame(self) -> int:
        return self.lines[0].frame


@dataclass(frozen=True)
class LineBlockConfig:
    """Line-block settings: ``window`` size in lines and ``surge`` threshold in characters."""

    window: int = 3
    surge: int = 80

    def main_text(self, html: str) -> str:
        """Return the text from the first to the last region of the highest-scoring container."""
        parsed = HtmlTextExtractor(html)
        regions = list(self._stretches(parsed.lines))
        # Lower the threshold for short pages, so a few words qualify if they are most of the page.
        n_chars = parsed.n_hidden_chars + sum(len(line.text) for line in parsed.lines)
        threshold = min(self.surge, n_chars / 2)
        container = _select_main_container(regions, threshold)
        if container is None:
            return ""
        peak = max(region.peak for region in regions if region.frame == container)

        def is_article_region(region: _TextRegion) -> bool:
            """Check whether the region is in the main container or continues it in a nearby one.

            A continuation needs a comparable peak and must not start with a short non-heading
            line, such as an author name.
            """
            first_line = region.lines[0]
            is_prose = 2 * region.peak >= peak and (
                first_line.heading or len(first_line.text) >= threshold
            )
            return (
                region.frame == container
                or is_prose
                and parsed.are_kin(container, region.frame)
            )

        indices = [i for i, region in enumerate(regions) if is_article_region(region)]
        lines = [
            line
            for region in regions[indices[0] : indices[-1] + 1]
            for line in region.lines
            if region.frame == container or region.peak >= threshold or line.heading
        ]
        lines = (
            _trim_to_title(lines) or _find_preceding_title(regions, indices[0]) + lines
        )
        return "\n\n".join(line.text for line in lines)

    def _length(self, line: Line) -> int:
        """Return the line's weight. Titles and declared content meet the threshold on their own."""
        non_link_chars = len(line.text) - line.link_chars
        if line.is_title or line.is_declared and 5 * non_link_chars >= len(line.text):
            return max(non_link_chars, self.surge)
        is_copyright = line.text.startswith(("©", "Copyright ©"))
        return 0 if non_link_chars < line.link_chars or is_copyright else non_link_chars

    def _stretches(self, lines: list[Line]) -> Iterator[_TextRegion]:
        if not lines:
            return
        is_new_container = (
            np.diff([line.frame for line in lines], prepend=lines[0].frame) != 0
        )
        positions = np.arange(len(lines)) + self.window * np.cumsum(is_new_container)
        lengths = np.zeros(positions[-1] + 1, np.int64)
        lengths[positions] = [self._length(line) for line in lines]
        sums = np.convolve(lengths, np.ones(self.window, np.int64))
        edges = np.flatnonzero(np.diff(sums > 0, prepend=False, append=False))
        for start, stop in edges.reshape(-1, 2):
            line_start, line_stop = np.searchsorted(
                positions, [start, stop - self.window + 1]
            )
            yield _TextRegion(
                lines[line_start:line_stop],
                lengths[start:stop].sum(),
                sums[start:stop].max(),
            )


def _select_main_container(regions: list[_TextRegion], threshold: float) -> int | None:
    scores = Counter()
    for i, region in enumerate(regions):
        if region.peak >= threshold:
            lines = [*_find_preceding_title(regions, i), *region.lines]
            n_hints = any(line.is_title for line in lines[:-1]) + lines[-1].is_declared
            scores[region.frame] += region.weight * _HINT_FACTOR**n_hints
    return max(scores, key=scores.get, default=None)


def _trim_to_title(lines: list[Line]) -> list[Line]:
    """Drop a short preamble before the title unless it is marked up as content.

    Returns an empty list if there is no title.
    """
    title_idx = next((i for i, line in enumerate(lines) if line.is_title), None)
    if title_idx is None:
        return []
    chars_before, chars_after = (
        sum(len(line.text) for line in part)
        for part in (lines[:title_idx], lines[title_idx:])
    )
    return (
        lines
        if lines[0].is_declared or 2 * chars_before > chars_after
        else lines[title_idx:]
    )


def _find_preceding_title(regions: list[_TextRegion], index: int) -> list[Line]:
    """Return the previous region's last title, if any. Titles often sit outside the container."""
    return (
        [line for line in regions[index - 1].lines if line.is_title][-1:]
        if index
        else []
    )


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Replace the ``html`` column with its main ``text``, overwriting any existing ``text`` column.

    Blocks are separated by a blank line, with character references decoded and whitespace collapsed
    to single spaces. Null or empty pages, and pages with no article, produce an empty string.
    Malformed markup is parsed on a best-effort basis. Rows are processed independently, and other
    columns pass through unchanged.
    """

    @arrow_udf("string")
    def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for chunk in text_chunk_slices(column):
                htmls = (
                    page.decode(errors="replace") for page in as_bytes(column[chunk])
                )
                yield pa.array(map(config.main_text, htmls), pa.string())

    pages = repartition_if_small(limit_arrow_batch_size(pages))
    return pages.withColumn("text", main_text(col("html").cast("string"))).drop("html")
