"""Extract the main text of a page using its line-block distribution.

Stripping the markup leaves a list of lines, with blank lines marking layout boundaries. Text
density is the sum of line lengths over a sliding window: it rises sharply where body text begins
and drops to zero where it ends. The highest-scoring dense region locates the article, which
extends from the first to the last dense region within the enclosing container.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.llm.batches import iter_slices
from samplekin.llm.rows import add_result_columns, build_struct
from samplekin.llm.webpages.markup import Box, Line, extract_text_lines

WINDOW_LINES = 3
SURGE_CHARS = 80
MAX_LINK_DENSITY = 0.5
# Score multiplier for the region that contains or directly follows the page's headline.
HEADLINE_BONUS = 3


def extract_main_text(
    pages_df: DataFrame, window_size: int = WINDOW_LINES, surge: int = SURGE_CHARS
) -> DataFrame:
    """Add the article ``text`` extracted from ``html``, one line per block, and its length ``n_chars``.

    Null, empty and boilerplate-only pages produce an empty string. Each row is parsed in full and
    independently, so ids and duplicates have no effect. Ties resolve to the earlier candidate.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in iter_slices(batch)
        ):
            yield pa.array(
                [
                    main_text(html or "", window_size, surge)
                    for html in chunk.to_pylist()
                ],
                pa.string(),
            )

    extracted_df = add_result_columns(
        pages_df, build_struct(text=F.arrow_udf(extract, "string")("html"))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(
    html: str, window_size: int = WINDOW_LINES, surge: int = SURGE_CHARS
) -> str:
    """Extract the article text from a single page, using ``surge`` as the text density threshold."""
    lines = _insert_box_separators(extract_text_lines(html), window_size)
    lengths = [_content_length(line) for line in lines]
    peaks = find_dense_regions(lengths, window_size)
    if not peaks:
        return ""
    # Prefer regions explicitly marked up as content, and lower the density threshold for short articles.
    priorities = {
        region: max(lines[i].box.standing for i in region if lengths[i])
        for region in peaks
    }
    max_priority = max(priorities.values())
    eligible = [region for region in peaks if priorities[region] == max_priority]
    threshold = min(surge, max(map(peaks.get, eligible)))
    candidates = [region for region in eligible if peaks[region] >= threshold]
    headline_idx = next(
        (
            i
            for region in eligible
            for i in region
            if lengths[i] and lines[i].is_headline
        ),
        None,
    )
    headline_region = next(
        (
            region
            for region in candidates
            if headline_idx is not None and headline_idx < region.stop
        ),
        None,
    )
    body_region = max(
        candidates,
        key=lambda r: sum(lengths[r.start : r.stop])
        * (HEADLINE_BONUS if r == headline_region else 1),
    )

    dominant_box = _find_dominant_box(lines, lengths, body_region)
    container = _find_content_container(
        dominant_box, None if headline_idx is None else lines[headline_idx].box
    )
    container_indices = _lines_within(lines, container)
    # A region below the density threshold extends the article only if it is in the dominant box.
    content_indices = [
        i for region in candidates for i in region if i in container_indices
    ]
    content_indices += [
        i
        for i in container_indices
        if lengths[i] and (i == headline_idx or lines[i].box.owner is dominant_box)
    ]
    first = min(content_indices)
    last = max(content_indices)
    selected_indices = {
        i
        for region in peaks
        for i in region
        if i in container_indices and first <= i <= last
    }
    if body_region == headline_region:
        selected_indices.add(headline_idx)
    return "\n".join(lines[i].text for i in sorted(selected_indices))


def find_dense_regions(lengths: list[int], window_size: int) -> dict[range, int]:
    """Map each contiguous range of lines with a nonzero sliding-window sum to its peak sum."""
    prefix_sums = list(
        accumulate([0] * window_size + lengths + [0] * (window_size - 1))
    )
    window_sums = [
        right - left for left, right in zip(prefix_sums, prefix_sums[window_size:])
    ]
    regions = {}
    for has_text, run in groupby(
        range(len(window_sums)), key=lambda i: window_sums[i] > 0
    ):
        if has_text:
            window_ends = list(run)
            regions[range(window_ends[0], window_ends[-1] - window_size + 2)] = max(
                window_sums[i] for i in window_ends
            )
    return regions


def _insert_box_separators(lines: list[Line], window_size: int) -> list[Line | None]:
    """Insert ``window_size`` blank lines between boxes, or one fewer between a parent and its child."""
    padded_lines: list[Line | None] = []
    for previous, line in zip(lines[:1] + lines, lines):
        if previous.box is not line.box:
            is_nested = (
                previous.box.parent is line.box or line.box.parent is previous.box
            )
            padded_lines += [None] * (window_size - is_nested)
        padded_lines.append(line)
    return padded_lines


def _content_length(line: Line | None) -> int:
    """Return the line length, or 0 for link-heavy lines and copyright lines outside marked-up content."""
    if not line or line.text.startswith("©") and not line.box.standing:
        return 0
    is_title = line.is_headline and line.box.is_article
    return (
        len(line.text)
        if is_title or line.link_chars <= MAX_LINK_DENSITY * len(line.text)
        else 0
    )


def _find_dominant_box(
    lines: list[Line | None], lengths: list[int], region: range
) -> Box:
    char_counts: Counter[Box] = Counter()
    for i in region:
        if lengths[i]:
            char_counts[lines[i].box] += lengths[i]
    return max(char_counts, key=lambda box: (box.standing, char_counts[box]))


def _find_content_container(dominant_box: Box, headline_box: Box | None) -> Box:
    """Return the innermost non-root box around the main text that has the headline or is marked up as content."""
    headline_ancestors = set(headline_box.outwards()) if headline_box else set()
    for box in dominant_box.outwards():
        if box.parent and (
            box in headline_ancestors or box.standing > box.parent.standing
        ):
            return box
    return dominant_box


def _lines_within(lines: list[Line | None], container: Box) -> set[int]:
    """Return the indices of lines in ``container`` at any depth. Memoized so each box is visited once."""
    in_container: dict[Box | None, bool] = {None: False, container: True}
    for line in filter(None, lines):
        path, box = [], line.box
        while box not in in_container:
            path.append(box)
            box = box.parent
        in_container |= dict.fromkeys(path, in_container[box])
    return {i for i, line in enumerate(lines) if line and in_container[line.box]}
