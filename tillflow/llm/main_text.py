"""Extract the main text of web pages using the line-block text distribution.

Stripping the markup yields lines of text, with blank lines inserted at container boundaries. The total text
length in a sliding window of lines then rises sharply where an article begins and drops to zero where it
ends.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import filterfalse, groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.batches import add_columns, sanitize_utf8
from tillflow.llm.markup import Line, extract_text_lines

_MENU_LINK_DENSITY = 0.6
# Score multiplier, applied once if a region has a headline and once if it is inside <article> or <main>.
_CONTENT_SIGNAL_WEIGHT = 3
# Score bonus, in characters, for a region that has both a headline and body text.
_HEADLINE_CHARS = 100
_PARAGRAPH_CONTAINER = -1


def extract_main_text(
    pages: DataFrame,
    *,
    window: int = 3,
    surge: int = 80,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add ``text_col`` with each page's article text, joining its blocks with a single space.

    Menus, page headers and footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    A region is a candidate if ``window`` consecutive lines contain at least ``surge`` non-link characters.
    The threshold is waived if the markup identifies the article or headline, or the page has no other text.

    A null page, or one without an article, yields an empty string. Malformed HTML is parsed on a best-effort
    basis. Rows are processed independently, so duplicate rows get identical results. Ties between regions go
    to the first. Other columns pass through, and an existing ``text_col`` column is replaced.
    """
    if window < 2:
        raise ValueError("window must be at least 2")

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [
            [
                _extract_page_text(page or "", window, surge)
                for page in batch.to_pylist()
            ]
        ]

    return add_columns(
        pages, extract_batch, [sanitize_utf8(html_col)], f"`{text_col}` string"
    )


def _extract_page_text(page: str, window: int, min_chars: int) -> str:
    lines = extract_text_lines(page)
    regions = list(
        _stretches(
            _insert_layout_gaps(
                _assign_layout_paths(_remove_boilerplate(lines)), window
            ),
            window,
        )
    )
    after_headline = [False, *(_is_headline(region[-1]) for region, _ in regions)]
    candidates = [
        region
        for (region, peak), follows_headline in zip(regions, after_headline)
        if peak >= min_chars
        or follows_headline
        or _count_content_signals(region)
        or len(region) == len(lines)
    ]
    if not candidates:
        return ""
    main_region = max(candidates, key=_score_region)

    # A nested container can split the article, so also keep other regions inside the article's container.
    root_path = min((line.place for line in main_region), key=len)
    article_lines: list[Line] = []
    previous_region: list[Line] = []
    for region, _ in regions:
        if region is main_region:
            lacks_headline = not article_lines and not any(
                map(_is_headline, main_region)
            )
            article_lines += [
                *filter(_is_headline, previous_region if lacks_headline else []),
                *main_region,
            ]
        elif (
            root_path
            and root_path[-1] != _PARAGRAPH_CONTAINER
            and all(line.place[: len(root_path)] == root_path for line in region)
        ):
            article_lines += region
        previous_region = region
    return " ".join(line.text for line in _trim_region(article_lines, min_chars))


def _score_region(lines: list[Line]) -> tuple[bool, int]:
    """Score a region by its container with the most text, so that many comments cannot outscore one article."""
    lengths = Counter()
    for line in filterfalse(_is_headline, lines):
        lengths[
            line.element.path[
                : len(line.place) - line.place.count(_PARAGRAPH_CONTAINER)
            ]
        ] += _non_link_length([line])
    headline_bonus = _HEADLINE_CHARS if lengths and any(map(_is_headline, lines)) else 0
    return _count_content_signals(lines) == 2, (
        max(lengths.values(), default=0) + headline_bonus
    ) * _CONTENT_SIGNAL_WEIGHT ** _count_content_signals(lines)


def _trim_region(lines: list[Line], min_chars: int) -> list[Line]:
    """Trim both ends to the layout paths of the headline and body, or their substantial direct children."""
    lengths = Counter()
    for line in lines:
        lengths[line.place] += _non_link_length([line])
    content_paths = {max(lengths, key=lengths.get)} | {
        line.place for line in lines if _is_headline(line)
    }

    def is_content(line: Line) -> bool:
        is_content_block = (
            lengths[line.place] >= min_chars
            or line.element.block in ("td", "th")
            or "section" in line.place[-1:]
        )
        return line.place in content_paths or (
            len(line.place) > 1
            and line.place[:-1] in content_paths
            and is_content_block
        )

    content_indices = [index for index, line in enumerate(lines) if is_content(line)]
    return lines[content_indices[0] : content_indices[-1] + 1]


def _remove_boilerplate(lines: list[Line]) -> list[Line]:
    """Drop menus, ads and other boilerplate, except wrappers containing the headline and most of the page's text."""
    lengths = Counter()
    for line in lines:
        lengths[line.element.furniture] += (
            0 if _is_headline(line) else _non_link_length([line])
        )
    with_headline = {line.element.furniture for line in lines if _is_headline(line)}
    wrappers = {None} | {
        position
        for position in with_headline
        if 2 * lengths[position] > lengths.total()
    }
    return [
        line
        for line in lines
        if line.element.furniture in wrappers and not _is_menu_entry(line)
    ]


def _assign_layout_paths(lines: list[Line]) -> list[Line]:
    """Set each line's ``place`` to its layout path.

    Containers with the same label share a path key, as do all unlabelled single-line containers.
    """
    line_counts = Counter(
        container for line in lines for container in line.element.path
    )
    path_keys = {
        container: container.label
        or (container.position if count > 1 else _PARAGRAPH_CONTAINER)
        for container, count in line_counts.items()
    }
    return [
        line._replace(place=tuple(map(path_keys.get, line.element.path)))
        for line in lines
    ]


def _insert_layout_gaps(lines: list[Line], window: int) -> list[Line | None]:
    """Insert blank lines between layout paths: less than a window for one nesting step, a full window for more."""
    padded_lines: list[Line | None] = []
    for previous, line in zip([*lines[:1], *lines], lines):
        before, after = previous.element, line.element
        if before.path != after.path:
            distance = (
                len(previous.place)
                + len(line.place)
                - 2 * len(_common_prefix(previous.place, line.place))
            )
            is_article_boundary = (
                before.in_article or after.in_article or before.in_main != after.in_main
            )
            padded_lines += [None] * (
                window
                if distance > 1 or is_article_boundary
                else distance * (window - 1)
            )
        padded_lines.append(line)
    return padded_lines


def _stretches(
    lines: list[Line | None], window: int
) -> Iterator[tuple[list[Line], int]]:
    """Yield each run of lines with positive sliding-window sums, along with its peak sum."""
    lengths = [_non_link_length([line]) if line else 0 for line in lines]
    window_sums = [sum(lengths[start : start + window]) for start in range(len(lines))]
    for has_text, run in groupby(zip(lines, window_sums), key=lambda pair: pair[1] > 0):
        if has_text:
            region_lines, region_sums = zip(*run)
            yield [line for line in region_lines if line], max(region_sums)


def _common_prefix(*paths: tuple) -> tuple:
    return tuple(
        parts[0] for parts in takewhile(lambda parts: len(set(parts)) == 1, zip(*paths))
    )


def _non_link_length(lines: list[Line]) -> int:
    return sum(max(len(line.text) - line.link_chars, 1) for line in lines)


def _count_content_signals(lines: list[Line]) -> int:
    return any(map(_is_headline, lines)) + any(
        line.element.in_article or line.element.in_main for line in lines
    )


def _is_headline(line: Line) -> bool:
    return line.element.block == "h1"


def _is_menu_entry(line: Line) -> bool:
    """Return whether the line has high link density. Inside an article, only ``li`` and ``div`` blocks qualify."""
    if line.element.in_article and line.element.block not in ("li", "div"):
        return False
    return line.link_chars > _MENU_LINK_DENSITY * len(line.text)
