"""Extract the main text of web pages by comparing each page with its neighbours in URL order.

Pages on the same host with similar paths share a template. Their lines are aligned by longest
common subsequence, and the matching lines are removed. Markup is used only for boilerplate that the
comparison cannot detect: adverts, footers and comments that vary between pages.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    xxhash64,
)

from tillguard.llm.html_lines import Line, Zone, parse_lines
from tillguard.llm.subsequence import align
from tillguard.llm.text import map_texts, to_valid_utf8
from tillguard.operators.joins import lookup
from tillguard.operators.numbering import number_rows
from tillguard.storage.scratch import stage_table

# Maximum number of non-duplicate neighbours to compare on each side of a page, in URL order.
_MAX_NEIGHBOURS = 4
_PAGES_PER_GROUP = 64
_MIN_REFERENCE_PAGES = 3
# A neighbour with the same headline is a near-duplicate if the unmatched fraction of the page's
# content is below this threshold.
_NEAR_DUPLICATE_THRESHOLD = 0.5

_OUTLINE_DTYPE = np.dtype(
    [("hash", "<u8"), ("length", "<u4"), ("zone", "u1"), ("is_headline", "?")]
)
_PAGE_KEY = ["page_number", "page_hash"]
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_template_lines`` per row.

    A line belongs to the template if it also appears in the nearest non-duplicate page on the same
    host. A line inside article markup must appear in all such neighbours, and in at least three,
    because distinct articles can share a sentence. Any number of duplicates and near-duplicates
    count as one neighbour, and blank pages are skipped. Pages without a URL or neighbours fall back
    to markup alone.

    Null or empty HTML produces empty text. Ties on URL are broken by a hash of the id, duplicate
    rows get the same result, and other columns are ignored. Only line hashes are sorted and
    compared, in fixed-size groups, so this scales to hosts of any size.
    """
    pages = pages.select(
        "page_id",
        "url",
        "html",
        xxhash64("page_id").alias("page_number"),
        xxhash64(to_valid_utf8("url"), coalesce("html", lit(""))).alias("page_hash"),
    )
    outline = map_texts(_build_outlines, "html", "binary").alias("outline")
    outlines = stage_table(
        pages.select(*_PAGE_KEY, *_parse_host_and_path("url"), outline)
    )
    outlines = outlines.withColumn("host", expr("IF(length(outline) > 0, host, '')"))
    ordered = number_rows(outlines, ["host", "path", *_PAGE_KEY], "place")
    line_masks = stage_table(
        _group_with_neighbours(ordered, _PAGES_PER_GROUP, outlines.count())
        .groupBy("group")
        .applyInArrow(
            _detect_group_templates,
            "page_number bigint, page_hash bigint, n_template_lines int, is_kept array<boolean>",
        )
        .groupBy(_PAGE_KEY)
        .agg(F.max(struct("n_template_lines", "is_kept")).alias("verdict"))
        .select(*_PAGE_KEY, "verdict.*")
    )
    lines = map_texts(_extract_line_texts, "html", "array<string>").alias("lines")
    return lookup(
        pages.select("page_id", "url", *_PAGE_KEY, lines),
        line_masks,
        _PAGE_KEY,
        spread_by="page_id",
        outline=pages,
    ).selectExpr(
        "page_id",
        "url",
        "array_join(filter(lines, (line, place) -> is_kept[place]), '\n') AS text",
        "n_template_lines",
    )


def _parse_host_and_path(column: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(to_valid_utf8(column), _URL_PATTERN, group) for group in (1, 2)
    )
    return regexp_replace(lower(host), r"^www\.|:\d*$", "").alias("host"), path.alias(
        "path"
    )


def _parse_zoned_lines(html: str) -> list[Line]:
    """Parse HTML into lines, flagging those outside any marked-up content zone as boilerplate."""
    lines = parse_lines(html)
    zone_lengths = Counter()
    for line in lines:
        if line.zone != Zone.FURNITURE and not line.is_link:
            zone_lengths[line.zone] += len(line.text)
    content_zone = max(zone_lengths, default=Zone.UNMARKED)
    if zone_lengths[Zone.MAIN] > zone_lengths[Zone.ARTICLE]:
        content_zone = Zone.MAIN
    return [
        (
            line._replace(zone=Zone.FURNITURE)
            if line.zone < content_zone
            or line.zone == Zone.UNMARKED
            and line.is_link
            and line.tag != "h1"
            else line
        )
        for line in lines
    ]


def _build_outlines(pages: pa.Array) -> pa.Array:
    def to_record(line: Line) -> tuple:
        line_hash = xxhash.xxh3_64_intdigest(
            f"{line.tag} {line.text}".encode(), seed=line.zone
        )
        return line_hash, len(line.text), line.zone, line.tag == "h1"

    outlines = (
        list(map(to_record, _parse_zoned_lines(html))) for html in pages.to_pylist()
    )
    return pa.array(
        [np.array(records, _OUTLINE_DTYPE).tobytes() for records in outlines],
        pa.binary(),
    )


def _extract_line_texts(pages: pa.Array) -> pa.Array:
    texts = [[line.text for line in parse_lines(html)] for html in pages.to_pylist()]
    return pa.array(texts, pa.list_(pa.string()))


@dataclass
class _Page:
    host: str
    path: str
    hashes: list[int]
    zones: list[int]
    story_lengths: dict[int, int]
    headlines: set[int]

    @classmethod
    def of(cls, row: dict) -> "_Page":
        outline = np.frombuffer(row["outline"], _OUTLINE_DTYPE)
        hashes, lengths, zones, is_headline = (
            outline[name].tolist() for name in _OUTLINE_DTYPE.names
        )
        content_lengths = {
            line: lengths[line]
            for line, zone in enumerate(zones)
            if zone != Zone.FURNITURE
        }
        headlines = {line for line in content_lengths if is_headline[line]}
        return cls(row["host"], row["path"], hashes, zones, content_lengths, headlines)

    def is_retold(self, shared_lines: set[int]) -> bool:
        """Return whether a page containing ``shared_lines`` is a near-duplicate of this page."""
        unmatched_length = sum(
            length
            for line, length in self.story_lengths.items()
            if line not in shared_lines
        )
        same_headline = bool(self.headlines) and self.headlines <= shared_lines
        return (
            not unmatched_length
            or same_headline
            and unmatched_length
            < _NEAR_DUPLICATE_THRESHOLD * sum(self.story_lengths.values())
        )

    def is_same_story(self, other: "_Page") -> bool:
        """Return whether the two pages are near-duplicates in both directions."""
        if self._essential_lines != other._essential_lines:
            return False
        pairs = align(self.hashes, other.hashes)
        return self.is_retold({a for a, _ in pairs}) and other.is_retold(
            {b for _, b in pairs}
        )

    @cached_property
    def _essential_lines(self) -> set[int]:
        """Hashes of the lines that every near-duplicate must contain."""
        return {self.hashes[line] for line in self.headlines or self.story_lengths}

    def common_path_length(self, other: "_Page") -> int:
        mismatches = (
            index for index, (a, b) in enumerate(zip(self.path, other.path)) if a != b
        )
        return next(mismatches, min(len(self.path), len(other.path)))


class _PageSequence:
    """Pages in URL order, with the nearest non-duplicate pages ``before`` and ``after`` each."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("place")
        self.pages = list(
            map(_Page.of, self.rows.select(["host", "path", "outline"]).to_pylist())
        )
        self.before = self._stories_passed(range(len(rows)))
        self.after = self._stories_passed(reversed(range(len(rows))))

    def own(self, group_size: int) -> np.ndarray:
        """Return the indices of pages in the group's range, excluding those added as neighbours."""
        positions, groups = (self.rows[name].to_numpy() for name in ("place", "group"))
        return np.flatnonzero(positions // group_size == groups)

    def neighbours(self, index: int) -> list[_Page]:
        """Return a page's deduplicated neighbours, longest common path prefix first."""
        neighbour_indices = chain.from_iterable(
            zip_longest(self.before[index], self.after[index])
        )
        candidates = (self.pages[i] for i in neighbour_indices if i is not None)
        unique_pages = []
        for page in sorted(
            candidates, key=self.pages[index].common_path_length, reverse=True
        ):
            if not any(map(page.is_same_story, unique_pages)):
                unique_pages.append(page)
        return unique_pages

    def _stories_passed(self, indices: Iterable[int]) -> dict[int, list[int]]:
        neighbours_by_page, recent = {}, []
        for index in indices:
            page = self.pages[index]
            same_host = (i for i in recent if self.pages[i].host == page.host != "")
            non_duplicates = [
                i for i in same_host if not page.is_same_story(self.pages[i])
            ]
            neighbours_by_page[index] = non_duplicates[:_MAX_NEIGHBOURS]
            recent = [index, *neighbours_by_page[index]]
        return neighbours_by_page


def _group_with_neighbours(
    pages: DataFrame, group_size: int, total_pages: int
) -> DataFrame:
    """Assign a ``group`` to each range of ``group_size`` positions and add its neighbouring pages.

    Any number of duplicates can separate a group from its neighbours, so they are found
    recursively. Each group sends its boundary pages to a parent group, which finds its own
    neighbours in the same way and propagates the nearest ones back to its child groups.
    """
    grouped = pages.withColumn("group", expr(f"place DIV {group_size}"))
    if total_pages <= group_size:
        return grouped
    parent_size = group_size * _PAGES_PER_GROUP

    def propagate_neighbours(rows: pa.Table) -> pa.Table:
        sequence = _PageSequence(rows)
        own_indices = sequence.own(parent_size)
        child_groups = sequence.rows["place"].to_numpy()[own_indices] // group_size
        row_indices, target_groups = [], []
        for group in np.unique(child_groups).tolist():
            members = own_indices[child_groups == group].tolist()
            neighbour_indices = (
                sequence.before[members[0]] + sequence.after[members[-1]]
            )
            row_indices += neighbour_indices
            target_groups += [group] * len(neighbour_indices)
        neighbour_rows = sequence.rows.drop_columns("group").take(
            pa.array(row_indices, pa.int64())
        )
        return neighbour_rows.append_column(
            "group", pa.array(target_groups, pa.int64())
        )

    schema = grouped.schema.toNullable()
    boundary_pages = stage_table(
        grouped.groupBy("group").applyInArrow(_select_boundary_pages, schema)
    )
    neighbours = (
        _group_with_neighbours(boundary_pages, parent_size, total_pages)
        .groupBy("group")
        .applyInArrow(propagate_neighbours, schema)
    )
    return grouped.unionByName(neighbours)


def _select_boundary_pages(rows: pa.Table) -> pa.Table:
    """Select the pages in a group that can be neighbours of a page outside it."""
    sequence = _PageSequence(rows)
    last = len(rows) - 1
    return sequence.rows.take(
        sorted({0, *sequence.after[0], *sequence.before[last], last})
    )


def _detect_group_templates(rows: pa.Table) -> pa.Table:
    """Detect template lines in a group's pages, using those outside its range only for comparison."""
    sequence = _PageSequence(rows)
    own_indices = sequence.own(_PAGES_PER_GROUP)
    template_counts, keep_masks = [], []
    for index in own_indices.tolist():
        page = sequence.pages[index]
        template_lines = _find_template_lines(page, sequence.neighbours(index))
        content_lines = page.story_lengths.keys() - template_lines
        template_counts.append(len(template_lines))
        keep_masks.append([line in content_lines for line in range(len(page.hashes))])
    return (
        sequence.rows.select(_PAGE_KEY)
        .take(own_indices)
        .append_column("n_template_lines", pa.array(template_counts, pa.int32()))
        .append_column("is_kept", pa.array(keep_masks, pa.list_(pa.bool_())))
    )


def _find_template_lines(page: _Page, sorted_neighbours: list[_Page]) -> set[int]:
    aligned = (
        {line for line, _ in align(page.hashes, other.hashes)}
        for other in sorted_neighbours
    )
    reference_matches = [lines for lines in aligned if not page.is_retold(lines)]
    if not reference_matches:
        return set()
    common_lines = (
        set.intersection(*reference_matches)
        if len(reference_matches) >= _MIN_REFERENCE_PAGES
        else set()
    )
    return common_lines | {
        line for line in reference_matches[0] if page.zones[line] != Zone.ARTICLE
    }
