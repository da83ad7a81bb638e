"""Extract a page's main content, given the number of pages on the same host that contain each block.

The main content is the region with the most page-specific text. Within that region, blocks that appear on
significantly more pages than the region as a whole are removed as boilerplate, unless they look like part of the
content.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, dropwhile, groupby
from typing import NamedTuple

from affinity.llm.html_blocks import ASIDE, HEADING_TAGS, OPEN, Block

# Score multipliers for regions that are marked as an article, have a title, or are marked as peripheral.
_ARTICLE_WEIGHT = 2
_TITLE_WEIGHT = 4
_APART_WEIGHT = 1 / 4
# Repeated words are weighted by 1 / page count, with the first value as a floor. Template words use the second value.
_REPEATED_WEIGHT = 1 / 10
_TEMPLATE_WEIGHT = 1 / 100


class CountedBlock(NamedTuple):
    """A block with its index on the page (``place``), word count (``words``) and page count (``pages``).

    ``is_template`` is true if the block appears on most of the host's pages.
    """

    block: Block
    place: int
    words: int
    pages: int
    is_template: bool


@dataclass(frozen=True)
class MainContentRules:
    """Thresholds that distinguish site notices in the main content from phrases or passages reused by authors."""

    # Minimum number of pages a notice appears on, regardless of the host's size.
    notice_pages: int = 4
    # A notice is longer than a stock phrase such as a byline, and shorter than a passage quoted from another text.
    long_words: int = 20
    passage_words: int = 50

    def main_blocks(self, page: Sequence[CountedBlock]) -> list[CountedBlock]:
        """Return the main content blocks in page order. If regions tie on score, the first is chosen."""
        regions = defaultdict(list)
        for entry in page:
            if (
                entry.block.is_article
                or entry.block.tag == "h1"
                or not entry.block.is_link
            ):
                regions[entry.block.region].append(entry)
        main_region = max(
            filter(self._may_be_story, regions.values()), key=_score_region, default=[]
        )
        if not main_region:
            return []
        page_threshold = 2 * self._story_pages(main_region)
        content = self._without_boilerplate(main_region, page_threshold)
        if not any(entry.block.tag == "h1" for entry in main_region):
            preceding = (
                entry
                for entry in page[: main_region[0].place]
                if entry.pages < page_threshold
            )
            content[:0] = [
                entry
                for entry in preceding
                if entry.block.tag == "h1" and entry.block.apart < ASIDE
            ][-1:]
        return content

    def _may_be_story(self, region: list[CountedBlock]) -> bool:
        """Return whether the region is a main content candidate.

        A region marked as peripheral qualifies only if it looks like an article, such as a form wrapping the page.
        """
        peripheral_level = region[0].block.apart
        if peripheral_level == OPEN:
            return True
        tags = {entry.block.tag for entry in region}
        is_long = (
            _count_words(entry for entry in region if not entry.is_template)
            >= self.long_words
        )
        if peripheral_level == ASIDE:
            return "h1" in tags and (is_long or region[0].block.is_article)
        return is_long or bool(tags & HEADING_TAGS and tags - HEADING_TAGS)

    def _story_pages(self, region: list[CountedBlock]) -> int:
        """Estimate how many pages contain this content, as the word-weighted upper median of block page counts.

        Template blocks are excluded unless there is almost no other text, in which case the content itself appears on
        most of the host's pages.
        """
        non_template = [entry for entry in region if not entry.is_template]
        ordered = sorted(
            non_template if _count_words(non_template) >= self.long_words else region,
            key=lambda entry: entry.pages,
        )
        cumulative_words = accumulate(entry.words for entry in ordered)
        total_words = _count_words(ordered)
        return next(
            entry.pages
            for entry, words in zip(ordered, cumulative_words)
            if 2 * words > total_words
        )

    def _without_boilerplate(
        self, region: list[CountedBlock], page_threshold: int
    ) -> list[CountedBlock]:
        """Keep page-specific blocks, the title, and repeated blocks that share a container with page-specific ones.

        Template blocks and leading or trailing notices are removed even from those containers. Notices are not trimmed
        if the title also meets the notice threshold, because the content is then an edited copy.
        """
        content_containers = {
            entry.block.box for entry in region if entry.pages < page_threshold
        }
        notice_pages = max(page_threshold, self.notice_pages)

        def is_content(entry: CountedBlock) -> bool:
            in_content_container = entry.block.box in content_containers
            if entry.pages < notice_pages:
                return in_content_container or entry.block.is_article
            return not entry.is_template and (
                in_content_container or entry.block.tag == "h1"
            )

        def is_notice(run: list[CountedBlock]) -> bool:
            return (
                run[0].pages >= notice_pages
                and self.long_words <= _count_words(run) < self.passage_words
            )

        content = list(filter(is_content, region))
        if any(
            entry.block.tag == "h1" and entry.pages >= notice_pages for entry in content
        ):
            return content
        body = list(dropwhile(lambda entry: entry.block.tag in HEADING_TAGS, content))
        runs = [list(run) for _, run in groupby(body, lambda entry: entry.pages)]
        for end in (0, -1):
            while runs and is_notice(runs[end]):
                del runs[end]
        return content[: len(content) - len(body)] + [
            entry for run in runs for entry in run
        ]


def _score_region(region: list[CountedBlock]) -> float:
    weighted_words = sum(
        entry.words
        * (
            _TEMPLATE_WEIGHT
            if entry.is_template
            else max(1 / entry.pages, _REPEATED_WEIGHT)
        )
        for entry in region
        if entry.block.tag not in HEADING_TAGS or entry.block.is_article
    )
    has_title = any(
        entry.block.tag == "h1" and not entry.is_template for entry in region
    )
    first = region[0].block
    return (
        weighted_words
        * _ARTICLE_WEIGHT**first.is_article
        * _TITLE_WEIGHT**has_title
        * _APART_WEIGHT**first.apart
    )


def _count_words(blocks: Iterable[CountedBlock]) -> int:
    return sum(entry.words for entry in blocks)
