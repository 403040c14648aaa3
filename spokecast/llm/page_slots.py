"""Match a page against its host's template and extract the article from the template's slots."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, takewhile
from typing import NamedTuple

from spokecast.llm.html_tokens import TokenKind

# An element's token and its occurrence number if the template always emits it a fixed number of times, otherwise 0.
Slot = tuple[int, int]

# Down-weight slots marked up as boilerplate, so they rank below slots with a similar amount of prose across the host.
_BOILERPLATE_WEIGHT = 0.25


class ClassMember(NamedTuple):
    """A token's membership in an equivalence class.

    Attributes:
        leader: The first token of the class, used as the class id.
        place: The token's zero-based position in the class.
        size: The number of tokens in the class.
        pages: The number of pages that contain the class.
        fixed: Whether the class occurs equally often on all those pages, so that each instance has a distinct role.
    """

    leader: int
    place: int
    size: int
    pages: int
    fixed: bool


@dataclass(eq=False)
class _Region:
    """A container's token span from ``start`` to ``end``, with the amount of non-template prose directly inside it."""

    slot: Slot
    kind: int
    parent: "_Region | None"
    member: ClassMember | None
    start: int
    end: int
    in_furniture: bool = False
    prose: int = 0
    has_title: bool = False
    has_parts: bool = False

    def outwards(self) -> Iterator["_Region"]:
        region = self
        while region:
            yield region
            region = region.parent


class FilledPage:
    """A page with its containers mapped to slots and its text blocks classified as template text or page content."""

    def __init__(self, page: dict, template: dict[int, ClassMember]):
        self._page, self._kinds = page, page["kinds"]
        self._regions = [
            _Region((0, 0), TokenKind.CONTAINER, None, None, 0, len(self._kinds))
        ]
        self._region_at: dict[int, _Region] = {}
        self._printed = self._without_copied_article(self._match(template))
        for position, region in self._region_at.items():
            if position not in self._printed:
                region.prose += page["sizes"][position] * (
                    self._kinds[position] != TokenKind.LINKS
                )
                region.has_title |= self._kinds[position] == TokenKind.TITLE
        self._instances = Counter(region.slot for region in self._regions)

    def prose_in_template(self) -> dict[Slot, float]:
        """Return the weighted prose length of each template slot, including nested non-template containers."""
        prose, template_regions = Counter(), {None: None}
        for region in self._regions:
            if template_region := template_regions.setdefault(
                region, region if region.member else template_regions[region.parent]
            ):
                prose[template_region.slot] += region.prose * (
                    _BOILERPLATE_WEIGHT if region.in_furniture else 1
                )
        return self._per_record(prose)

    def main_text(self, mean_prose: dict[Slot, float], main_slots: set[Slot]) -> str:
        """Extract the article from its first block to its last, given each slot's mean prose length across the host.

        Template text is kept if it lies between article blocks, such as a recurring section heading.
        """
        main_slot = self._main_slot(mean_prose, main_slots)
        body_regions = [region for region in self._regions if region.slot == main_slot]
        core_regions = {
            ancestor for region in body_regions for ancestor in region.outwards()
        }
        start, end = self._extent(body_regions)
        in_span = [position for position in self._region_at if start <= position <= end]
        core_positions = (
            pos
            for pos in in_span
            if self._region_at[pos] in core_regions and pos not in self._printed
        )
        excluded_regions = self._beside_article(
            core_regions, max(core_positions, default=end)
        )
        candidates = [
            pos
            for pos in in_span
            if self._region_at[pos] not in excluded_regions
            or self._leads_article(pos, body_regions[0])
        ]
        content_positions = [
            pos
            for pos in candidates
            if pos not in self._printed and not self._is_box_of_links(pos, core_regions)
        ]
        selected = (
            [
                pos
                for pos in candidates
                if content_positions[0] <= pos <= content_positions[-1]
            ]
            if content_positions
            else []
        )
        if selected and all(self._kinds[pos] != TokenKind.TITLE for pos in selected):
            selected[:0] = list(
                filter(
                    self._is_own_title,
                    takewhile(lambda pos: pos < start, self._region_at),
                )
            )[-1:]
        text_offsets = [0, *accumulate(self._page["sizes"])]
        return "\n".join(
            self._page["text"][text_offsets[pos] : text_offsets[pos + 1]]
            for pos in selected
        )

    def _match(self, template: dict[int, ClassMember]) -> dict[int, int]:
        """Build the regions and return, by position, the class of each text that occurs in every instance of its element."""
        template_texts = {}
        occurrences = Counter()
        stack = [(None, self._regions[0])]
        for position, (token, kind) in enumerate(
            zip(self._page["tokens"], self._kinds)
        ):
            (parent_member, region), member = stack[-1], template.get(token)
            if kind > TokenKind.END:
                self._region_at[position] = region
                if member and (
                    len(stack) == 1
                    or parent_member
                    and parent_member.leader == member.leader
                ):
                    template_texts[position] = member.leader
            elif kind == TokenKind.END:
                if stack.pop()[1] is not stack[-1][1]:
                    region.end = position
            else:
                if kind != TokenKind.PARAGRAPH:
                    occurrences[token] += 1
                    slot, region.has_parts = (
                        token,
                        occurrences[token] if member and member.fixed else 0,
                    ), True
                    in_boilerplate = region.in_furniture or kind == TokenKind.FURNITURE
                    region = _Region(
                        slot, kind, region, member, position, position, in_boilerplate
                    )
                    self._regions.append(region)
                stack.append((member, region))
        return template_texts

    def _without_copied_article(self, template_texts: dict[int, int]) -> set[int]:
        """Exclude classes formed by near-duplicate articles, which hold the page's title and most of its text."""
        size_by_class, title_classes = Counter(), set()
        for position in self._region_at:
            size_by_class[template_texts.get(position)] += self._page["sizes"][
                position
            ] * (self._kinds[position] != TokenKind.LINKS)
            if (
                self._kinds[position] == TokenKind.TITLE
                and not self._region_at[position].in_furniture
            ):
                title_classes.add(template_texts.get(position))
        article_classes = (
            set()
            if None in title_classes
            else {
                leader
                for leader in title_classes
                if size_by_class[leader] > size_by_class[None]
            }
        )
        return {
            position
            for position, leader in template_texts.items()
            if leader not in article_classes
        }

    def _per_record(self, prose: dict[Slot, float]) -> dict[Slot, float]:
        """Down-weight prose that is spread over many instances of a slot, such as comments."""
        return {
            slot: round(length / self._instances[slot] ** 0.5)
            for slot, length in prose.items()
        }

    def _main_slot(self, mean_prose: dict[Slot, float], main_slots: set[Slot]) -> Slot:
        """Select the host's article slot, falling back to the page's own markup and prose if the page fills none."""
        direct_prose = Counter()
        in_boilerplate = {region.slot: region.in_furniture for region in self._regions}
        for region in self._regions:
            direct_prose[region.slot] += region.prose
        page_scores = self._per_record(direct_prose)
        template_scores = self.prose_in_template()
        host_slot = max(
            template_scores,
            key=lambda slot: mean_prose.get(slot, template_scores[slot]),
            default=None,
        )
        if host_slot in main_slots and page_scores[host_slot]:
            return host_slot
        return max(
            page_scores,
            key=lambda slot: (
                page_scores[slot] > 0 and not in_boilerplate[slot],
                page_scores[slot],
            ),
        )

    def _extent(self, body_regions: list[_Region]) -> tuple[int, int]:
        """Return the span of the article element, falling back to the container with the title, then the slot itself."""
        container = next(
            (
                region
                for region in body_regions[0].outwards()
                if region.kind == TokenKind.ARTICLE
            ),
            body_regions[0],
        )
        parent = container.parent
        if (
            container.kind != TokenKind.ARTICLE
            and not container.has_title
            and parent
            and parent.has_title
            and parent.parent
        ):
            container = parent
        return container.start, max(container.end, body_regions[-1].end)

    def _beside_article(
        self, core_regions: set[_Region], last_text_pos: int
    ) -> set[_Region]:
        """Return boilerplate regions next to the main slot and repeated records after it, including their descendants."""
        excluded_regions = set()
        for region in self._regions:
            is_repeated = (
                not region.member.fixed
                if region.member
                else self._instances[region.slot] > 1
            )
            is_record = (
                is_repeated
                and region.kind != TokenKind.PART
                and (region.has_parts or region.parent not in core_regions)
            )
            is_peripheral = (
                region.kind == TokenKind.FURNITURE
                or is_record
                and region.start > last_text_pos
            )
            if region not in core_regions and (
                is_peripheral or region.parent in excluded_regions
            ):
                excluded_regions.add(region)
        return excluded_regions

    def _leads_article(self, position: int, body_region: _Region) -> bool:
        """Check whether a text block is a title in the article's own header."""
        return (
            self._kinds[position] == TokenKind.TITLE
            and position not in self._printed
            and position < body_region.end
        )

    def _is_box_of_links(self, position: int, core_regions: set[_Region]) -> bool:
        region = self._region_at[position]
        return (
            self._kinds[position] == TokenKind.LINKS
            and region not in core_regions
            and region.kind != TokenKind.PART
        )

    def _is_own_title(self, position: int) -> bool:
        """Check whether a text block is the page title. In boilerplate, only a template can rule out the site name."""
        region = self._region_at[position]
        is_title = (
            self._kinds[position] == TokenKind.TITLE and position not in self._printed
        )
        return is_title and (region.member is not None or not region.in_furniture)
