"""Block features for the main-text model, based on ancestors, text and position on the page.

Features are purely descriptive. Their weights are learned from labelled pages.
"""

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

from tillbook.llm.page_blocks import HEADINGS, Block, Element, Page

# Tags and keywords in the class, id and role attributes that commonly identify a page section.
# An element is assigned the first matching role.
_ROLE_WORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "furniture": """ad ads adsense advert advertisement advertising adverts alert aside banner
        breadcrumb breadcrumbs button complementary consent contentinfo cookie cookies copyright
        dialog disclaimer foot footer form gdpr hidden label legal login masthead menu modal nav
        navbar navigation newsletter notice pager pagination popup promo rail recommended related
        search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser
        toolbar topbar widget""",
    "header": "head header",
    "article": "article articlebody entry post prose story",
    "main": "content main primary",
}
_ROLES = {role: frozenset(words.split()) for role, words in _ROLE_WORDS.items()}
_CONTENT_TAGS = ("article", "main")
_BOILERPLATE_ROLES = frozenset({"comments", "furniture"})

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_PHRASES = (
    "© advert cookie copyright newsletter privacy sponsor subscribe".split()
)


class BlockTransition(IntEnum):
    """The structural relationship between a block and the previous block."""

    SIBLING = 0
    NESTED = 1
    APART = 2
    OTHER_ROLE = 3


class _Ancestry(NamedTuple):
    """The tags and roles of an element and its ancestors. ``trail`` holds the last three roles."""

    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    trail: tuple[str, ...] = ("none",)


class PageOutline:
    """A page's structure, including its headline and core (the container with the most prose)."""

    def __init__(self, page: Page) -> None:
        self._blocks = page.blocks
        self._ancestry = _build_ancestries(page)
        self._containers = [block.container for block in page.blocks]
        self._sizes = Counter(self._containers)
        self._prose, self._links, chars_by_tag, seen_roles = (
            Counter(),
            Counter(),
            Counter(),
            set(),
        )
        for block, container in zip(page.blocks, self._containers):
            self._links[container] += 4 * block.plain_chars < len(block.text)
            if (block_roles := self._ancestry[block.element].roles).isdisjoint(
                _BOILERPLATE_ROLES
            ):
                self._prose[container] += block.plain_chars
                chars_by_tag[block.element.tag] += block.plain_chars
                seen_roles |= block_roles
        self._usual_tag = max(chars_by_tag, key=chars_by_tag.get, default="")
        self._headline = self._find_headline(page.title)
        self._best_role = next(
            (role for role in _CONTENT_TAGS if role in seen_roles), "none"
        )
        if self._headline is not None:
            headline_roles = self._ancestry[page.blocks[self._headline].element].roles
            self._best_role += " with headline" * (self._best_role in headline_roles)
        self._core = max(self._prose, key=self._prose.get, default=page.elements[0])

    def joints(self) -> Iterator[BlockTransition]:
        """Yield each block's transition type relative to the previous block."""
        if self._blocks:
            yield BlockTransition.APART
        trails = (self._ancestry[block.element].trail for block in self._blocks)
        for (previous_trail, previous), (trail, current) in pairwise(
            zip(trails, self._containers)
        ):
            if previous_trail != trail:
                yield BlockTransition.OTHER_ROLE
            elif previous is current:
                yield BlockTransition.SIBLING
            else:
                yield (
                    BlockTransition.NESTED
                    if previous.stop > current.first
                    else BlockTransition.APART
                )

    def features(self) -> Iterator[tuple[str, ...]]:
        """Yield the feature names for each block."""
        max_prose_chars = max(self._prose[self._core], 1)
        for index, (block, container) in enumerate(zip(self._blocks, self._containers)):
            ancestry = self._ancestry[block.element]
            tag = block.element.tag
            core = (
                _classify_relation(index, container, self._core)
                if len(self._blocks) > 1
                else "alone"
            )
            usual_tag = "heading" if tag in HEADINGS else str(tag == self._usual_tag)
            position_values = (
                core,
                self._beside_headline(index, container),
                usual_tag,
                3 * self._prose[container] // max_prose_chars,
                min(self._sizes[container], 4),
                min(len(self._blocks) - index, 3),
                -(-3 * self._links[container] // self._sizes[container]),
                _markup_similarity(container, self._core),
            )
            yield (
                _ancestor_features(ancestry, tag, container.tag)
                + _text_features(
                    ancestry.trail[-1], core, tag, usual_tag, *_summarize_block(block)
                )
                + _position_features(
                    ancestry.trail[-1],
                    self._best_role,
                    self._core.tag,
                    *position_values,
                )
            )

    def _find_headline(self, title: str) -> int | None:
        def score_heading(index: int) -> tuple:
            text, plain_chars, element = self._blocks[index]
            in_masthead = self._ancestry[element].roles == {"header"}
            return not in_masthead, plain_chars * (text in title), -int(element.tag[1])

        heading_indices = [
            index
            for index, (_, plain_chars, element) in enumerate(self._blocks)
            if element.tag in HEADINGS
            and plain_chars
            and self._ancestry[element].roles.isdisjoint(_BOILERPLATE_ROLES)
        ]
        return max(heading_indices, key=score_heading, default=None)

    def _beside_headline(self, index: int, container: Element) -> str:
        if self._headline is None:
            return "none"
        level = self._blocks[self._headline].element.tag
        if index <= self._headline:
            return f"{level} {'itself' if index == self._headline else 'before'}"
        section = self._containers[self._headline]
        contains_core = (
            section.first <= self._core.first and self._core.stop <= section.stop
        )
        return f"{level} {_classify_relation(index, container, section)} holds_core={contains_core}"


def has_boilerplate_phrase(text: str) -> bool:
    """Return whether the text contains a keyword typical of notices, adverts or small print."""
    lowered = text.lower()
    return any(phrase in lowered for phrase in _BOILERPLATE_PHRASES)


def _build_ancestries(page: Page) -> dict[Element, _Ancestry]:
    cumulative_chars = [0, *accumulate(block.plain_chars for block in page.blocks)]
    cumulative_h1s = [
        0,
        *accumulate(block.element.tag == "h1" for block in page.blocks),
    ]
    ancestries = {None: _Ancestry()}
    for element in page.elements:
        role = _infer_role(element.tag, element.names)
        first = element.first
        stop = element.stop
        # A form or a class such as "with-sidebar" can wrap a whole page without being boilerplate.
        if role in _BOILERPLATE_ROLES and cumulative_h1s[stop] > cumulative_h1s[first]:
            if element.tag in _CONTENT_TAGS:
                role = element.tag
            elif (
                2 * (cumulative_chars[stop] - cumulative_chars[first])
                > cumulative_chars[-1]
            ):
                role = None
        ancestries[element] = _extend_ancestry(
            ancestries[element.parent], element.tag, role
        )
    return ancestries


@lru_cache(maxsize=1 << 12)
def _infer_role(tag: str, names: str) -> str | None:
    words = {tag, *(word.lower() for word in _NAME_WORD.findall(names))}
    return next(
        (role for role, keywords in _ROLES.items() if not keywords.isdisjoint(words)),
        None,
    )


@lru_cache(maxsize=1 << 12)
def _extend_ancestry(above: _Ancestry, tag: str, role: str | None) -> _Ancestry:
    if role in (None, above.trail[-1]):
        return above._replace(tags=above.tags | {tag})
    return _Ancestry(
        above.tags | {tag}, above.roles | {role}, (*above.trail[-2:], role)
    )


def _classify_relation(index: int, container: Element, reference: Element) -> str:
    if not reference.first <= index < reference.stop:
        return "before" if index < reference.first else "after"
    return ("in", "below", "far below")[min(container.depth - reference.depth, 2)]


def _markup_similarity(container: Element, core: Element) -> str:
    """Compare a container's markup with the core's, as parts of a split article usually match."""
    if container is core or (container.tag, container.names) != (core.tag, core.names):
        return "itself" if container is core else "unlike"
    return f"named={bool(core.names)} sibling={container.parent is core.parent}"


def _summarize_block(block: Block) -> tuple[int, int, bool, bool]:
    """Return bucketed length and link density, plus sentence-ending and boilerplate flags."""
    text = block.text
    return (
        min(len(text).bit_length(), 10),
        round(4 * (1 - block.plain_chars / len(text))),
        text[-1] in ".!?。",
        has_boilerplate_phrase(text),
    )


@lru_cache(maxsize=1 << 12)
def _ancestor_features(
    ancestry: _Ancestry, tag: str, container: str
) -> tuple[str, ...]:
    role_path = ">".join(ancestry.trail)
    return (
        f"tag={tag}",
        f"tag={tag} container={container}",
        f"trail={role_path}",
        f"trail={role_path} heading={tag in HEADINGS}",
        *(f"ancestor={name}" for name in sorted(ancestry.tags)),
        *(f"within={role}" for role in sorted(ancestry.roles)),
    )


@lru_cache(maxsize=1 << 14)
def _text_features(
    role: str,
    core: str,
    tag: str,
    usual_tag: str,
    length: int,
    links: int,
    sentence: bool,
    stock: bool,
) -> tuple[str, ...]:
    base_features = (
        f"length={length}",
        f"links={links}",
        f"sentence={sentence}",
        f"stock={stock}",
    )
    return (
        *base_features,
        f"links={links} tag={tag}",
        f"links={links} usual_tag={usual_tag}",
        f"links={links} length={length}",
        *(f"{feature} {role} core={core}" for feature in base_features[1:]),
    )


@lru_cache(maxsize=1 << 14)
def _position_features(
    role: str,
    best_role: str,
    core_tag: str,
    core: str,
    headline: str,
    usual_tag: str,
    prose: int,
    siblings: int,
    from_end: int,
    links_beside: int,
    likeness: str,
) -> tuple[str, ...]:
    return (
        f"role={role}",
        f"role={role} best={best_role}",
        f"role={role} best={best_role} core={core}",
        f"headline={headline}",
        f"headline={headline} role={role}",
        f"headline={headline} core={core}",
        f"core={core} {core_tag} usual_tag={usual_tag}",
        f"core={core} {core_tag} usual_tag={usual_tag} from_end={from_end}",
        f"core={core} prose={prose} siblings={siblings}",
        f"core={core} links_beside={links_beside}",
        f"likeness={likeness} usual_tag={usual_tag}",
        f"likeness={likeness} headline={headline}",
        f"headline={headline} usual_tag={usual_tag}",
    )
