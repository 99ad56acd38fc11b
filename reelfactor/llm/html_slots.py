"""Match a page against its host's template and select the slots that contain the main content."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from reelfactor.llm.html_tokens import CONTAINERS, HEADINGS, Block, Page, Role

# A slot is treated as a link list if its share of non-link text is below this threshold.
_MIN_PLAIN_SHARE = 0.2
# Minimum text share for <article>/<main> markup, or a container's sibling paragraphs, to count.
_MIN_ARTICLE_SHARE = 0.1
# Minimum text share of a headline's section when there is no template to rule out the site name.
_MIN_HEADLINE_SECTION_SHARE = 0.25
# Text next to a headline is treated as a summary unless it exceeds this length ratio.
_MIN_BODY_TO_HEADLINE_RATIO = 8


class TemplateToken(NamedTuple):
    """A token's equivalence class, and its ``rank`` among the ``size`` tokens of that class.

    ``support`` is the number of pages containing the token. ``mean_chars`` is its mean non-link
    text length on those pages: a block's own text, or the text directly inside a tag's element.
    """

    token: int
    class_id: int
    rank: int
    size: int
    support: int
    slot: int
    mean_chars: float


Template = Mapping[int, TemplateToken]


def check_nesting(
    tokens: list[int], template: Template
) -> dict[int, tuple[bool, int | None]]:
    """Return ``(is_valid, parent_class)`` for each equivalence class in a page.

    A class is valid if its tokens appear in rank order in one or more complete runs, and
    overlapping runs are properly nested, one between two consecutive tokens of the other. If two
    classes interleave, the one with the lower ``(support, size)`` is marked invalid.
    """
    parents: dict[int, int | None] = {}
    invalid: set[int] = set()
    open_runs: dict[int, TemplateToken] = {}
    for entry in filter(None, map(template.get, tokens)):
        class_id = entry.class_id
        if class_id in invalid:
            continue
        parents.setdefault(class_id, next(reversed(open_runs), None))
        in_order = entry.rank == (
            open_runs[class_id].rank + 1 if class_id in open_runs else 0
        )
        open_runs[class_id] = entry
        while (
            in_order
            and (inner := next(reversed(open_runs.values()))).class_id != class_id
        ):
            if (inner.support, inner.size) > (entry.support, entry.size):
                in_order = False
            else:
                invalid.add(open_runs.pop(inner.class_id).class_id)
        if not in_order:
            invalid.add(class_id)
        if not in_order or entry.rank == entry.size - 1:
            del open_runs[class_id]
    return {
        class_id: (class_id not in invalid and class_id not in open_runs, parent)
        for class_id, parent in parents.items()
    }


def main_text(page: Page, template: Template) -> str:
    """Extract the headline and main content, excluding template text, boilerplate and link lists."""
    blocks = content_blocks(page)
    variable_blocks = [block for block in blocks if block.token not in template]
    if not variable_blocks:
        variable_blocks, template = blocks, {}
    weights = _weights(variable_blocks, template)
    main_roles = _find_main_slots(
        page, weights, _MIN_ARTICLE_SHARE if template else _MIN_HEADLINE_SECTION_SHARE
    )
    for role in page.roles:
        if role.parent in main_roles:
            main_roles.add(role)

    selected = [block for block in blocks if block.role in main_roles]
    template_chars = sum(
        len(block.text) for block in selected if block.token in template
    )
    # Keep the template text if it dominates the main slot: the pages are duplicates of one article.
    if template_chars < sum(weights[role] for role in main_roles):
        selected = [block for block in selected if block.token not in template]
    selected = _drop_link_lists(selected)
    if selected and not any(block.role.tag.name == "h1" for block in selected):
        preceding = blocks[: blocks.index(selected[0])]
        headlines = [
            b for b in preceding if b.role.tag.name == "h1" and b.token not in template
        ]
        selected = headlines[-1:] + selected
    return " ".join(block.text for block in selected)


def content_blocks(page: Page) -> list[Block]:
    """Return the blocks outside boilerplate elements.

    A container that wraps the headline and most of the page's text is not treated as boilerplate.
    """
    char_counts: Counter[Role | None] = Counter()
    for block in page.blocks:
        char_counts[block.role.furniture] += len(block.text)
    allowed_wrappers = {None}
    for block in page.blocks:
        wrapper = block.role.furniture
        if (
            block.role.tag.name == "h1"
            and 2 * (char_counts[wrapper] - len(block.text)) > char_counts.total()
        ):
            allowed_wrappers.add(
                wrapper if wrapper and wrapper.tag.name in CONTAINERS else None
            )
    return [block for block in page.blocks if block.role.furniture in allowed_wrappers]


def _weights(blocks: list[Block], template: Template) -> Counter[Role]:
    """Weight each role by its direct variable text length: the host mean if known, else this page's."""
    variable_chars: Counter[int] = Counter()
    for entry in template.values():
        total_chars = entry.mean_chars * entry.support
        variable_chars[entry.slot] += (
            total_chars if entry.token == entry.slot else -total_chars
        )
    weights: Counter[Role] = Counter()
    for block in blocks:
        if entry := template.get(block.role.token):
            weights[block.role] = max(variable_chars[entry.token] / entry.support, 1)
        else:
            weights[block.role] += block.plain_chars
    return weights


def _find_main_slots(
    page: Page, direct_weights: Counter[Role], min_section_share: float
) -> set[Role]:
    """Find the main content slots by descending while one child container has most of the weight.

    The search starts at the headline's container and is restricted to ``<article>``/``<main>``
    content. Either hint is ignored if it covers so little of the page that it is likely a teaser.
    When descending past the headline, sibling parts of a split article body are included too.
    """
    weights = direct_weights.copy()
    article_weights: Counter[Role] = Counter(
        {role: direct_weights[role] for role in direct_weights if role.in_article}
    )
    paragraph_weights = Counter(
        {role: direct_weights[role] for role in direct_weights if role.tag.name == "p"}
    )
    for role in reversed(page.roles[1:]):
        weights[role.parent] += weights[role]
        article_weights[role.parent] += article_weights[role]
        # Paragraphs inside list items or separate articles are comments or teasers.
        if role.tag.name not in ("li", "article"):
            paragraph_weights[role.parent] += paragraph_weights[role]
    root = page.roles[0]
    if article_weights[root] >= _MIN_ARTICLE_SHARE * weights[root]:
        weights = article_weights
    headline_containers = {
        role: _find_headline_container(role, weights)
        for role in direct_weights
        if role.tag.name == "h1"
    }
    headline = max(
        headline_containers,
        key=lambda role: weights[headline_containers[role]],
        default=None,
    )
    slot = headline_containers.get(headline, root)
    if weights[slot] < min_section_share * weights[root]:
        slot, headline = root, None

    after_headline = (
        set(page.roles[page.roles.index(headline) + 1 :]) if headline else set()
    )
    slots: set[Role] = set()
    while slot.tag.name != "article" and slot.children:
        heaviest = max(slot.children.values(), key=weights.__getitem__)
        weights_by_tag: Counter[str] = Counter()
        for role in slot.children.values():
            weights_by_tag[role.tag.name] += weights[role]
        if (
            heaviest.tag.name not in CONTAINERS
            or 2 * weights[heaviest] <= weights[slot]
            or weights_by_tag["p"] >= _MIN_ARTICLE_SHARE * weights[slot]
            # Anonymous leaf containers next to a headline are treated as paragraphs.
            or (
                weights_by_tag["h1"]
                and heaviest.tag.is_anonymous
                and not heaviest.children
            )
        ):
            break
        if heaviest in after_headline and heaviest.tag.name != "article":
            siblings = {
                r for r in slot.children.values() if r in after_headline and weights[r]
            } - {heaviest}
            containers = {role for role in siblings if role.tag.name in CONTAINERS}
            if body_sections := {
                r
                for r in containers
                if paragraph_weights[r] and r.tag.name != "article"
            }:
                slots |= body_sections | (siblings - containers)
        slot = heaviest
    return slots | {slot}


def _find_headline_container(headline: Role, weights: Counter[Role]) -> Role:
    """Return the enclosing article, else the nearest ancestor with enough body text, else the root."""
    ancestors = []
    while role := (ancestors[-1] if ancestors else headline).parent:
        if role.tag.name == "article":
            return role
        ancestors.append(role)
    threshold = _MIN_BODY_TO_HEADLINE_RATIO * weights[headline]
    return next(
        (role for role in ancestors if weights[role] > threshold), ancestors[-1]
    )


def _drop_link_lists(blocks: list[Block]) -> list[Block]:
    excess_plain_chars: Counter[Role] = Counter()
    for block in blocks:
        excess_plain_chars[block.role] += block.plain_chars - _MIN_PLAIN_SHARE * len(
            block.text
        )
    return [
        b
        for b in blocks
        if excess_plain_chars[b.role] >= 0 or b.role.tag.name in HEADINGS
    ]
