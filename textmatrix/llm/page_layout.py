"""Identify a page's main content blocks from their counts of page-specific words.

The main content is the region with the most words unique to the page. Markup only weights those
counts, so a misleadingly named wrapper cannot cause an article to be dropped.
"""

from collections import Counter
from collections.abc import Sequence

from textmatrix.llm.html_blocks import ARTICLE, FORM, FRAME, HEADER, MAIN, Block, Page

# Block roles. Text repeated across a host is removed readily from LOOSE, never from HEADLINE.
OUTSIDE, LOOSE, DECLARED, HEADLINE = range(4)

# Word weight multipliers by region kind, and boosts for semantic markup and for a headline.
REGION_WEIGHTS = {MAIN: 1, ARTICLE: 1, FORM: 1 / 2, HEADER: 1 / 64, FRAME: 1 / 64}
DECLARED_EVIDENCE, HEADLINE_EVIDENCE = 4, 16
# Weight of words shared with other pages, which covers every word of a near-duplicate.
REPEATED_TEXT_WEIGHT = 1 / 16
# A main or article region this many times longer than the best region is not just a comment.
DOMINANCE_RATIO = 2
# Blocks above this link density are treated as navigation, unless marked up as main content.
MAX_LINK_SHARE = 0.5


def block_roles(
    page: Page, n_words: Sequence[float], n_unique: Sequence[float], has_template: bool
) -> list[int]:
    """Return each block's role. A title in a header is eligible only if ``has_template``."""
    weights = [
        (uniq + REPEATED_TEXT_WEIGHT * (n - uniq))
        * max(1 - block.link_share, REPEATED_TEXT_WEIGHT)
        for block, n, uniq in zip(page.blocks, n_words, n_unique)
    ]
    selected, roles = _main_regions(page, weights), []
    for block in page.blocks:
        is_declared = _is_semantic_main(page, block.region) and not block.doubted
        is_main = block.region in selected and (
            is_declared or block.link_share <= MAX_LINK_SHARE
        )
        roles.append(OUTSIDE if not is_main else DECLARED if is_declared else LOOSE)

    def is_headline_candidate(k: int) -> bool:
        kind = page.regions[page.blocks[k].region].kind
        if kind in (HEADER, FRAME):
            return kind == HEADER and has_template and n_unique[k] > 0
        return _is_semantic_main(page, page.blocks[k].region) or n_unique[k] > 0

    titles = [k for k, block in enumerate(page.blocks) if block.tag == "h1"]
    main_start = next((k for k, role in enumerate(roles) if role), 0)
    main_titles = [k for k in titles if page.blocks[k].region in selected][:1]
    for k in (
        main_titles
        or [k for k in titles if k < main_start and is_headline_candidate(k)][-1:]
    ):
        roles[k] = HEADLINE
    return roles


def main_content_range(blocks: Sequence[Block], n_words: Sequence[float]) -> range:
    """Return the block range of the container holding the majority of a page's words.

    This separates an article from unmarked comments. The range extends back to the title if that
    comes earlier. If no container holds a majority, the range covers all blocks.
    """
    weights = Counter({0: 0})
    for block, n in zip(blocks, n_words):
        weights[block.container] += n
    container, weight = weights.most_common(1)[0]
    if 2 * weight <= weights.total():
        return range(len(blocks))
    title = next(
        (k for k, block in enumerate(blocks) if block.tag == "h1" and n_words[k]), None
    )
    indices = [k for k, block in enumerate(blocks) if block.container == container]
    start = indices[0]
    end = indices[-1] + 1
    depth = blocks[indices[0]].depth
    while start and blocks[start].shared_depth >= depth:
        start -= 1
    while end < len(blocks) and blocks[end].shared_depth >= depth:
        end += 1
    return range(start if title is None else min(start, title), end)


def _is_semantic_main(page: Page, region: int) -> bool:
    return page.regions[region].kind in (MAIN, ARTICLE)


def _main_regions(page: Page, weights: Sequence[float]) -> set[int]:
    """Return the top-scoring region, plus equivalent or much longer main and article regions.

    A frame is a candidate only if it has a headline and text, which indicates a content wrapper
    that is merely named like a frame.
    """
    words, titled, trust = Counter(), set(), [1.0]
    for block, weight in zip(page.blocks, weights):
        words[block.region] += weight * (block.tag != "h1")
        titled.update([block.region] * (block.tag == "h1"))
    for region in page.regions[1:]:
        trust.append(trust[region.parent] * REGION_WEIGHTS[region.kind])

    def score(k: int) -> float:
        boost = DECLARED_EVIDENCE ** _is_semantic_main(page, k) * HEADLINE_EVIDENCE ** (
            k in titled
        )
        return words[k] * trust[k] * boost

    def is_candidate(k: int) -> bool:
        kind = page.regions[k].kind
        return kind != HEADER and (kind != FRAME or k in titled and words[k] > 0)

    def should_include(k: int) -> bool:
        is_peer = page.regions[k] == page.regions[best] and (k in titled) == (
            best in titled
        )
        is_dominant = (
            words[k] > DOMINANCE_RATIO * words[best] and trust[k] >= trust[best]
        )
        return k == best or _is_semantic_main(page, k) and (is_peer or is_dominant)

    best = max(filter(is_candidate, words), key=score, default=None)
    return set() if best is None else set(filter(should_include, words))
