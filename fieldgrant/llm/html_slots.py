"""Match a page against its site's template and extract the article from the template's slots.

Weak signals, such as a keyword in a class name, are only used to locate the article. Text within it
is removed if it matches the template or is explicitly marked as noise. Ambiguous text is kept.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import accumulate, pairwise

from fieldgrant.llm.html_pages import (
    AD_KEYWORDS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    Page,
    tokenize_name,
)

NOISE_TAGS = frozenset(["aside", "dialog", "footer", "form", "menu", "nav"])
BOX_TAGS = CONTAINER_TAGS - {"td"} | {"ol", "ul"}
RECORD_TAGS = frozenset(["article", "div", "li", "section"])

# Captions that introduce ads, teasers and comments in four languages. Must match the whole block.
NOISE_CAPTION = re.compile(
    r"(?:ads?|advert(?:isement)?s?|paid (?:for|content)|sponsored(?: content| links)?|promoted"
    r"|anzeige|werbung|publicité|publicidad"
    r"|read (?:more|next|on)|related(?: articles| posts| stories)?|share this"
    r"|(?:\d+ )?(?:comments?|replies|kommentare|commentaires|comentarios)"
    r"|leave a (?:comment|reply))[\s:()\d]*",
    re.IGNORECASE,
)

# An ad consists of a caption plus an optional headline, text and link.
MAX_AD_BLOCKS = 4

# Per-character weights for scoring candidate article regions: boilerplate, text in a record, text
# in article markup, text under the title, and the decay applied for each enclosing region.
BOILERPLATE_WEIGHT = 0.05
RECORD_WEIGHT = 0.2
ARTICLE_WEIGHT = 4
TITLE_WEIGHT = 3
OUTWARD_WEIGHT = 0.5

# If less than this share of the article region varies, the site's pages are treated as duplicates.
MIN_VARYING_SHARE = 0.25

# A list or container outside the article body is a menu if its non-link text is below this share.
MIN_PROSE_SHARE = 0.3


class Template:
    """A site's nested equivalence classes, built from `html_extraction.infer_templates` rows."""

    def __init__(self, rows: Iterable[Mapping] = ()):
        self.fixed: set[int] = set()
        self.slots: dict[int, tuple[float, float]] = {}
        self.record_class: dict[int, int] = {}
        self.members: dict[int, list[int]] = defaultdict(list)
        self._class_of: dict[int, int] = {}
        self._outer: dict[int, int] = {}
        self._pages: dict[int, int] = {}
        for row in rows:
            token, class_id = row["token"], row["class_id"]
            self._class_of[token], self._pages[class_id] = class_id, row["pages"]
            if row.get("parent_class", class_id) != class_id:
                self._outer.setdefault(class_id, row["parent_class"])
            if row["kind"] == "text":
                self.fixed.add(token)
            else:
                self.slots[token] = row["varying"], row["stock"]
            if row["kind"] == "record":
                self.record_class[token] = class_id
                self.members[class_id].append(token)

    def is_optional_in(self, token: int, outer_token: int) -> bool:
        """Return whether `token`'s class is nested in `outer_token`'s and occurs on fewer pages."""
        class_id = self._class_of.get(token)
        outer_class_id = self._class_of.get(outer_token)
        class_path = [class_id]
        while (
            class_path[-1] in self._outer
            and self._outer[class_path[-1]] not in class_path
        ):
            class_path.append(self._outer[class_path[-1]])
        return (
            outer_class_id in class_path[1:]
            and self._pages[class_id] < self._pages[outer_class_id]
        )

    def records_in(self, page: Page) -> set[int]:
        """Return the first token of each record class whose tokens repeat in order on the page."""
        tokens_by_class = defaultdict(list)
        for token in filter(self.record_class.__contains__, page.tokens):
            tokens_by_class[self.record_class[token]].append(token)
        return {
            tokens[0]
            for class_id, tokens in tokens_by_class.items()
            if tokens
            == self.members[class_id] * (len(tokens) // len(self.members[class_id]))
        }


def extract_article_text(page: Page, template: Template) -> str:
    """Return the article's blocks in document order, one per line, or an empty string if none."""
    return "\n".join(
        page.blocks[i].text for i in _TemplateOverlay(page, template).article_blocks()
    )


def _is_noise_caption(block: Block) -> bool:
    return NOISE_CAPTION.fullmatch(block.text) is not None


class _TemplateOverlay:
    def __init__(self, page: Page, template: Template):
        self._page, self._template = page, template
        blocks = page.blocks
        self._totals = {
            metric: [0, *accumulate(values)]
            for metric, values in {
                "length": (len(block.text) for block in blocks),
                "prose": (block.prose for block in blocks),
                "titles": (block.element.tag == "h1" for block in blocks),
                "headings": (
                    block.element.tag in HEADING_TAGS and block.prose > 0
                    for block in blocks
                ),
                "chapters": (
                    b.element.tag in ("h1", "h2", "h3") and b.prose > 0 for b in blocks
                ),
            }.items()
        }
        record_tokens = template.records_in(page)
        self._articles = self._with_content(
            e for e in page.elements if e.tag == "article"
        )
        self._furniture = self._with_content(filter(self._is_furniture, page.elements))
        self._records = self._with_content(
            element
            for element in page.elements
            if element.token in record_tokens
            and element.tag in RECORD_TAGS
            and not self._sum("chapters", element)
        )

    def article_blocks(self) -> list[int]:
        """Return the sorted indices of the article's blocks."""
        slot = self._main_slot()
        if slot is None:
            return []
        container, first, end = self._extent(slot)
        varying_chars, boilerplate_chars = self._template.slots.get(slot.token, (1, 0))
        template_tokens = (
            self._template.fixed
            if varying_chars >= MIN_VARYING_SHARE * (varying_chars + boilerplate_chars)
            else set()
        )
        ancestors = set(self._outward(slot))
        blocks = self._page.blocks
        non_ancestors = [
            element for element in self._page.elements if element not in ancestors
        ]
        noise_elements = self._with_content(filter(self._is_insert, non_ancestors))
        menus = self._with_content(filter(self._is_menu, non_ancestors))

        body_indices = [
            i for i in range(first, end) if blocks[i].element not in noise_elements
        ]
        candidates = [i for i in body_indices if blocks[i].token not in template_tokens]
        likely_boilerplate = menus | self._furniture
        start = self._start(container, candidates, likely_boilerplate)
        candidates = [
            i
            for i in candidates
            if i >= start or blocks[i].element not in likely_boilerplate
        ]
        stop = self._stop(container, candidates, menus)
        selected = {i for i in candidates if i < stop}
        headline_indices = self._headline(container, first, end, template_tokens)
        selected.update(
            i for i in headline_indices if blocks[i].element not in noise_elements
        )
        return sorted(selected | self._section_headings(body_indices, selected))

    def _sum(self, metric: str, element: Element) -> int:
        return self._totals[metric][element.end] - self._totals[metric][element.first]

    @staticmethod
    def _outward(element: Element | None) -> Iterable[Element]:
        while element:
            yield element
            element = element.parent

    def _with_content(self, roots: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        result = set(roots)
        for element in self._page.elements if result else ():
            if element.parent in result:
                result.add(element)
        return result

    def _is_furniture(self, element: Element) -> bool:
        """Return whether the element is likely boilerplate, to skip when locating the article."""
        if element.tag == "header":
            return element not in self._articles and element.parent.tag not in (
                "main",
                "section",
            )
        has_boilerplate_hint = (
            element.naming.hints_at_furniture and element.parent not in self._articles
        )
        return self._is_insert(element) or (
            has_boilerplate_hint and not self._wraps_page(element)
        )

    def _holds_most(self, element: Element) -> bool:
        return 2 * self._sum("prose", element) > self._totals["prose"][-1]

    def _wraps_page(self, element: Element) -> bool:
        return self._holds_most(element) and self._sum("titles", element) > 0

    def _is_insert(self, element: Element) -> bool:
        """Return whether a tag, class, id, role or caption explicitly marks an element as noise."""
        if (
            element.first == element.end
            or element.tag in HEADING_TAGS
            or self._wraps_page(element)
        ):
            return False
        if element.tag in NOISE_TAGS:
            return element.parent.tag not in ("blockquote", "figure")
        first_block = self._page.blocks[element.first]
        hints = element.naming
        if element.tag not in BOX_TAGS:
            return not AD_KEYWORDS.isdisjoint(hints.insert)
        if first_block.element.tag in HEADING_TAGS:
            is_anchor = hints.by_id and hints.insert <= tokenize_name(first_block.text)
            return bool(hints.insert) and not is_anchor
        num_blocks = element.end - element.first
        is_small = num_blocks <= MAX_AD_BLOCKS and not self._holds_most(element)
        has_caption = element.tag == "div" and first_block.element.region is element
        return bool(
            hints.insert
            or (is_small and has_caption and _is_noise_caption(first_block))
        )

    def _main_slot(self) -> Element | None:
        """Return the region with the most variable text, by site average or else on this page."""
        size_by_region = Counter()
        size_by_token = Counter()
        for block in self._page.blocks:
            size = block.prose * (
                BOILERPLATE_WEIGHT if block.token in self._template.fixed else 1
            )
            size_by_region[block.element.region] += size
            size_by_token[block.element.region.token] += size

        elements = self._page.elements
        articles = self._with_content(
            e for e in elements if e.tag in ("article", "main")
        )
        titled_regions = self._titled_regions()
        scores: dict[Element, float] = defaultdict(float)
        for region in reversed(elements):
            if region.region is not region or region in self._furniture:
                continue
            size = size_by_region[region]
            if region.token in self._template.slots:
                varying_chars, boilerplate_chars = self._template.slots[region.token]
                share = (
                    size / size_by_token[region.token]
                    if size_by_token[region.token]
                    else 1
                )
                size = (varying_chars + BOILERPLATE_WEIGHT * boilerplate_chars) * share
            size *= RECORD_WEIGHT if region in self._records else 1
            size *= TITLE_WEIGHT if region in titled_regions else 1
            scores[region] += size * (ARTICLE_WEIGHT if region in articles else 1)
            if region.parent:
                scores[region.parent.region] += OUTWARD_WEIGHT * scores[region]
        return max(
            (region for region in scores if scores[region]),
            key=scores.get,
            default=None,
        )

    def _titled_regions(self) -> set[Element]:
        """Return the regions containing each non-boilerplate title and the block after it."""
        content_blocks = [
            block
            for block in self._page.blocks
            if block.token not in self._template.fixed
            and block.element not in self._furniture
        ]
        title_pairs = (
            pair for pair in pairwise(content_blocks) if pair[0].element.tag == "h1"
        )
        return {block.element.region for pair in title_pairs for block in pair}

    def _extent(self, slot: Element) -> tuple[Element, int, int]:
        """Return the article container and block range, including siblings with the same token."""
        container = next((e for e in self._outward(slot) if e.tag == "article"), slot)
        while (
            container.tag == "section"
            and container.parent.parent
            and not self._sum("titles", container)
        ):
            container = container.parent
        if container.label in ("", "div", "td"):
            return container, container.first, container.end
        siblings = (e for e in self._page.elements if e.parent is container.parent)
        parts = [sibling for sibling in siblings if sibling.token == container.token]
        if len(parts) > 1 and container.parent.parent:
            return container.parent, container.parent.first, container.parent.end
        return container, parts[0].first, parts[-1].end

    def _is_menu(self, element: Element) -> bool:
        """Return whether the element is a list or container with high link density."""
        is_region = element.region is element and element.tag != "td"
        if not (is_region or element.tag in ("ol", "ul")) or self._sum(
            "titles", element
        ):
            return False
        return self._sum("prose", element) < MIN_PROSE_SHARE * self._sum(
            "length", element
        )

    def _start(
        self,
        container: Element,
        candidates: list[int],
        likely_boilerplate: set[Element],
    ) -> int:
        """Return the article's latest possible start index: its title or first content block."""
        blocks = self._page.blocks
        content_indices = [
            i for i in candidates if blocks[i].element not in likely_boilerplate
        ]
        title_indices = (
            i for i in content_indices + candidates if blocks[i].element.tag == "h1"
        )
        return next(
            title_indices,
            (
                content_indices[0]
                if content_indices and container not in self._articles
                else 0
            ),
        )

    def _stop(
        self, container: Element, candidates: list[int], menus: set[Element]
    ) -> int:
        """Return the article's exclusive end index, after which only menus and comments remain.

        The last paragraph is always included, unless its section's heading is a noise caption.
        After that paragraph, the article ends at the next template text or noise element.
        """
        blocks = self._page.blocks
        end = len(self._page.blocks)
        ancestors = set(self._outward(container))
        comments = self._with_content(
            element
            for element in self._records - ancestors
            if element.parent not in self._records
            and element.end - element.first > 1
            and self._template.is_optional_in(element.token, container.token)
        )
        trailing_noise = menus | comments
        candidate_set = set(candidates)
        body_indices = (
            i for i in reversed(candidates) if blocks[i].element.tag not in HEADING_TAGS
        )
        last_index = next(
            (i for i in body_indices if blocks[i].element not in trailing_noise), None
        )
        if last_index is None:
            return end
        for enclosing in self._outward(blocks[last_index].element):
            first_block = blocks[enclosing.first]
            is_section = (
                enclosing not in ancestors and first_block.element.tag in HEADING_TAGS
            )
            if is_section and _is_noise_caption(first_block):
                return enclosing.first

        def ends_article(index: int) -> bool:
            element = blocks[index].element
            if _is_noise_caption(blocks[index]):
                return True
            if element in comments:
                return container not in self._articles
            if element in menus and container.parent is None:
                return True
            return index not in candidate_set and element.tag not in HEADING_TAGS

        return next(filter(ends_article, range(last_index + 1, end)), end)

    def _section_headings(
        self, body_indices: list[int], selected: set[int]
    ) -> set[int]:
        """Return the indices of headings above selected text, even if they are template text."""
        blocks, open_headings, heading_indices = self._page.blocks, {}, set()
        for i in body_indices:
            tag = blocks[i].element.tag
            if tag in HEADING_TAGS:
                open_headings = {
                    level: heading
                    for level, heading in open_headings.items()
                    if level < tag
                }
            if i in selected:
                heading_indices.update(
                    heading for heading, end in open_headings.values() if i < end
                )
            elif tag in HEADING_TAGS and tag != "h1":
                ancestors = self._outward(blocks[i].element)
                open_headings[tag] = i, next(
                    (e.end for e in ancestors if e.end - e.first > 1), i
                )
        return heading_indices

    def _headline(
        self, container: Element, first: int, end: int, template_tokens: set[int]
    ) -> list[int]:
        """Return the indices of the nearest preceding title and its header, if none is inside."""
        blocks = self._page.blocks
        candidates = [i for i in range(end) if blocks[i].token not in template_tokens]
        title_indices = [i for i in candidates if blocks[i].element.tag == "h1"]
        if not title_indices or title_indices[-1] >= first:
            return []
        for element in self._outward(blocks[title_indices[-1]].element):
            if (
                element.tag == "header"
                and element.parent is container.parent
                and container.parent.parent
            ):
                return [i for i in candidates if element.first <= i < element.end]
        return [i for i in title_indices if blocks[i].element not in self._furniture][
            -1:
        ]
