"""Features for classifying DOM nodes as main text, based on their markup, text and position in the tree."""

import re
from dataclasses import replace
from functools import cached_property

import numpy as np

from starwharf.llm.dom import BOILERPLATE_KEYWORDS, HEADING_TAGS, TEXT, Node

# A wrapper is an ancestor that contains the main text along with other nodes.
WRAPPER, CONTENT, BOILERPLATE = range(3)

# Initial (wrapper, content, boilerplate) weights for each feature, before training.
PRIOR_WEIGHTS = {
    "element": (0, 0, 0),
    "text": (-12, 0, 0),
    "paragraph": (-2, 0.3, 0),
    "heading": (-2, 0.3, 0),
    "in_headline": (0, 4, 0),
    "length": (0, 0.3, 0),
    "link_share": (0, 0, 1),
    "in_link_list": (0, 0, 9),
    "in_thread": (0, 0, 14),
    # Offsets each boilerplate child's contribution, so that many of them cannot outweigh the sibling prose.
    "clutter_children": (0.7, 0, 0),
    "above_landmark": (4, 0, 0),
    "in_landmark": (0, 4, 0),
    "beside_landmark": (0, 0, 7),
    "above_core": (1.5, 0, 0),
    "in_core": (0, 2, 0),
    "beside_core": (0, 0, 2),
    **{f"in_{kind}": (0, 0, 14) for kind in BOILERPLATE_KEYWORDS},
}

_PARAGRAPH_TAGS = {"p", "pre", "blockquote"}
_CONTAINER_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "form",
    "center",
    "table",
    "tbody",
    "tr",
    "td",
}
_SEMANTIC_TAGS = {"article", "main", "section", "nav", "header", "footer", "aside"}
# Matches a comment section heading in English, German, French or Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)[\d\W]*",
    re.IGNORECASE,
)


class Page:
    """The DOM nodes of one page and their subtree statistics."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.parents = [node.parent for node in nodes]
        # The subtree rooted at node i is nodes[i:ends[i]].
        ends = list(range(1, len(nodes) + 1))
        for index in range(len(nodes) - 1, 0, -1):
            ends[self.parents[index]] = max(ends[self.parents[index]], ends[index])
        self._ends = np.array(ends)
        self._tagged: dict[frozenset[str], np.ndarray] = {}
        self.is_text = self._has_tag({TEXT})
        self._chars = np.array([len(node.text) for node in nodes])
        self._link_chars = np.array([node.link_chars for node in nodes])
        self._holds_headline = self._below(self._has_tag({"h1"})) > 0

    def variants(self) -> list["Page"]:
        """Return the page and its augmented variants: one without landmarks and one with anonymous div elements.

        A variant is skipped if it leaves unmarked boilerplate in its core. That is indistinguishable from the
        article, so the model would learn to drop real paragraphs.
        """
        without_landmarks = [replace(node, landmark=None) for node in self.nodes]
        without_hints = (
            replace(node, clutter=frozenset()) for node in without_landmarks
        )
        plain_page = Page(
            [
                replace(node, tag="div") if node.tag in _SEMANTIC_TAGS else node
                for node in without_hints
            ]
        )

        def is_valid_variant(variant: Page) -> bool:
            in_core = variant._relative_to(variant._core(), "core")["in_core"]
            return not (
                in_core & self.is_text & self._is_set_aside & ~variant._is_set_aside
            ).any()

        return [self, *filter(is_valid_variant, (Page(without_landmarks), plain_page))]

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node and one column per `PRIOR_WEIGHTS` entry."""
        values = {
            "element": ~self.is_text,
            "text": self.is_text,
            "paragraph": self._has_tag(_PARAGRAPH_TAGS),
            "heading": self._has_tag(HEADING_TAGS),
            "in_headline": self._within(self._has_tag({"h1"})) & (self._prose > 0),
            "length": np.log1p(self._chars) / 5,
            "link_share": self._link_share,
            "in_link_list": self._in_link_list,
            "in_thread": self._in_thread,
            "clutter_children": self._count_children(self._is_set_aside)
            * (self._prose > 0),
            **self._relative_to(self._landmark, "landmark"),
            **self._relative_to(self._core(), "core"),
            **self._in_clutter,
        }
        features = np.zeros((len(self.nodes), len(PRIOR_WEIGHTS)), np.float32)
        for column, name in enumerate(PRIOR_WEIGHTS):
            if name in values:
                features[:, column] = values[name]
        return features

    def declared_main(self) -> np.ndarray | None:
        """Return whether the markup labels each text block as main text, or None if the page has no landmark."""
        if self._landmark is None:
            return None
        return (self._relative_to(self._landmark, "it")["in_it"] & ~self._is_set_aside)[
            self.is_text
        ]

    def states(self, is_main: list[bool]) -> np.ndarray:
        """Derive the state of every node from the text block labels."""
        main_mask = np.zeros(len(self.nodes), bool)
        main_mask[self.is_text] = is_main
        main_counts = self._below(main_mask)
        states = np.where(main_counts > 0, CONTENT, BOILERPLATE)
        if main_mask.any():
            states[
                np.flatnonzero((main_counts == main_counts[0]) & ~self.is_text)[:-1]
            ] = WRAPPER
        return states

    def _has_tag(self, tags: set[str]) -> np.ndarray:
        if (key := frozenset(tags)) not in self._tagged:
            self._tagged[key] = np.array([node.tag in tags for node in self.nodes])
        return self._tagged[key]

    def _is_landmark(self, kind: str) -> np.ndarray:
        return np.array([node.landmark == kind for node in self.nodes])

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.cumsum(values)
        return prefix_sums[self._ends - 1] - prefix_sums + values

    def _count_children(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(np.array(self.parents[1:], int), mask[1:], len(self.nodes))

    def _within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in `mask`."""
        return np.maximum.accumulate(self._ends * mask) > np.arange(len(mask))

    def _relative_to(self, node: int | None, name: str) -> dict[str, np.ndarray]:
        if node is None:
            return {}
        indices = np.arange(len(self.nodes))
        is_ancestor = (indices < node) & (node < self._ends)
        in_subtree = (node <= indices) & (indices < self._ends[node])
        return {
            f"above_{name}": is_ancestor,
            f"in_{name}": in_subtree,
            f"beside_{name}": ~is_ancestor & ~in_subtree,
        }

    @cached_property
    def _link_share(self) -> np.ndarray:
        return self._below(self._link_chars) / np.maximum(self._below(self._chars), 1)

    @cached_property
    def _in_link_list(self) -> np.ndarray:
        has_many_links = self._below(np.array([node.links for node in self.nodes])) >= 3
        in_paragraph = self._within(self._has_tag(_PARAGRAPH_TAGS))
        has_prose = self._holds_headline | (
            self._below((self._chars - self._link_chars) * in_paragraph) > 0
        )
        plain_chars = self._below(
            (self._chars - self._link_chars)
            * ~self._within(self._has_tag(HEADING_TAGS))
        )
        return self._within(
            has_many_links
            & (self._below(self._link_chars) > 1.5 * plain_chars)
            & ~has_prose
        )

    @cached_property
    def _in_thread(self) -> np.ndarray:
        """Mask of comments with no identifying name, detected by their heading or as secondary article elements."""
        return self._under_thread_caption() | self._within(
            self._is_comment_article() & ~self._holds_headline
        )

    def _under_thread_caption(self) -> np.ndarray:
        """Flag nodes from a comments heading to the end of its section, unless it is a subheading amid paragraphs."""
        section_ends = np.zeros(len(self.nodes), int)
        for heading in np.flatnonzero(self._has_tag(HEADING_TAGS - {"h1"})).tolist():
            section = self.parents[heading]
            next_node = self._ends[heading]
            if next_node == heading + 2 and _COMMENTS_HEADING.fullmatch(
                self.nodes[heading + 1].text
            ):
                starts_section = (
                    section > 0
                    and heading == section + 1
                    and not self.nodes[section].landmark
                )
                if (
                    starts_section
                    or next_node == self._ends[section]
                    or self.nodes[next_node].tag not in _PARAGRAPH_TAGS
                ):
                    section_ends[heading] = self._ends[section]
        return np.maximum.accumulate(section_ends) > np.arange(len(section_ends))

    def _is_comment_article(self) -> np.ndarray:
        """Flag articles nested in one with its own paragraphs, or multiple headingless ones next to the main text."""
        articles = self._is_landmark("article")
        if articles.sum() < 2:
            return np.zeros_like(articles)
        in_article = self._within(articles)
        paragraphs = self._has_tag(_PARAGRAPH_TAGS)
        nested = articles & in_article[self.parents]
        if nested.any():
            return nested & (paragraphs & in_article & ~self._within(nested)).any()
        has_main_text = (
            self._count_children(self._has_tag({"h1"}) & ~in_article)
            * self._count_children(paragraphs)
        ).any()
        without_heading = articles & (self._below(self._has_tag(HEADING_TAGS)) == 0)
        return without_heading & has_main_text & (without_heading.sum() > 1)

    @cached_property
    def _in_clutter(self) -> dict[str, np.ndarray]:
        """For each kind of boilerplate, a mask of nodes in an element marked as such, unless it wraps the article."""
        return {
            f"in_{kind}": self._within(
                np.array([kind in node.clutter for node in self.nodes])
                & ~self._excused(kind)
            )
            for kind in frozenset().union(*(node.clutter for node in self.nodes))
        }

    def _excused(self, kind: str) -> np.ndarray:
        """Flag boilerplate exemptions: an article may have its own header, and a form or sidebar may wrap the page."""
        if kind == "header":
            in_article = self._within(self._has_tag({"article", "main"}))
            headline_counts = np.cumsum(self._has_tag({"h1"}))
            has_last_headline = self._holds_headline & (
                headline_counts[self._ends - 1] == headline_counts[-1]
            )
            in_article |= has_last_headline & (
                np.cumsum(self._in_link_list)[self.parents] > 0
            )
            return self._wraps_article | in_article & (
                self._below(self._has_tag(HEADING_TAGS)) > 0
            )
        if kind in ("form", "sidebar"):
            has_main_text = self._holds_headline & (
                self._below(self._has_tag(_PARAGRAPH_TAGS)) > 0
            )
            return self._wraps_article | has_main_text & self._has_tag(_CONTAINER_TAGS)
        return self._wraps_article

    @cached_property
    def _wraps_article(self) -> np.ndarray:
        content_roots = self._is_landmark(
            "main"
        ) | self._holds_headline & self._has_tag({"article"})
        return (self._below(content_roots) > 0) & self._has_tag(_CONTAINER_TAGS)

    @cached_property
    def _is_set_aside(self) -> np.ndarray:
        return np.any(
            [self._in_link_list, self._in_thread, *self._in_clutter.values()], axis=0
        )

    @cached_property
    def _prose(self) -> np.ndarray:
        """The character count of each node's subtree, excluding links and boilerplate."""
        return self._below((self._chars - self._link_chars) * ~self._is_set_aside)

    @cached_property
    def _landmark(self) -> int | None:
        """Index of the article, or else main element, with the most prose. Short articles among others are teasers."""
        articles = self._is_landmark("article") & ~self._is_set_aside
        headline_articles = articles & self._holds_headline
        if not headline_articles.any():
            articles &= ~self._is_teaser()
        dominant_articles = articles & (2 * self._prose >= self._prose[0])
        for candidates in (
            headline_articles,
            dominant_articles,
            self._is_landmark("main"),
            articles & (articles.sum() == 1),
        ):
            if candidates.any():
                return self._with_title(
                    int(np.where(candidates, self._prose, -1).argmax())
                )
        return None

    def _is_teaser(self) -> np.ndarray:
        """Flag nodes containing a linked heading, if the page has a headline and paragraphs outside its articles."""
        outside_prose = (self._prose > 0) & ~self._within(self._is_landmark("article"))
        has_main_text = (outside_prose & self._has_tag({"h1"})).any() and (
            outside_prose & self._has_tag(_PARAGRAPH_TAGS)
        ).any()
        return has_main_text & (
            self._below(self._has_tag(HEADING_TAGS) & (self._link_share > 0.9)) > 0
        )

    def _with_title(self, body: int) -> int:
        """Return the nearest ancestor that starts with a higher-level heading than `body`, or else `body` itself.

        A heading that starts the whole page, or is separated from the body by a menu, is treated as the site title.
        """
        if self._holds_headline[body] or not self._prose[body]:
            return body
        indices = np.arange(body + 1)
        text_nodes = np.flatnonzero(self.is_text & (self._prose > 0))
        path = indices[body < self._ends[indices]]
        first_text_nodes = text_nodes[np.searchsorted(text_nodes, path)]
        heading_ranks = (
            2 * self._within(self._has_tag({"h1"}))
            + self._within(self._has_tag({"h2"}))
        )[first_text_nodes]
        if heading_ranks[-1] and self.nodes[body].landmark:
            return body
        menu_counts = np.cumsum(
            self._in_link_list | self._in_clutter.get("in_menu", False)
        )
        chars = self._below(self._chars)
        candidates = path[
            (heading_ranks > heading_ranks[-1])
            & (menu_counts[first_text_nodes] == menu_counts[body])
            & (chars[path] < chars[0])
        ]
        return int(candidates[-1]) if len(candidates) else body

    def _core(self) -> int:
        """Descend from the root through the containers holding most of the prose, to the first with its own paragraphs."""
        is_content = self._has_tag(_PARAGRAPH_TAGS | {"h1"}) & (self._prose > 0)
        has_content_child = self._count_children(is_content) > 0
        # A container with a single text block is treated as a paragraph.
        has_multiple_blocks = self._below(self.is_text) > 1
        is_candidate = self._has_tag(_CONTAINER_TAGS) & (
            has_content_child & ~self._holds_headline | has_multiple_blocks
        )
        core = 0
        for index in np.flatnonzero(is_candidate).tolist():
            min_prose_ratio = (
                0.2 if self._holds_headline[index] and has_content_child[index] else 0.5
            )
            if (
                self.parents[index] == core
                and self._prose[index] > min_prose_ratio * self._prose[core]
            ):
                core = index
                if has_content_child[core]:
                    break
        return self._with_title(core)
