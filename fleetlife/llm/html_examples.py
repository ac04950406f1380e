"""Weakly supervised and synthetic training examples for the block labeller.

Pages that mark up their article are labelled from that markup, with no manual annotation. Their
text is also reused in synthetic layouts, some with no semantic markup and some with misleading
wrappers around the article, so that the labeller also learns from element extent, text length, link
density and neighbouring blocks.
"""

import html
import random
from collections.abc import Sequence
from itertools import compress

from fleetlife.llm.html_blocks import (
    BOILERPLATE_BITS,
    ROLE_BITS,
    ROLE_WORDS,
    TAG_BITS,
    Block,
    extract_leaf_blocks,
)

_CONTAINER_ROLES = ("article", "main")
_BOILERPLATE_ROLES = [role for role in ROLE_WORDS if role not in _CONTAINER_ROLES]
_ARTICLE_HEADLINE_BITS = ROLE_BITS["article"] | TAG_BITS["h1"]
_PLAIN_TAGS = ["p"] * 12 + [
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "address",
    "blockquote",
    "div",
    "pre",
]
# Maps article elements that contain multiple blocks to their possible child tags.
_NESTED_TAGS = {
    "blockquote": ["p"],
    "details": ["summary", "p"],
    "dl": ["dt", "dd"],
    "figure": ["figcaption"],
    "ol": ["li"],
    "section": ["h2", "p"],
    "table": ["caption", "th", "td"],
    "ul": ["li"],
}

Example = tuple[list[Block], list[bool]]


def label_from_markup(page: str) -> Example | None:
    """Return a page's blocks and markup-derived labels, or None if no article is clearly marked."""
    blocks = extract_leaf_blocks(page)
    for role in _CONTAINER_ROLES:
        labels = [
            bool(b.path & ROLE_BITS[role]) and not _is_boilerplate(b) for b in blocks
        ]
        if any(not block.path & BOILERPLATE_BITS for block in compress(blocks, labels)):
            return blocks, labels
    return None


def _is_boilerplate(block: Block) -> bool:
    is_headline = block.path & _ARTICLE_HEADLINE_BITS == _ARTICLE_HEADLINE_BITS
    return bool(block.path & BOILERPLATE_BITS & ~(ROLE_BITS["header"] * is_headline))


class LayoutGenerator:
    """Generates synthetic pages by placing the given texts in random layouts."""

    def __init__(self, texts: Sequence[str], seed: int):
        self._texts = texts
        self._random = random.Random(seed)
        self._labels, self._marked_share = [], 1.0

    def example(self) -> Example:
        """Generate a page and return its blocks with their ground-truth labels."""
        rng = self._random
        self._labels, self._marked_share = [], rng.choice([1.0, 1.0, 1.0, 0.5, 0.0])
        is_marked = rng.random() < 0.8 * self._marked_share
        container_role = rng.choice(_CONTAINER_ROLES) if is_marked else None
        before = self._clutter(rng.randint(0, 4), self._marked_share)
        if rng.random() < 0.05:
            body = before + self._clutter(rng.randint(1, 2), self._marked_share)
        else:
            content = self._wrapped(self._article(container_role))
            content += self._clutter(rng.randint(0, 2), self._marked_share)
            if container_role == "article" and rng.random() < 0.5:
                content = self._element("main", content)
            after = self._clutter(rng.randint(0, 2), self._marked_share)
            body = self._wrapped(before + self._wrapped(content) + after)
        page = rng.choice(["<html><body>", "<html><body><div>", "<body>", ""]) + body
        return extract_leaf_blocks(page), self._labels

    def _wrapped(self, inner_html: str) -> str:
        """Occasionally wrap the article in an element that is misleadingly marked as boilerplate."""
        rng = self._random
        if rng.random() < 0.85:
            return inner_html
        if rng.random() < 0.2:
            return f"<form>{inner_html}</form>"
        return f'<div class="{self._compound(rng.choice(_BOILERPLATE_ROLES))}">{inner_html}</div>'

    def _article(self, container_role: str | None) -> str:
        rng = self._random
        parts = [self._block("h1", 10, True)] if rng.random() < 0.8 else []
        if parts and container_role == "article" and rng.random() < 0.2:
            parts = [self._element("header", parts[0] + self._block("p", 6, False))]
        for _ in range(rng.choice([1, 2, 4, 8, 16])):
            if rng.random() < 0.25:
                tag = rng.choice(list(_NESTED_TAGS))
                child_tags = rng.choices(_NESTED_TAGS[tag], k=rng.randint(1, 3))
                items = (
                    self._block(child, rng.choice([2, 15, 40]), True)
                    for child in child_tags
                )
                parts.append(f"<{tag}>{''.join(items)}</{tag}>")
            else:
                tag = rng.choice(_PLAIN_TAGS)
                is_link = bool(container_role) and rng.random() < 0.05
                parts.append(
                    self._block(tag, 10 if tag[0] == "h" else 200, True, is_link)
                )
            if rng.random() < 0.2 * self._marked_share:
                parts.append(self._clutter(1, marked_share=1.0))
        extra_class = (
            self._compound(rng.choice(_BOILERPLATE_ROLES))
            if rng.random() < 0.12
            else ""
        )
        return self._element(container_role, "".join(parts), extra_class)

    def _clutter(self, n_sections: int, marked_share: float) -> str:
        rng, parts = self._random, []
        for role in rng.choices(_BOILERPLATE_ROLES, k=n_sections):
            is_marked = rng.random() < marked_share
            if role in ("menu", "sidebar", "footer") and rng.random() < 0.6:
                items = (
                    self._block("li", 4, False, True) for _ in range(rng.randint(2, 7))
                )
                inner_html = f"<ul>{''.join(items)}</ul>"
            else:
                tags = rng.choices(
                    ["p", "p", "div", "h3", "blockquote"], k=rng.randint(0, 3)
                )
                n_words = rng.choice([15, 200]) if is_marked else 15
                if role == "header" and is_marked and not any(self._labels):
                    tags, n_words = rng.choice([(tags, n_words), (["h1", *tags], 4)])
                inner_html = "".join(
                    self._block(tag, n_words, False) for tag in tags or ["span"]
                )
                if role in ("comments", "sidebar") and is_marked and rng.random() < 0.3:
                    inner_html = self._element(
                        rng.choice(["article", None]), inner_html
                    )
            parts.append(self._element(role if is_marked else None, inner_html))
        return "".join(parts)

    def _block(self, tag: str, n_words: int, label: bool, is_link: bool = False) -> str:
        self._labels.append(label)
        text = html.escape(" ".join(self._random.choice(self._texts).split()[:n_words]))
        return f"<{tag}><a>{text}</a></{tag}>" if is_link else f"<{tag}>{text}</{tag}>"

    def _element(self, role: str | None, inner_html: str, extra_class: str = "") -> str:
        """Wrap HTML in an element marked with `role`, or with a random class if `role` is None."""
        rng = self._random
        tag = rng.choice(["div", "div", "section"])
        class_name = self._word(role)
        if (
            role
            and (role_tag := ROLE_WORDS[role].split()[0]) in TAG_BITS
            and rng.random() < 0.5
        ):
            tag, class_name = role_tag, ""
        elif role and rng.random() < 0.5:
            class_name = self._compound(role)
        return f'<{tag} class="{class_name} {extra_class}">{inner_html}</{tag}>'

    def _compound(self, role: str) -> str:
        """Generate a compound class name like `cookie-bar`, `sticky-header` or `content-sidebar`."""
        suffix_role = self._random.choice([None, None, None, *_CONTAINER_ROLES])
        return f"{self._word(role)}-{self._word(suffix_role)}"

    def _word(self, role: str | None) -> str:
        if role:
            return self._random.choice(ROLE_WORDS[role].split())
        return "".join(self._random.choices("qxzjkw", k=4))
