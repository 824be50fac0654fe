"""Page texts on odd markup, and the alignment of pages against one that tries every choice."""

from __future__ import annotations

import random
import time
from functools import cache

import pytest

from wicketline.llm import html_text


def _texts(html: str) -> list[str]:
    return [text for _, text in html_text.blocks(html)[1]]


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<article><p>One<svg width=\"1\"/> two</p><p>Three</article>", ["One two", "Three"]),
        ("<article><svg><title>x</title></svg><p>Three</article>", ["Three"]),
        ("<div/>One<p class=\"a\"\">Two</p><p title=it's>Three</p>", ["One", "Two", "Three"]),
        ("<p title=\"a > b\">One</p><p title = 'a > b'>Two<p title=\"cut>Three", ["One", "Two", "Three"]),
        ("<p>One<script>if (a < b) {}</script> two</p><style>p {}</style>", ["One two"]),
        ("", []),
    ],
)
def test_odd_markup(html, texts):
    assert _texts(html) == texts


def test_deeply_nested_elements():
    html = "".join(f"<div>{i} " for i in range(5000))
    assert _texts(html) == [str(i) for i in range(5000)]
    packed = html_text._packed(html_text.blocks(html)[0])
    assert html_text.wrapper_nodes(packed, packed) == list(range(5001))


def test_many_blocks_with_names_of_their_own():
    names = ["".join(random.Random(i).choices("abcdefgh", k=12)) for i in range(3000)]
    one, other = ("".join(f"<div id={n}>x</div>" for n in order) for order in (names, names[1500:] + names[:1499]))
    start = time.perf_counter()
    found = html_text.align(html_text.blocks(one)[0], html_text.blocks(other)[0])
    assert time.perf_counter() - start < 1
    assert found == [0] + [None] * 1500 + list(range(1, 1501))


def _tree(rng: random.Random, depth: int = 0) -> tuple:
    labels = rng.sample("abcd", rng.randrange(5 - depth)) if depth < 4 else []
    return tuple((label, _tree(rng, depth + 1)) for label in labels)


def _outline(tree: tuple) -> html_text.Outline:
    nodes = []

    def add(children, parent):
        for label, below in children:
            nodes.append((parent, label))
            add(below, len(nodes))

    add(tree, 0)
    return tuple(nodes)


@cache
def _most(a: tuple, b: tuple) -> int:
    """Pairs below two nodes, by trying to leave out either first child or to pair them."""
    if not a or not b:
        return 0
    together = 1 + _most(a[0][1], b[0][1]) + _most(a[1:], b[1:]) if a[0][0] == b[0][0] else 0
    return max(_most(a[1:], b), _most(a, b[1:]), together)


def test_alignment_finds_the_most_pairs():
    rng = random.Random(5)
    for _ in range(300):
        a, b = _tree(rng), _tree(rng)
        page, reference = _outline(a), _outline(b)
        twins = html_text.align(page, reference)
        assert sum(t is not None for t in twins) == 1 + _most(a, b)
        for i, (parent, label) in enumerate(page, 1):
            if twins[i] is not None:
                assert reference[twins[i] - 1] == (twins[parent], label)
        # Siblings keep their order.
        for parent in range(len(twins)):
            places = [twins[i] for i, (p, _) in enumerate(page, 1) if p == parent and twins[i] is not None]
            assert places == sorted(places)
