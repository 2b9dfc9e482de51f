"""Test that the parser's fast paths do not affect its output. All markup is synthetic."""

import sys
from unittest import mock

import pytest

from textmatrix.llm import html_blocks
from textmatrix.llm.html_blocks import FORM, FRAME, HEADER, MAIN, PAGE, parse


def test_skips_role_detection_for_plain_tags_and_links():
    with (
        mock.patch.object(
            html_blocks, "_ATTRIBUTE", wraps=html_blocks._ATTRIBUTE
        ) as attribute_spy,
        mock.patch.object(html_blocks, "_kind", wraps=html_blocks._kind) as kind_spy,
    ):
        page = parse("<ul><li><a href=/x>a</a></ul><p><b>b</b><div class=ad>c</div>")
    assert [block.text for block in page.blocks] == ["a", "b", "c"]
    assert attribute_spy.findall.call_count == kind_spy.call_count == 1


@pytest.mark.parametrize(
    "markup, kinds",
    [
        ("<div CLASS=Ad>a", [FRAME]),
        ("<div Id=menu>a", [FRAME]),
        ("<div role=main>a", [MAIN]),
        ("<sidebar>a", []),
        ("<p HIDDEN>a<p STYLE='display: none'>b", []),
        ("<header>a</header><form>b", [HEADER, FORM]),
        ("</p></a></nav><p title='hidden video'>a</div></>", [PAGE, PAGE]),
        ("", []),
    ],
)
def test_semantic_tags_and_attributes_determine_region_kind(markup, kinds):
    page = parse(markup)
    assert [page.regions[block.region].kind for block in page.blocks] == kinds


def test_collapses_unicode_whitespace_to_single_space():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        page = parse(f"<p>{space}a{space}b{space}<p>a{space}{space}b<p>{space}")
        assert [block.text for block in page.blocks] == ["a b", "a b"]
