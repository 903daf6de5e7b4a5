"""Tests for parsing a single HTML document. All malformed markup here is synthetic."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.sources.markup import Page


def parse_table_rows(markup):
    page = Page(markup)
    return page.rows(page.find("table"))


@pytest.mark.parametrize(
    ("inside", "header", "body"),
    [
        ("<tr><th>a<th>b<tr><td>1<td>2", [["a", "b"]], [["1", "2"]]),
        ("<TR><TD>a</TD><TD CLASS=x>&#x4EBF;&amp;</TD></TR>", [], [["a", "亿&"]]),
        ("<td>no row tag", [], [["no row tag"]]),
        ("<tfoot><tr><td>f<tbody><tr><td>b<thead><tr><td>h", [["h"]], [["b"], ["f"]]),
        ("<thead><tr><th> <tr><th>a</thead><tr><th>b", [["a"]], [["b"]]),
        ("<tr><th></th></tr><tr><td>1", [[""]], [["1"]]),
        ("<tr><td>a<tr><th>b", [], [["a"], ["b"]]),
        ("<tr><td colspan=2>a<td>b<tr><td>c", [], [["a", "a", "b"], ["c"]]),
        (
            "<tr><td rowspan=2 colspan='2'>a<td>b<tr><td>c",
            [],
            [["a", "a", "b"], ["a", "a", "c"]],
        ),
        (
            "<tr><td>a<td>b<td rowspan=9>c<tr><td>d",
            [],
            [["a", "b", "c"], ["d", None, "c"]],
        ),
        (
            "<tr><td rowspan=0>a<tr><tr><tfoot><tr><td>b",
            [],
            [["a"], ["a"], ["a"], ["b"]],
        ),
        ("<tr><td colspan=x>a<td colspan=0>b", [], [["a", "b"]]),
        ('<tr><td>a<i style="color:red; DISPLAY : none">?<b>!</b></i>b', [], [["ab"]]),
        (
            '<tr style="display:none"><td>x</td><tr><td style=display:none>y<td>z',
            [],
            [["z"]],
        ),
        ('<tr><td>1<br style="display:none">2', [], [["12"]]),
        (
            "<tr><td>a</td><template><td>b<template></template><td>c</template><td>d",
            [],
            [["a", "d"]],
        ),
        ("<tr><td>a<br>b<br/>c</br>d", [], [["a b c d"]]),
        ("<tr><td>a<svg><title/><style/></svg>b<hr>c<td>d", [], [["abc", "d"]]),
        ("<tr><td>a<!-- <td>b --><script>'<td>c'</script>", [], [["a"]]),
        ("<tr><td>a<table><tr><td>b</td><td>c</table>d<td>e", [], [["abcd", "e"]]),
        ('<tr><td title="a>b">1 < 2</div></span>', [], [["1 < 2"]]),
        ("<caption>x</caption><colgroup><col></colgroup>stray<tr><td>a", [], [["a"]]),
        ("<tr><td>a</tr><table><tr><td>next table", [], [["a"]]),
        ('<tr><td>a<td class="cut off', [], [["a"]]),
        ("", [], []),
    ],
)
def test_parses_table_header_and_body_rows(inside, header, body):
    assert parse_table_rows(f"<div><span><table>{inside}") == (header, body)


def test_parses_table_in_hidden_container():
    assert parse_table_rows(
        '<div style="display:none"><table style="display:none"><td>a'
    ) == ([], [["a"]])


@pytest.mark.parametrize(
    ("markup", "is_found"),
    [
        ("<DIV CLASS='x  empty'>", True),
        ("<div style=display:none class=empty>", True),
        ('<div class="empty-row"><span class="empty"><div data-class="empty">', False),
        *(
            (f"<{tag}><div class=empty></div></{tag}>", False)
            for tag in ("template", "noscript", "iframe")
        ),
        (
            '<script>"<div class=empty>"</script><!-- <div class=empty> --><title><div class=empty>',
            False,
        ),
    ],
)
def test_find_matches_whole_class_tokens_on_dom_elements_only(markup, is_found):
    assert (Page(markup).find("div", "empty") is not None) == is_found


def test_find_is_scoped_to_container():
    page = Page("<div class=a><div></div></div><b><div class=b></b><p><table class=t>")
    assert page.find("table", "t", within=page.find("div", "a")) is None
    assert page.find("table", "t", within=page.find("div", "b")) is not None


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>k:<b>v</b></p><p>k:w", "k:v"),
        ("<div><i>k:inner</i> k:outer</div>", "k:inner k:outer"),
        ("<style>k:</style><p>k:v<p>more", "k:v"),
        ("<ul><li>k:v<li>more</ul>", "k:v"),
        ("<table><tr><td>a</td><td>k:v</td><td>b</td></tr>", "k:v"),
        ("<p><b>k</b>:v", None),
    ],
)
def test_extracts_text_around_label(markup, text):
    assert Page(markup).text_around("k:") == text


@given(
    st.lists(st.lists(st.text('a1<&"亿 '), min_size=3, max_size=3), min_size=1),
    st.randoms(),
)
@settings(deadline=None, database=None)
def test_table_round_trips_across_markup_variants(grid, rng):
    cell_templates = [
        "<td>{}</td>",
        "<td>{}",
        "<TD id='>'>{}</TD>\n",
        "<td><span>{}</span></td>",
        "<td><b><i>{}</td>",
    ]
    rows = (
        "".join(rng.choice(cell_templates).format(html.escape(cell)) for cell in row)
        for row in grid
    )
    assert parse_table_rows(
        "<table>" + "".join(f"<tr>{row}{rng.choice(['', '</tr>'])}" for row in rows)
    ) == ([], grid)


@given(
    st.lists(
        st.sampled_from(
            "<table> </table> <tr> </tr> <td> </td> <th\trowspan=3> <thead> </tbody> <caption> <div> </div> <p> </p> "
            '<li> <b> </b> <script> </script> <!-- --> < </ > " x &#99999999999; <a\thref=" <td>x</td>'.split(
                " "
            )
        ),
        max_size=40,
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_arbitrary_markup_does_not_raise(fragments):
    page = Page("".join(fragments))
    page.text_around("x")
    for table in (element for element in page.elements if element.tag == "table"):
        header, body = page.rows(table)
        assert all(
            cell is None or isinstance(cell, str)
            for row in header + body
            for cell in row
        )


def test_parses_deep_nesting_and_oversized_numbers():
    assert parse_table_rows("<b>" * 50_000 + "</i>" * 50_000 + "<table><td>end") == (
        [],
        [["end"]],
    )
    assert parse_table_rows(f"<table><td>&#{'9' * 5000};<td colspan={'9' * 5000}>")[1][
        0
    ][:2] == ["�", ""]
