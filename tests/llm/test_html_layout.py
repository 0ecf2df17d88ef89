import html
import random
import re

import pyarrow.parquet as pq
import pytest

from skilltide.llm.html_layout import extract_text, render
from skilltide.llm.queries import page_texts

# All pages, including the malformed ones, are synthetic test data.
CASES = {
    "blocks": (
        "<h1>A</h1><p>b  <i>c</i>d\n e<div>f</div><div>g<br>h</div>",
        "A\n\nb cd e\n\nf\ng\nh",
    ),
    "empty blocks": ("<p></p><div> </div>a<p> </p><p></p>b<ul><li></ul>", "a\n\nb"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>",
        "* a\n  9. b\n  10. c\n      d\n* e",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": ("<pre>\n a  b\n\n  c</pre>d  e", " a  b\n\n  c\n\nd e"),
    "implied cells": (
        "<table><td>name<td>n<tr><td>a<td>100</table>",
        "name  n\na     100",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>wide cell<td>f</table>",
        "a  b       c\n   dd      e\nwide cell  f",
    ),
    "tall and wide cells": (
        "<table><tr><td>日本<br>b<td>c<tr><td>d<td>e</table>",
        "日本  c\nb\nd     e",
    ),
    "table parts": (
        "<table>x<tfoot><tr><td>f<tbody><tr><td>b<thead><tr><th>h</table>",
        "x\nh\nb\nf",
    ),
    "nested tables": (
        "<table><tr><td><table><tr><td>a<td>b<tr><td>c</table><td>d</table>",
        "a  b  d\nc",
    ),
    "never shown": (
        "<title>t</title><style>p{}</style><script>'</p><p>s'</script><!-- <p>c -->a<template>t",
        "a",
    ),
    "hidden": ("<p hidden>a<p style='DISPLAY: none !important'>b<p>c", "c"),
    "folded": (
        "<details><summary>a</summary>b</details><details open>c</details>",
        "a\nc",
    ),
    "visible again": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>",
        "b",
    ),
    "display": (
        "<span style='display:block'>a</span><div style='display:inline'>b</div>c",
        "a\nbc",
    ),
    "references": (
        "a &lt; b &amp c&#233;&nbsp;1 < 2 &#" + "9" * 5000 + ";",
        "a < b & cé\xa01 < 2 �",
    ),
    "attributes": ('<a title="x > y" href=z>a</a><svg/>b', "ab"),
    "misnested": ("<b>a<p>b</b>c</p></div></span>d", "a\n\nbc\n\nd"),
    "letters": (
        "<ol type=a start=26><li>a<li>b<li type=A>c</ol>",
        "z. a\naa. b\nAB. c",
    ),
    "roman numerals": (
        "<ol style='list-style:upper-roman'><li value=1994>a<li value=0>b",
        "MCMXCIV. a\n0. b",
    ),
    "countdown": ("<ol reversed><li>a<li hidden>b<li>c</ol>", "2. a\n1. c"),
    "no markers": ("<ul style='list-style: none inside'><li>a<li>b</ul>", "a\nb"),
    "kept breaks": ("<p style='white-space:pre-line'>a   b\n  c", "a b\nc"),
    "cells to the right": (
        "<table><tr><td align=RIGHT>1<td>a<tr><td>100<td>b</table>",
        "  1  a\n100  b",
    ),
    "centred row": (
        "<table><tr style='text-align:center'><td>a<td>b<tr><td>ccc<td>ddd",
        " a    b\nccc  ddd",
    ),
    "fields": (
        "a<input value='b &amp; c'><input placeholder=d><input type=Hidden value=e>f",
        "a b & c d f",
    ),
    "transparent": ("<p style='opacity:0.0'>a<p style='opacity:0.5'>b", "b"),
    "sheet": (
        "<p class='x y'>a<p id=z>b<p class=y>c<i>d</i><style>/* } */ p.x.y, #z, I { display: none }",
        "c",
    ),
    "specificity": (
        "<style>#z{display:block} .x{display:none}</style><p id=z class=x>a<p class=x>b",
        "a",
    ),
    "later rule": (
        "<style>@import 'a{'; .x{display:block} .y{display:none}</style><p class='y x'>a<p>b",
        "b",
    ),
    "inline over sheet": (
        "<style>p{display:none}</style><p style='display:block'>a<p>b",
        "a",
    ),
    "important": (
        "<style>.x{display:none!important}</style><p class=x style='display:block'>a<p>b",
        "b",
    ),
    "uncertain hiding": (
        "<style>nav p, p:hover{display:none} @media print{p{display:none}}</style><p>a",
        "a",
    ),
    "uncertain showing": (
        "<style>.x{display:none} .y>.on{display:block}</style><p class='x on'>a<p class=x>b",
        "a",
    ),
    "inert sheets": (
        "<style media=print>p{display:none}</style><p>a<template><style>p{display:none}</style>",
        "a",
    ),
    "hidden body": ("<style>html, body{display:none}</style><body hidden>a", "a"),
    "cut off": ('<p>a<a href="b', "a"),
}


@pytest.mark.parametrize("case", CASES)
def test_layout(case):
    page, expected = CASES[case]
    assert render(page) == expected


@pytest.mark.parametrize("depth", [118, 119, 120, 3_000])
def test_nesting_depth_does_not_change_layout(depth):
    hidden_block = ("<div hidden><p>a</p></div>b", "b")
    for page, expected in [("<table><tr><td>x", "x"), hidden_block, *CASES.values()]:
        # An unmatched end tag would close one of the wrapper divs.
        if page.count("</div>") <= page.count("<div"):
            assert render("<div>" * depth + page) == expected, page


def test_malformed_html_does_not_drop_or_duplicate_words():
    rng = random.Random(0)
    tags = (
        "p",
        "div",
        "b",
        "a",
        "ul",
        "ol",
        "li",
        "table",
        "tr",
        "td",
        "tbody",
        "caption",
        "pre",
        "h1",
        "dd",
        "br",
    )
    for _ in range(500):
        page = "".join(
            f"<{rng.choice(('', '', '/'))}{rng.choice(tags)}> w{i} " for i in range(40)
        )
        assert sorted(re.findall(r"w\d+", render(page))) == sorted(
            f"w{i}" for i in range(40)
        ), page


@pytest.mark.parametrize(
    "unit", ["<div>", "<table><td>", "<ul><li>", "<b><div></b>", "<a '", "<!--", "<td>"]
)
def test_render_terminates_on_pathological_nesting(unit):
    assert render("first " + unit * 5_000 + "last").startswith("first")


def test_tree_depth_is_bounded_for_misnested_tags():
    assert (
        render("first" + ("<b>" * 40 + "<div>" + "</b>" * 40) * 80 + "last")
        == "first\nlast"
    )


@pytest.mark.parametrize(
    "unit", ["{", "}", "a{", "/*", "'", ".a", ",", " > ", "p{display:"]
)
def test_render_terminates_on_pathological_stylesheets(unit):
    assert render(f"first<style>{unit * 50_000}{{display:block}}</style>") == "first"


def test_extract_text_handles_edge_cases_long_pages_and_column_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, "<p>word" * 100_000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "'old' AS text", "'r' AS row"
    )
    result = extract_text(pages)
    assert result.columns == pages.columns
    assert [row.text for row in result.collect()] == [
        None,
        "",
        "a",
        "a",
        "\n\n".join(["word"] * 100_000),
    ]
    assert extract_text(pages.limit(0)).collect() == []


def test_query_preserves_all_text_outside_head_and_comments(spark, medium_dir):
    texts = dict(page_texts(spark, medium_dir).select("page_id", "text").collect())
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        expected = html.unescape(
            re.sub(r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>?", "", page["html"])
        )
        assert re.sub(r"[\s*]", "", texts[page["page_id"]]) == re.sub(
            r"[\s*]", "", expected
        )
