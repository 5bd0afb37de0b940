"""Compare column functions with Python reference implementations on fixed and generated inputs. All data is synthetic."""

import html
import time
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadmill.functions import contacts, html_tables, markup, text, urls
from leadmill.functions.markup import Tag
from leadmill.functions.times import duration_text
from tests import brute_force
from tests.support import evaluate_column_function, create_df, rows


def given_batches(element_strategy, size=150):
    """Run a Hypothesis test on batches of generated values, so that a few Spark jobs cover many inputs."""

    def decorator(test_func):
        values = st.lists(element_strategy, min_size=size, max_size=size)
        batch_settings = settings(
            max_examples=4,
            deadline=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        return batch_settings(given(values=values)(test_func))

    return decorator


def concatenated_text(*fragments, most=12):
    return st.lists(st.sampled_from(fragments), max_size=most).map("".join)


@given_batches(
    concatenated_text(
        *text.WHITESPACE,
        "a",
        "~",
        "é",
        "🏠",
        "\N{ZERO WIDTH SPACE}",
        "\x7f",
        "0",
        "nan",
        most=4,
    )
)
def test_trimming_matches_python(spark, values):
    assert evaluate_column_function(
        spark, lambda _: text.trimmed("value"), [None, *values]
    ) == ["", *map(str.strip, values)]


def test_placeholders_are_matched_before_trimming(spark):
    values = [None, "nan", "0", "0.0", "None", " 0 ", "NaN", "none", "00"]
    assert evaluate_column_function(spark, lambda _: text.cleaned("value"), values) == [
        "",
        "",
        "",
        "",
        "",
        "0",
        "NaN",
        "none",
        "00",
    ]


@given_batches(concatenated_text(*"aBéÔßǆ本2 '-_", most=8))
def test_title_case_matches_python(spark, values):
    assert evaluate_column_function(spark, text.title_case, values) == [
        value.title() for value in values
    ]


@given_batches(concatenated_text(*"0195.+-eEd,", "NaN", "inf", "\n", most=5))
def test_to_number_parses_only_finite_decimals(spark, values):
    assert evaluate_column_function(spark, text.to_number, values) == [
        None if "\n" in v else brute_force.to_number(v) for v in values
    ]


def test_plain_number_length_uses_shortest_decimal_notation(spark):
    values = [0.0, 85.0, -5.25, 1e7, 12345678.5, 2e23, 1e-3, -1.5e-7, 0.1 + 0.2, 1e300]
    formatted = [format(Decimal(repr(value)), "f") for value in values]
    assert evaluate_column_function(
        spark, text.plain_number_length, values, "DOUBLE"
    ) == [len(s) + 2 * ("." not in s) for s in formatted]


def test_duration_text_formats_minutes_and_seconds(spark):
    assert evaluate_column_function(
        spark, duration_text, [0, 59, 60, 3725], "BIGINT"
    ) == ["0s", "59s", "1m 0s", "62m 5s"]


@given_batches(concatenated_text(*"ab@@..-+ é🏠", "cc", "1", most=16))
def test_email_extraction_matches_reference_regex(spark, values):
    values = ["a@b.cc@d.ee", "a@b.cc1x@d.ee", "🏠a@b.cc", *values]
    assert evaluate_column_function(spark, contacts.email_matches, values) == [
        brute_force.EMAIL_PATTERN.findall(value) for value in values
    ]


def test_contact_extractors_apply_their_own_selection_rules(spark):
    social_urls = [
        "instagram.com/one",
        "instagram.com/two?r=facebook.com",
        "facebook.com/three",
        "LinkedIn.com/four",
    ]
    page = "a@example.com logo@2x.png Sales@shop.test sales@shop.test Sales@shop.test"
    page += "".join(f'<a href="{url}">' for url in social_urls)

    def extract_contacts(page):
        links = markup.hrefs(page)
        emails = (
            contacts.first_email(page),
            contacts.first_email(page, ()),
            contacts.extract_distinct_emails(page),
        )
        return F.struct(
            *emails,
            contacts.extract_first_social_links(links),
            contacts.extract_last_social_links(links),
        )

    assert evaluate_column_function(spark, extract_contacts, [page]) == [
        (
            "logo@2x.png",
            "a@example.com",
            ["Sales@shop.test", "a@example.com", "sales@shop.test"],
            (social_urls[0], social_urls[1], ""),
            (social_urls[1], social_urls[2], ""),
        )
    ]


def test_entity_decoding_matches_python(spark):
    values = [f"&{name} " for name in html.entities.html5]
    values += [
        f"&#{code};&#x{code:X};"
        for code in (0, 10, 39, 128, 129, 150, 160, 0xD800, 0x1F3E0, 0x110000, 10**30)
    ]
    values += [
        "&amp;lt;",
        "&&amp;amp;",
        "&#0000065x",
        "&",
        "&;",
        "&#;",
        "&#x;",
        "&nosuch;",
        "a && b",
        "",
    ]
    values += ["Fish &ampChips &copy2024", "&notit; &notin; &copy=2 &region"]
    assert evaluate_column_function(spark, markup.unescape, values) == [
        html.unescape(value) for value in values
    ]


def test_query_parameters_are_not_decoded_as_entities(spark):
    assert evaluate_column_function(
        spark, markup.unescape_value, ["?a=1&copy=2&region=3", None]
    ) == ["?a=1&copy=2&region=3", None]


MARKUP = concatenated_text(
    '<a href="1">',
    "<A\nHREF = '2&amp;'>",
    "<a x=y href=3/>",
    '<a title="> href=no" href="4" href="no">',
    "<a href>",
    '<a data-href="no">',
    '<abbr href="no">',
    "<p title='<a href=no>'>",
    "</a>",
    "<!-- <a href=no> -- </div> -->",
    "<script>'<a href=no>' < 1</SCRIPT>",
    "<style x='>'><div></style>",
    "<!DOCTYPE html>",
    "<br/>",
    "1 < 2 > 0",
    " it's ",
    '"',
    "&lt;a&gt;",
)


@given_batches(MARKUP)
def test_links_and_text_match_html_parser(spark, values):
    def extract_links_and_text(page):
        return F.struct(markup.hrefs(page), markup.unescape(markup.strip_markup(page)))

    trees = map(brute_force.parse_html, values)
    assert evaluate_column_function(spark, extract_links_and_text, values) == [
        (tree.hrefs(), brute_force.get_text(tree)) for tree in trees
    ]


DIVS = (
    "<div>",
    "<DIV class='a b'>",
    "<div class=b>",
    '<div class="ab">',
    "</div>",
    "</div >",
    "<!--<div>-->",
)
OTHER_TAGS = (
    "<p>",
    "</P>",
    "<b>",
    "</b>",
    "<br>",
    "</br>",
    "<i/>",
    "<div class=a/>",
    "<div class='b' />",
)


@given_batches(
    concatenated_text(*DIVS, *OTHER_TAGS, "<script></div></script>", *"xyz", most=20),
    size=400,
)
def test_element_boundaries_match_html_parser(spark, values):
    def extract_text(page):
        return markup.strip_markup(
            markup.extract_first_element(page, Tag("div").with_word("class", "b"))
        )

    def get_expected_text(page):
        element = brute_force.parse_html(page).first(
            "div", "class", lambda classes: "b" in classes.split()
        )
        return element and brute_force.get_text(element)

    values = [*values, "<div class=b>" + "<p>x" * 30 + "</p>" * 30 + "y</div>z"]
    assert evaluate_column_function(spark, extract_text, values) == [
        get_expected_text(value) for value in values
    ]


@given_batches(
    concatenated_text(
        "phone",
        "p",
        "hone",
        "&#112;",
        "&#x70",
        "&#00104",
        "&",
        ";",
        "&amp;",
        " ",
        "&#32;",
        "&Tab;",
        most=4,
    )
)
def test_attribute_selectors_match_decoded_values(spark, values):
    tags = [
        selector("x", "phone")
        for selector in (Tag("a").equal, Tag("a").containing, Tag("a").with_word)
    ]
    pages = [
        f'<a x="{value}">'
        for value in [*values, "&phone;", "&amp&#104;one", "&#112;hone&#32;"]
    ]
    decoded = [
        brute_force.parse_html(page).first("a").attributes["x"] for page in pages
    ]
    actual = evaluate_column_function(
        spark,
        lambda page: F.array(*(markup.has_element(page, tag) for tag in tags)),
        pages,
    )
    assert actual == [
        [value == "phone", "phone" in value, "phone" in value.split()]
        for value in decoded
    ]


def test_large_table_without_end_tags_is_parsed_in_linear_time(spark):
    page = "<table><tr><th>A<th>B" + "".join(
        f"<tr><td>{row}<td><a>Place {row}</a>" for row in range(20_000)
    )
    start_time = time.monotonic()
    pages_df = create_df(spark, "html STRING", [{"html": page}, {}])
    actual = rows(
        pages_df.select(html_tables.outline(F.col("html"), Tag("table"))),
        html_tables.extract_column_link_texts(["city"]),
    )
    assert actual == [[], [[f"Place {row}" for row in range(20_000)]]]
    assert time.monotonic() - start_time < 30


def test_unclosed_rows_and_cells_end_at_next_sibling(spark, monkeypatch):
    monkeypatch.setattr(html_tables, "CHARS_PER_BATCH", 10_000)
    long_table = "<table>" + "".join(
        f"<tr><td>{row}<td><a>Place {row}" for row in range(2000)
    )
    nested_table = "<table><thead><tr><th>a<tbody>b<tr><td>c<table><tr><td>d</td></td><td>e</table>f<td>g"
    pages_df = create_df(
        spark,
        "n INT, html STRING",
        [{"n": 0, "html": long_table}, {"n": 1, "html": nested_table}, {"n": 2}],
    )
    cells = rows(
        html_tables.extract_table_cells(
            pages_df.select("n", html_tables.outline(F.col("html"), Tag("table"))), "n"
        )
    )
    assert cells[3998:4000] == [
        (0, 0, 1999, 0, "1999", None),
        (0, 0, 1999, 1, "Place 1999", "Place 1999"),
    ]
    assert [cell[4] for cell in cells[4000:] if cell[1] == 0] == [
        "a",
        "cdef",
        "d",
        "e",
        "g",
        "d",
        "e",
    ]


def test_large_and_malformed_pages_are_fully_parsed_within_time_limit(spark):
    feed_html = ' <div role="feed"><a href="last">last@shop.test</a></div>'
    fillers = ["a", "<", "<p>", "<b x='1' y=\"2\">", "a@", "-", "&", "<div></div>"]
    pages = [filler * (1_000_000 // len(filler)) + feed_html for filler in fillers]
    pages += [
        "<p " + "x=1 " * 200_000 + ">" + feed_html,
        "<!--" + "- " * 500_000 + "-->" + feed_html,
    ]
    pages += [
        feed_html + unclosed_tag * 100_000
        for unclosed_tag in ("<a ", "<!--", "<script>", "<a href=x ", "<div>")
    ]
    pages.append(feed_html + "<div role=feed>" * 100_000)

    def extract_links_and_emails(page):
        feed = markup.extract_first_element(page, Tag("div").equal("role", "feed"))
        return F.struct(
            markup.hrefs(page), markup.hrefs(feed), contacts.email_matches(page)
        )

    start_time = time.monotonic()
    assert evaluate_column_function(spark, extract_links_and_emails, pages) == [
        (["last"], ["last"], ["last@shop.test"])
    ] * len(pages)
    assert time.monotonic() - start_time < 60


def test_url_parsing_and_normalization(spark):
    keys = evaluate_column_function(
        spark, urls.archive_key, ["https://a.test/p?x=1&y=2", "htthttps://p://x"]
    )
    assert keys == ["a.test_p_x=1_y=2", "x"]
    assert evaluate_column_function(
        spark, urls.host, ["HTTP://WWW.A.test:80/x", "a.test/?to=b", "x://#"]
    ) == ["www.a.test", "", ""]
    normalized = evaluate_column_function(
        spark, urls.openable, ["shop.test", "HTTP://a.test", "", None]
    )
    assert normalized == ["https://shop.test", "HTTP://a.test", None, None]
    assert evaluate_column_function(spark, urls.openable, normalized) == normalized
