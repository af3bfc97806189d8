"""Tests for URL rule matching and block propagation to aliases, using hand-computed cases."""

from marginlens.llm import queries, url_filter
from tests.comparison import get_physical_plan
from tests.llm.corpus import read_input_rows, sort_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=None):
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    return url_filter.apply_url_rules(
        pages_df, url_filter.create_rule_table(spark, rules), redirects
    )


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/x?q=1#top": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "http://shop.com/de/?u=http://org/": ("shop.com", "/de/", "com/de/", "block"),
        "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://shop.com:80/de/": ("shop.com:80", "/de/", None, "allow"),
        "http://Écom/de/\nx": ("Écom", "/de/\nx", None, "allow"),
        "shop.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [
        *[(page_id, url, None) for page_id, url in enumerate(expected)],
        *[(None, "://com/fr/", "")] * 2,
    ]
    actual = run_url_filter(spark, pages).drop("blocked_alias").collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, *expected[url]) for page_id, url, _ in pages
    )


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(
    spark, as_if_large
):
    blocked_url = "spam.com/de/offer?a=1&b=2"
    meta_refresh = "<META CONTENT=\"0; URL='../c/./three#x'\" HTTP-EQUIV=Refresh>"
    pages = {
        "http://a.net/c/three": (
            make_canonical_html("//SPAM.com/de/offer?a=1&amp;b=2"),
            "block",
            blocked_url,
        ),
        "https://a.net/b/two": (meta_refresh, "block", blocked_url),
        "http://a.net/b/one": (
            "<link href=two rel='alternate canonical'>",
            "block",
            blocked_url,
        ),
        "http://a.net/b/one?page=2": (
            "x" * 300_000 + make_canonical_html("/b/one"),
            "block",
            blocked_url,
        ),
        "http://www.a.net/b/one?utm_source=feed&page=2&gclid=7": (
            None,
            "block",
            blocked_url,
        ),
        "http://a.net/b/one?page=3": (None, "allow", None),
        "http://short.net": (None, "block", blocked_url),
        "http://a.net/quoted": (
            f"<!-- {make_canonical_html('/b/one')} --><script>'{make_canonical_html('/b/one')}'",
            "allow",
            None,
        ),
        "http://a.net/mail": (make_canonical_html("mailto:c/three"), "allow", None),
        "no scheme": (make_canonical_html(f"http://{blocked_url}"), "allow", None),
        "http://good.org/": (make_canonical_html("http://mirror.net/"), "allow", None),
        "http://mirror.net/": (
            make_canonical_html("http://other.com/de/"),
            "allow",
            None,
        ),
        "http://other.com/de/": (make_canonical_html("#self"), "block", None),
        **{
            f"http://copy{n}.net/": (
                make_canonical_html("http://a.net/b/two"),
                "block",
                blocked_url,
            )
            for n in range(60)
        },
    }
    redirects = spark.createDataFrame(
        [("https://short.net/", "http://a.net/b/one"), (None, None)],
        ["url", "location"],
    )
    result_df = run_url_filter(
        spark,
        [(n, url, page[0]) for n, (url, page) in enumerate(pages.items())],
        redirects=redirects,
    )
    verdicts = [
        (row.verdict, row.blocked_alias)
        for row in result_df.orderBy("page_id").collect()
    ]
    assert dict(zip(pages, verdicts)) == {url: page[1:] for url, page in pages.items()}


def test_allow_wins_ties_and_null_rule_fields_are_handled(spark):
    rules = [("block", "a.net", "/"), ("allow", "A.net", "/"), ("block", "b.net", None)]
    rules += [("block", None, "/"), (None, None, None)]
    pages = [(1, "http://a.net/", ""), (2, "http://b.net", ""), (3, None, "")]
    actual = (
        run_url_filter(spark, pages, rules)
        .select("page_id", "rule", "verdict")
        .collect()
    )
    assert sort_rows(actual) == [
        (1, "a.net/", "allow"),
        (2, "b.net", "block"),
        (3, None, "allow"),
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert run_url_filter(spark, [], []).count() == 0


def test_url_verdicts_classifies_every_page_without_python_udfs(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir)
    assert not any(
        operator in get_physical_plan(verdicts)
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    urls = {row["page_id"]: row["url"] for row in read_input_rows(medium_dir, "pages")}
    blocked_substrings = (".example.org/es/", ".example.org/en/1", ".com/de/")
    assert {row.page_id: row.verdict == "block" for row in verdicts.collect()} == {
        page_id: any(substring in url for substring in blocked_substrings)
        for page_id, url in urls.items()
    }
