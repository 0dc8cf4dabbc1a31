import re
from collections import Counter

import pyarrow as pa
import pytest

from airside.llm import jobs
from airside.llm.url_filter import alias_links, filter_urls, parse_rules
from tests.llm.samples import read_table_rows, make_df_with_extra_columns

# All URLs and pages below are synthetic test data.


def make_pages(spark, rows):
    return make_df_with_extra_columns(
        spark,
        page_id=pa.array([row[0] for row in rows], pa.int64()),
        url=pa.array([row[1] for row in rows], pa.string()),
        html=pa.array([(*row, None)[2] for row in rows], pa.string()),
    )


def make_canonical_html(url: str) -> str:
    return f'<html><head><link rel="canonical" href="{url}"></head>'


def reference_verdict(url: str | None) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule), rule, verdict)
        for verdict, rule in map(str.split, jobs.URL_RULES)
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_edge_case_urls_use_longest_matching_rule(spark):
    urls = """
        https://Example.ORG/es/1 https://a.b.example.org/en/12?x#y http://example.org/en/2
        http://notexample.org/es/ http://org/ http://x.org http://x.org?q=/es/ http://x.com/DE/
        http://x.com/de/?u=http://y.org/ x.com/de/ :// ://com/fr/ http://x.com:80/de/a
        http://É.com/de/b http://x.com#/de/ ftp://user@y.com/de/c
    """.split() + [None, "", "http://x.net/a\nb", "http://z.com/de/" + "long/" * 20_000]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    actual = filter_urls(
        make_pages(spark, rows), parse_rules(spark, jobs.URL_RULES)
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, *reference_verdict(url)) for page_id, url in rows
    )


def test_alias_links_are_extracted_only_from_canonical_and_refresh_tags(spark):
    expected = {
        "<LINK HREF='../up?a=1&amp;b=2' REL=Canonical>": ["http://s.test/up?a=1&b=2"],
        "<link rel=canonical href=//other.test/x>": ["http://other.test/x"],
        '<meta content="0; URL=\'/moved\'" http-equiv="Refresh">': [
            "http://s.test/moved"
        ],
        '<link rel="stylesheet" href="/canonical.css"><meta name="x" content="url=/no">': [],
        f"<!-- {make_canonical_html('/old')} --><script>'{make_canonical_html('/js')}'</script>": [],
        "filler " * 50_000 + make_canonical_html("last"): ["http://s.test/dir/last"],
        make_canonical_html("http://[broken"): [None],
        "": [],
    }
    rows = [(n, f"http://s.test/dir/{n}", html) for n, html in enumerate(expected)]
    assert Counter(alias_links(make_pages(spark, rows)).collect()) == Counter(
        (url, target) for _, url, html in rows for target in expected[html]
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, small_limits):
    rules = [
        "block bad.test/",
        "allow good.test/",
        "block tie.test/",
        "allow tie.test/",
        "",
    ]
    cases = [
        ("http://bad.test/a", make_canonical_html("http://home.test/a"), "block"),
        ("https://home.test:443/a/?utm_source=feed#top", None, "block"),
        ("http://home.test/a?page=2", None, "allow"),
        ("http://mirror.test/", make_canonical_html("http://home.test/a"), "block"),
        ("http://good.test/a", make_canonical_html("http://bad.test/a"), "allow"),
        ("http://short.test/0", None, "block"),
        ("http://loop.test/1", make_canonical_html("/2"), "allow"),
        ("http://loop.test/2", make_canonical_html("/1"), "allow"),
        ("http://tie.test/", None, "allow"),
        (None, make_canonical_html("http://bad.test/a"), "allow"),
        *(
            (f"http://fan.test/{n}", make_canonical_html("http://mirror.test"), "block")
            for n in range(40)
        ),
    ]
    redirects = [
        (f"http://short.test/{n}", f"http://short.test/{n + 1}") for n in range(200)
    ]
    redirects += [
        ("http://short.test/200", "http://bad.test/uncrawled"),
        (None, "http://loop.test/1"),
    ]
    actual = filter_urls(
        make_pages(spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)]),
        parse_rules(spark, rules),
        spark.createDataFrame(redirects, "source string, target string"),
    )
    assert [row.verdict for row in sorted(actual.collect())] == [
        case[2] for case in cases
    ]


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert filter_urls(make_pages(spark, []), parse_rules(spark, [])).collect() == []
    with pytest.raises(ValueError, match="starts with"):
        parse_rules(spark, ["deny bad.test/"])


def test_page_verdicts_match_reference_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "pages", "page_id", "url")
    expected = [(page_id, *reference_verdict(url)) for page_id, url in rows]
    assert Counter(jobs.page_verdicts(spark, sample_dir).collect()) == Counter(expected)
