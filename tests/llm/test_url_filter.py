"""Test URL rule matching and propagation to aliases. All hosts and pages are synthetic test data."""

from urllib.parse import urljoin

from pyspark.sql.functions import col, when

from tests.llm.corpus import table
from tests.support import assert_same_rows, run_sql_definition, values
from ticketmart.llm import queries, urls
from ticketmart.llm.url_filter import RULE_SCHEMA, classify_urls
from ticketmart.session import create_local_dataframe


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=None):
    return classify_urls(
        table(spark, "pages", pages),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
        redirects,
    )


def test_rules_match_sql_definition_on_sample(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    action = when(col("rule").isNotNull(), col("verdict")).alias("action")
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", action),
        run_sql_definition(sample_dir, "url_rules"),
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?next=http://a.com/de/", "example.org", "", None, "allow"),
        ("x://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://É.com:8080/de/", "É.com:8080", "/de/", None, "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("a.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"http://{'a.' * 50_000}com/de/",
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
    ]
    pages = [(n, case[0], None) for n, case in enumerate(cases)] + [
        (None, None, "")
    ] * 2
    expected = [(n, *case[1:]) for n, case in enumerate(cases)] + [
        (None, "", "", None, "allow")
    ] * 2
    assert (
        values(
            run_url_filter(spark, pages), "page_id", "host", "path", "rule", "verdict"
        )
        == expected
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_link = '<link href="https://bad.com/de/1" rel="canonical">'
    pages = [
        (1, "http://mirror.net/a", "<p>filler</p>" * 100_000 + blocked_link),
        (
            2,
            "http://mirror.net/old/b",
            "<META HTTP-EQUIV=refresh CONTENT='0; URL=../a'>",
        ),
        (3, "https://www.mirror.net/a/?utm_source=feed#top", ""),
        (4, "http://good.org/a", blocked_link),
        (5, "http://hop.net/60", None),
        (
            6,
            "http://clean.net/a",
            f"<!-- {blocked_link} --><script>'{blocked_link}'</script>",
        ),
        (7, "http://clean.net/b", "<link rel=canonical href=//other.org/b>"),
        (8, "http://mirror.net/a?page=2", ""),
        (9, None, blocked_link),
    ]
    redirect_chain = [(f"http://hop.net/{n + 1}", f"/{n}") for n in range(60)] + [
        ("http://hop.net/0", "//bad.com/de/2")
    ]
    redirects = spark.createDataFrame(
        [*redirect_chain, (None, None)], "url string, location string"
    )
    inherited_block = ("block", "com/de/")
    allowed = ("allow", None)
    assert values(
        run_url_filter(spark, pages, redirects=redirects),
        "page_id",
        "verdict",
        "alias_rule",
    ) == [
        (n, *(inherited_block if n in (1, 2, 3, 5) else allowed)) for n in range(1, 10)
    ]


def test_handles_tied_duplicate_and_incomplete_rules(spark):
    rules = [
        {"host": "a.net", "path": "/x", "action": "block"},
        {"host": "A.net", "path": "/x", "action": "allow"},
        {"host": "b.net", "path": None, "action": "block"},
        {"host": "net", "path": "/y", "action": "allow"},
        {"host": None, "path": "/", "action": "block"},
        {"host": "c.net", "path": "/", "action": None},
    ]
    pages = [
        (1, "http://a.net/x", ""),
        (2, "http://b.net/y", ""),
        (3, "http://c.net/", ""),
    ]
    assert values(
        run_url_filter(spark, pages, rules), "page_id", "rule", "verdict"
    ) == [
        (1, "a.net/x", "allow"),
        (2, "b.net", "block"),
        (3, None, "allow"),
    ]


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.net", "https://a.net/b/c/d.html?q=1"]
    references = [
        "e",
        "./e",
        "../e",
        "../../../e",
        "/e",
        "//b.net/e",
        "?p=2",
        "http://b.net/",
    ]
    pairs = [(base, reference) for base in bases for reference in references]
    df = spark.createDataFrame(pairs, "base string, reference string")
    result_df = df.withColumn("url", urls.resolve_url(df["base"], df["reference"]))
    assert values(result_df, *result_df.columns) == sorted(
        (*pair, urljoin(*pair)) for pair in pairs
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, []).count() == 0
    assert values(
        run_url_filter(spark, [(1, "http://a.com/de/", "")], rules=[]), "verdict"
    ) == ["allow"]
