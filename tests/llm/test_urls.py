import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm.queries import SITE_RULES, url_verdicts
from cohortkit.llm.urls import PatternRule, SiteRule, canonical_url, classify_urls
from cohortkit.llm.wildcards import Glob, WildcardAutomaton
from tests.llm.corpora import collect_by_id, with_conflicting_columns

URL_SCHEMA = "page_id bigint, url string"
GLOB_TO_REGEX = {"a": "a", "b": "b", "é": "é", "/": "/", "?": "[^/?]", r"\?": r"\?"}
GLOB_TO_REGEX |= {"*a": "[^/?]*a", "**/": ".*/", "**b": ".*b"}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5), max_size=60),
    st.lists(st.text("abAéÉ/?😀", max_size=8), max_size=20),
    st.booleans(),
)
def test_automaton_matches_equivalent_regexes(patterns, texts, ignore_case):
    automaton = WildcardAutomaton(
        [Glob("".join(parts), ignore_case) for parts in patterns]
    )
    flags = re.IGNORECASE if ignore_case else 0
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, parts)), flags) for parts in patterns
    ]
    expected = [
        next(
            (n for n, regex in enumerate(regexes) if regex.fullmatch(text)),
            len(regexes),
        )
        for text in texts
    ]
    assert automaton.first_match(texts).tolist() == expected


def test_automaton_state_bits_carry_across_word_boundaries():
    automaton = WildcardAutomaton(
        [Glob(f"*.site{n}.test/{'x' * 70}**") for n in range(200)]
    )
    urls = [f"www.site{n}.test/{'x' * 70}/page" for n in range(201)]
    assert automaton.words > 200
    assert automaton.first_match(urls).tolist() == list(range(201))


def test_query_matches_reference_implementation(spark, data_dir, pages):
    verdicts = collect_by_id(url_verdicts(spark, data_dir))
    assert len(verdicts) == len(pages)
    for page_id, url in pages.url.items():
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            r
            for r in SITE_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        pattern_verdict = (
            "block"
            if re.search("casino|-bets|-pills|adult-|ads-|spam-", host)
            else "allow"
        )
        expected = (rule.name, rule.verdict) if rule else (None, pattern_verdict)
        assert verdicts[page_id][1:5] == (host, path, *expected)


def test_canonical_url_removes_obfuscation():
    obfuscated_parts = "me@c%61sino.test.:8080", "//a/./b/../%77p-admin/x/..", "?q=%31"
    assert canonical_url(*obfuscated_parts) == "casino.test/a/wp-admin/?q=1"


def test_classifies_edge_case_urls(table):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://NET/": ("net", "/", "net/", "block"),
        "x://É.Example.NET/en/a?b#c": (
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://a.test?u=http://b.net/": ("a.test", "", None, "allow"),
        "http://a.test/b.net/\n": ("a.test", "/b.net/\n", None, "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://CASINO.org:80": ("casino.org:80", "", None, "block"),
        f"http://a.test/{'x' * 50_000}.EXE": (
            "a.test",
            f"/{'x' * 50_000}.EXE",
            None,
            "block",
        ),
    }
    rows = [*enumerate(cases), (4, "http://NET/"), (None, None)]
    verdicts_df = classify_urls(
        with_conflicting_columns(table(URL_SCHEMA, rows), "host path rule query"),
        SITE_RULES,
    )
    verdicts = collect_by_id(verdicts_df)
    assert verdicts_df.count() == len(rows)
    assert [verdicts[n][1:5] for n in range(len(cases))] == list(cases.values())


def test_first_rule_wins_ties_and_unmatched_urls_use_default(table):
    site_rules = [SiteRule("block", "a.test", "/"), SiteRule("allow", "test", "/*b")]
    pattern_rules = [PatternRule("allow", "b.*/**"), PatternRule("block", "b.test/**")]
    rows = list(enumerate(["x://a.test/*b", "x://b.test/b", "x://c.test/"]))
    verdicts = collect_by_id(
        classify_urls(table(URL_SCHEMA, rows), site_rules, pattern_rules, "block")
    )
    assert [verdicts[n][3:5] for n in range(3)] == [
        ("a.test/", "block"),
        (None, "allow"),
        (None, "block"),
    ]


def test_empty_input_returns_no_rows(table):
    assert classify_urls(table(URL_SCHEMA, []), (), ()).collect() == []
