"""Test URL filtering by rules and weighted terms. All URLs are synthetic."""

import re
import runpy
import sys

from sortroom import cli
from sortroom.llm.queries import URL_RULES, url_verdicts
from sortroom.llm.url_filter import (
    ALLOW,
    BLOCK,
    SOFT_TERMS,
    STRICT_TERMS,
    UrlRule,
    UrlVocabulary,
    classify_urls,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    create_documents_df,
    read_column_by_id,
    with_conflicting_columns,
)


def create_pages_df(spark, urls):
    return create_documents_df(spark, urls).toDF("page_id", "url")


def reference_url_decision(url):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if rule := max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    ):
        return host, path, rule.host + rule.path, rule.verdict
    words = set(re.findall("[a-z]+", url))
    is_blocked = (
        words & set(STRICT_TERMS) or sum(SOFT_TERMS.get(word, 0) for word in words) >= 2
    )
    return host, path, None, BLOCK if is_blocked else ALLOW


def test_verdicts_match_python_reference(spark, sample_dir):
    expected = [
        (page_id, *reference_url_decision(url))
        for page_id, url in read_column_by_id(
            sample_dir("sf0.1"), "pages", "url"
        ).items()
    ]
    assert {(None, ALLOW), (None, BLOCK)} <= {row[-2:] for row in expected}
    assert_rows_equal(
        url_verdicts(spark, sample_dir("sf0.1")).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/casino?x#y": (
            "a.example.net",
            "/en/casino",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "a://É.magnet/\nb://org/fr/": ("É.magnet", "/\nb://org/fr/", None, ALLOW),
        "://org/fr/": ("org", "/fr/", "org/fr/", ALLOW),
        "example.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(create_pages_df(spark, list(expected)), URL_RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *fields) for url, fields in expected.items()],
    )
    tied_rules = [UrlRule(ALLOW, "example"), UrlRule(BLOCK, "example")]
    assert (
        classify_urls(create_pages_df(spark, ["http://example/"]), tied_rules)
        .first()
        .verdict
        == BLOCK
    )


def test_terms_count_once_and_only_as_whole_words(spark):
    expected = {
        "http://24CASINO7.example/": BLOCK,
        "http://a.example/%63asino": BLOCK,
        "http://cheap.example/?q=pills": BLOCK,
        f"http://a.example/{'b/' * 100_000}casino": BLOCK,
        "http://specialist.example/essex/alphabets": ALLOW,
        "http://poker.example/poker/poker": ALLOW,
        "http://free.example/download/farm": ALLOW,
    }
    assert_rows_equal(
        classify_urls(create_pages_df(spark, list(expected))).select("url", "verdict"),
        expected.items(),
    )


def test_edge_case_rows_are_allowed_with_empty_vocabulary(spark):
    rows = classify_urls(
        with_conflicting_columns(create_pages_df(spark, EDGE_CASE_ROWS)),
        vocabulary=UrlVocabulary((), {}),
    ).collect()
    assert [row.verdict for row in rows] == [ALLOW] * len(EDGE_CASE_ROWS)
    assert_input_columns_preserved(rows)
    assert classify_urls(create_pages_df(spark, [])).collect() == []


def test_cli_saves_verdicts(spark, tmp_path, monkeypatch):
    create_pages_df(spark, ["http://casino.example/"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "url-verdicts", str(tmp_path), "--save", str(tmp_path / "out.parquet")],
    )
    runpy.run_module("sortroom.llm", run_name="__main__")
    assert read_column_by_id(tmp_path, "out", "verdict") == {0: BLOCK}
