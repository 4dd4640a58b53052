"""URL filter tests. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from fleetwright.llm import queries, queries_sql
from fleetwright.llm.tables import PAGES
from fleetwright.llm.url_filter import (
    extract_host_links,
    compute_host_scores,
    classify_pages,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    create_df,
    run_sql,
    with_clashing_columns,
)
from tests.support import collect_records, sorted_rows

RULE_SCHEMA = "verdict string, host string, path string"


def make_page_row(host: str, *linked_hosts: str) -> tuple:
    return (
        None,
        f"https://{host}/page",
        "".join(f'<a href="https://{target}/x">link</a>' for target in linked_hosts),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.com/en/a?b=/c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://bare.com?next=http://a.net/es/": ("bare.com", "", None, "allow"),
        "x://É.net/fr/"
        + "x" * 100_000: ("É.net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("allow", "TIE.test", None),
        ("block", "tie.test", ""),
        (None, "com", "/en/a"),
        ("block", None, "/"),
    ]
    pages = create_df(spark, [(1, url, None) for url in cases] * 2, PAGES.schema)
    pages = with_clashing_columns(pages, "host", "rule", "verdict", "trust")
    records = collect_records(
        classify_pages(
            pages, create_df(spark, [*queries.URL_RULES, *edge_case_rules], RULE_SCHEMA)
        )
    )
    assert len(records) == 2 * len(cases)
    assert all(
        (row["host"], row["path"], row["rule"], row["verdict"]) == cases[row["url"]]
        for row in records
    )
    assert_input_columns_preserved(records)


def test_extracts_cross_host_links_from_anchor_tags(spark):
    html = (
        '<A class=x HREF=\'//B.test/p\'> <a href=http://c.test?q> <a href="/own"> <a href="https://a.test/">'
        f"<img src=\"http://d.test/\"> <a data-href=\"http://e.test/\"> {'<p>filler</p>' * 50_000}"
        '<a\nhref = "https://f.test"> <a href="https://f.test/again"> <a href="mailto:g@g.test">'
    )
    pages = create_df(
        spark,
        [(1, "http://A.test/", html), (2, None, html), (3, "http://h.test/", None)],
        PAGES.schema,
    )
    assert sorted_rows(extract_host_links(pages)) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
        ("a.test", "f.test"),
    ]


def test_distrust_propagates_to_linking_hosts_unless_trusted(spark):
    pages = [
        make_page_row("good.test", "vouched.test"),
        make_page_row("vouched.test", "farm.test"),
        make_page_row("bad.test", "victim.test"),
        make_page_row("farm.test", "bad.test"),
        make_page_row("feeder.test", "farm.test"),
        make_page_row("victim.test"),
        make_page_row("alone.test"),
    ]
    rules = create_df(
        spark, [("allow", "good.test", "/"), ("block", "bad.test", "/")], RULE_SCHEMA
    )
    records = collect_records(
        classify_pages(create_df(spark, pages, PAGES.schema), rules)
    )
    assert {row["host"] for row in records if row["verdict"] == "block"} == {
        "bad.test",
        "farm.test",
        "feeder.test",
    }


def test_scores_match_exact_pagerank_solution(spark):
    rng = random.Random(0)
    num_hosts = 25
    damping = 0.5
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(60)}
    seeds_df = create_df(
        spark,
        [("0", "allow"), *[("1", "allow")] * 2, ("2", "block")],
        "host string, verdict string",
    )
    edges_df = create_df(
        spark, [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    scores_by_host = {
        int(row["host"]): row
        for row in collect_records(
            compute_host_scores(edges_df, seeds_df, damping, tolerance=1e-4)
        )
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for name, matrix, seed_hosts in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            np.eye(num_hosts)[seed_hosts].sum(axis=0),
        )
        assert [
            scores_by_host.get(host, {name: 0})[name] for host in range(num_hosts)
        ] == pytest.approx(expected, abs=1e-3)


def test_empty_inputs_return_no_rows(spark):
    assert (
        collect_records(
            classify_pages(
                create_df(spark, [], PAGES.schema), create_df(spark, [], RULE_SCHEMA)
            )
        )
        == []
    )


def test_query_applies_same_rules_as_reference_sql(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, queries_sql.MATCHING_URL_RULES_SQL)
    assert sorted_rows(result.select(expected.column_names)) == sorted_rows(expected)
    verdicts_by_rule = {
        host + path: {verdict} for verdict, host, path in queries.URL_RULES
    } | {None: {"allow", "block"}}
    assert all(
        row["verdict"] in verdicts_by_rule[row["rule"]]
        for row in collect_records(result)
    )
