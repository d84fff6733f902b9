"""Tests for URL filter rules and the fallback model. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from hoopline.llm import queries
from hoopline.llm.url_filter import UrlModel, fit_url_model, classify_urls
from hoopline.session import create_local_df
from tests.llm.support import add_clashing_columns, generate_text, collect_tuples

LABELLED_URL_COLUMNS = {"url": "string", "blocked": "boolean"}
RULE_COLUMNS = {"host": "string", "path": "string", "verdict": "string"}


def make_pages(spark, urls):
    return add_clashing_columns(
        create_local_df(spark, enumerate(urls), {"page_id": "bigint", "url": "string"})
    )


def generate_labelled_urls(count, seed):
    rng, rows = random.Random(seed), []
    for i in range(count):
        site, page = generate_text(rng, 2).split()
        host, path = [(f"{site}-casino", page), (site, f"{page}/pills"), (site, page)][
            i % 3
        ]
        rows.append((f"https://{host}.example/{path}", i % 3 < 2))
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=http://org/fr/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://.org/fr/"
        + "a" * 100_000: (".org", "/fr/" + "a" * 100_000, "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    report_df = queries.url_report(
        make_pages(spark, [*cases, *cases]),
        create_local_df(spark, [], LABELLED_URL_COLUMNS),
    )
    actual = collect_tuples(report_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == 2 * list(cases.values())


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        ("B.c", "/", "allow"),
        ("c", "/xy", "block"),
        (None, "/", "block"),
        ("e", "/", None),
    ]
    rules += [("d", "/", "allow"), ("d", "/", "block")]
    pages_df = make_pages(spark, ["x://b.c/xyz", "x://d/", "x://e/"])
    classified_df = classify_urls(
        pages_df, create_local_df(spark, rules, RULE_COLUMNS), UrlModel((0.0, 9.0))
    )
    assert collect_tuples(classified_df, "page_id", "rule", "verdict") == [
        (0, "b.c/", "allow"),
        (1, "d/", "block"),
        (2, None, "block"),
    ]


def test_model_classifies_unseen_urls_without_python_udf_or_shuffle(spark, capsys):
    training_rows = [
        *generate_labelled_urls(300, seed=0),
        (None, False),
        ("x://casino/", None),
    ]
    model = fit_url_model(
        add_clashing_columns(
            create_local_df(spark, training_rows, LABELLED_URL_COLUMNS)
        ),
        buckets=1 << 12,
    )
    urls, blocked = zip(*generate_labelled_urls(300, seed=1))
    empty_rules_df = create_local_df(spark, [], RULE_COLUMNS)
    classified_df = classify_urls(make_pages(spark, urls), empty_rules_df, model)
    assert (
        tuple(
            row[1] == "block"
            for row in collect_tuples(classified_df, "page_id", "verdict")
        )
        == blocked
    )
    classified_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert classify_urls(make_pages(spark, []), empty_rules_df, model).isEmpty()
