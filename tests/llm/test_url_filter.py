"""Tests that matching rules take precedence and the model classifies the rest. URLs are synthetic."""

from pyspark.sql import functions as F

from millrace.llm.jobs import URL_RULES, url_verdict_report
from millrace.llm.url_filter import UrlModel, UrlRule, apply_rules, classify_urls
from millrace.plans.explain import count_plan_operators
from tests.support import assert_rows

LONG_PATH = "/fr/" + "é" * 50_000
RULE_CASES = [
    (
        "https://A.Example.COM/en/x?q=/",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/#a",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("x://net/es/a://b", "net", "/es/a://b", "net/es/", "block"),
    ("http://a.net" + LONG_PATH, "a.net", LONG_PATH, "net/fr/", "block"),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://É.com:80/\n", "É.com:80", "/\n", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(site_ids: range) -> list[tuple[str, str]]:
    templates = [
        ("https://casino{}.example/play", "block"),
        ("https://site{}.example/free-pills", "block"),
        ("https://site{}.example/casino-history", "allow"),
        ("https://news{}.example/play", "allow"),
    ]
    return [
        (url.format(site_id), verdict)
        for site_id in site_ids
        for url, verdict in templates
    ]


def test_longest_matching_rule_takes_precedence(frame):
    urls_df = frame("url string", [row[:1] for row in RULE_CASES])
    assert_rows(apply_rules(urls_df, URL_RULES), RULE_CASES)
    tied_rules = [UrlRule("block", "com"), UrlRule("allow", "com")]
    assert apply_rules(urls_df, tied_rules).first().verdict == "block"


def test_model_classifies_unseen_urls_and_distinguishes_host_from_path(
    spark, frame, tmp_path
):
    examples = [
        *make_labelled_urls(range(40)),
        (None, "block"),
        ("https://a.example/", None),
    ]
    train_df = frame("url string, verdict string", examples)
    model = UrlModel.fit(train_df, max_examples=120, slots=999)
    model.save(spark, str(tmp_path / "model"))
    test_df = frame("url string, expected string", make_labelled_urls(range(500, 550)))
    conflicting_columns = [
        "features",
        "_features",
        "_grams",
        "prediction",
        "probability",
        "verdict",
        "host",
    ]
    test_df = test_df.withColumns({name: F.lit("own") for name in conflicting_columns})
    rules = [UrlRule("allow", "casino500.example")]
    verdicts_df = classify_urls(
        test_df, rules, UrlModel.load(spark, str(tmp_path / "model"))
    )
    (overridden,) = verdicts_df.where("verdict != expected").collect()
    assert (overridden.rule, overridden.block_chance > 0.5) == (
        "casino500.example/",
        True,
    )
    assert all(overridden[name] == "own" for name in conflicting_columns[:5])
    assert count_plan_operators(verdicts_df)["Exchange"] == 0


def test_empty_or_single_class_training_data_gives_constant_verdict(frame):
    urls_df = frame("url string", [(None,), ("https://a.example/",)])
    for examples, verdict in [
        ([], "allow"),
        ([("https://b.example/", "block")], "block"),
    ]:
        model = UrlModel.fit(frame("url string, verdict string", examples))
        assert_rows(
            classify_urls(urls_df, [], model).select("verdict"), [(verdict,)] * 2
        )
    assert classify_urls(urls_df.limit(0), URL_RULES, model).collect() == []


def test_report_classifies_every_page(spark, frame, data):
    pages_df = spark.read.parquet(f"{data}/pages.parquet")
    train_df = frame("url string, verdict string", make_labelled_urls(range(40)))
    report = url_verdict_report(pages_df, train_df).toPandas()
    assert len(report) == pages_df.count() and report.rule.notna().any()
    unmatched = report[report.rule.isna()]
    assert ((unmatched.block_chance >= 0.5) == (unmatched.verdict == "block")).all()
