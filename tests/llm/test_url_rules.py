"""URL parts, expansion and the precedence of rules."""

from weekwise.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="none").orderBy("page_id")
    return [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows.collect()]


def test_longest_rule_decides(spark):
    assert judged(
        spark,
        [
            "https://Blog.Example.COM/en/1?x#y", "http://www.example.com/en/", "http://a.www.example.com/en/2", "http://example.com/En/",
            "http://notexample.com/en/", "http://net/es/", "http://a.net/es", "http://com", "x://com?/en/", "http:///en/", "no scheme/en/", "", None,
            "http://example.com/en/", "http://example.com/en/",
        ],
    ) == [
        ("blog.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("example.com", "/En/", "com/", "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
        ("net", "/es/", "net/es/", "block"),
        ("a.net", "/es", None, "none"),
        ("com", "", None, "none"),
        ("com", "", None, "none"),
        ("", "/en/", None, "none"),
        ("", "", None, "none"), ("", "", None, "none"), ("", "", None, "none"),
        ("example.com", "/en/", "example.com/en/", "block"),
        ("example.com", "/en/", "example.com/en/", "block"),
    ]


def test_no_rules_and_no_pages(spark):
    assert judged(spark, ["http://a.com/"], RULES[:0]) == [("a.com", "/", None, "none")]
    assert judged(spark, []) == []
