"""Url rules, and verdicts that aliases share."""

from airpanel.llm.url_filter import judge_urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


def test_rules_aliases_and_odd_urls(spark):
    urls = ["https://A.example.com/en/1?x", "http://www.example.com/en/1", "http://x.org/a", "http://y.org/b", "http://z.org/c",
            "http://x.net/es/1#t", "http://notexample.com", None, "no scheme", "", "http://ples.net?/es/"]
    links = [("http://x.org/a", "http://x.net/es/1#t"), ("http://y.org/b", "http://x.net/es/1#t"), ("http://z.org/c", None),
             ("http://y.org/b", "http://ok.com/")]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    edges = spark.createDataFrame(links, "source string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, edges, RULES).collect()}
    assert found[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[1][2:] == ("www.example.com/en/", "allow")
    assert found[2][2:] == (None, "allow")  # a block and an allow among its aliases
    assert found[5][2:] == ("net/es/", "block") and found[6][2:] == (None, "allow") and found[10] == ("ples.net", "", None, "allow")
    assert found[7] == found[8] == found[9] == ("", "", None, "allow")
    only_blocked = judge_urls(pages, edges.limit(1), RULES).where("page_id = 2").first()
    assert (only_blocked.verdict, only_blocked.decided_by) == ("block", "alias")
    assert judge_urls(pages, edges, RULES).count() == 12 and judge_urls(pages.limit(0), edges.limit(0), RULES).count() == 0
