"""Rules, hosts and paths, and templates learnt from labels."""

from postpulse.llm.url_filter import judged
from tests.llm.rows import collected

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def verdicts(spark, urls, rules=RULES):
    rows = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    return [r for r in sorted(collected(judged(rows, "url", rules)), key=lambda r: r["page_id"])]


def test_longest_rule_decides(spark):
    cases = {
        "https://m.Example.COM/en/5?x=/fr/": ("m.example.com", "/en/5", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://www.example.com/EN/": ("www.example.com", "/EN/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://xcom/": ("xcom", "/", None, "allow"),
        "a://b.net/es/9#f?g": ("b.net", "/es/9", "net/es/", "block"),
        "http://b.net#/es/": ("b.net", "", None, "allow"),
        "http://É.com/a://b/c": ("É.com", "/a://b/c", "com/", "allow"),
        "no scheme/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "://": ("", "", None, "allow"), "x://h\n.com/p\nq": ("h\n.com", "/p\nq", "com/", "allow"),
    }
    got = verdicts(spark, list(cases))
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == list(cases.values())


def test_templates_of_blocked_pages_reject_alike_ones(spark):
    rules = {f"shop.org/{part}/": "block" for part in ("a", "b", "c", "d")} | {f"news.org/{k}/": "allow" for k in "ab"}
    urls = [f"http://shop.org/{part}/{k}" for part in "abcde" for k in range(30)]
    urls += [f"http://news.org/{part}/{k}.html" for part in "abc" for k in range(30)]
    got = {(r["host"], r["path"][:3]): r["verdict"] for r in verdicts(spark, urls, rules)}
    assert got[("shop.org", "/e/")] == "block" and got[("news.org", "/c/")] == "allow"


def test_empty_table(spark):
    assert verdicts(spark, []) == []
