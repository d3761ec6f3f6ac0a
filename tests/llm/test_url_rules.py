import numpy as np

from rowsmith.llm.url_rules import judge_urls, look_up

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "bare.org": "block"}


def test_longest_rule_wins(spark):
    expected = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://EXAMPLE.Net/EN/1?x=/en/": ("example.net", "/EN/1", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://y.org/fr/#a": ("y.org", "/fr/", "org/fr/", "allow"),
        "http://a.net?b/c": ("a.net", "", None, "allow"),
        "http://a.net#b://c": ("a.net", "", None, "allow"),
        "//a.net/": ("", "", None, "allow"),
        "http://www.bare.org": ("www.bare.org", "", "bare.org", "block"),
        "://": ("", "", None, "allow"),
        "http:///net/": ("", "/net/", None, "allow"),
        "http://" + "a." * 300 + "net/" + "p" * 9000: ("a." * 300 + "net", "/" + "p" * 9000, "net/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "clash", 1) for u in expected], "url string, host string, row int")
    assert judge_urls(rows, RULES).count() == len(expected)
    found = judge_urls(rows, RULES).collect()  # the same rules again
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == expected
    assert judge_urls(rows.limit(0), {}).count() == 0


def test_strings_with_one_digest_are_told_apart():
    import xxhash

    key = xxhash.xxh64_intdigest("b/")
    texts = b"block a/allow b/"
    keys, ends = np.array([key, key], dtype=np.uint64), np.array([8, 16])
    assert look_up(["b/", "c/"], keys, ends, np.frombuffer(texts, np.uint8)) == ["allow", None]


def test_hosts_of_many_labels(spark):
    """Only endings with as many labels as a rule's host are looked up."""
    long = "a." * 50_000
    urls = spark.createDataFrame([(1, f"http://{long}b.net/x"), (2, f"http://{long}b.org/x"), (3, f"http://{long}")], "page_id long, url string")
    judged = {r["page_id"]: r["rule"] for r in judge_urls(urls, {"net/": "block", "b.org/x": "block"}).collect()}
    assert judged == {1: "net/", 2: "b.org/x", 3: None}
