import re

from spark_curate.llm.url_filter import RULES, filter_urls

URLS = [None, "", "no scheme", "http://", "://x", "HTTP://WWW.Example.ORG/es/1?q#f", "https://a.example.org/en/12", "https://a.example.org/en/22",
        "http://b.example.com/fr/9", "http://b.example.com/de/9", "http://b.example.com/de", "ftp://org", "http://org/", "http://xorg/",
        "http://b.example.com?x=/de/", "a://b://c.org/x", "http://h.net/a\nb/c", "http://ÀB.org/É"]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1:] if fits else None


def test_hosts_paths_and_rules_equal_a_plain_version(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string, segments string")
    rows = {r["page_id"]: r for r in filter_urls(pages, RULES).collect()}
    assert len(rows) == 2 * len(URLS)
    for i, url in enumerate(URLS * 2):
        host, path, rule = plain(url)
        assert (rows[i]["host"], rows[i]["path"]) == (host, path)
        assert (rows[i]["rule"], rows[i]["verdict"]) == (rule or (None, rows[i]["verdict"]))
        assert rows[i]["verdict"] in ("allow", "block")


def test_templates_of_blocked_urls_are_blocked(spark):
    rules = [("shop.net", f"/offers/{i}", "block") for i in range(1, 6)] + [("shop.net", "/help/1", "allow")]
    urls = [f"http://shop.net/{part}/{i}/p{i}.html" for part in ("offers", "help") for i in range(1, 100)] * 2
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    learnt = {(r["path"].split("/")[1], r["verdict"]) for r in filter_urls(pages, rules).where("rule is null").collect()}
    assert learnt == {("offers", "block"), ("help", "allow")}


def test_branches_deep_in_the_path_are_told_apart(spark):
    rules = [("shop.net", f"/x/en/item/spam/{i}", "block") for i in range(1, 6)]
    urls = [f"http://shop.net/x/en/item/{part}/{i}" for part in ("spam", "good") for i in range(1, 100)] + ["http://shop.net" + "/a" * 3000, "http://shop.net"]
    learnt = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).where("rule is null")
    assert {(*r["path"].split("/")[4:5], r["verdict"]) for r in learnt.collect()} == {("spam", "block"), ("good", "allow"), ("a", "allow"), ("allow",)}


def test_sections_stay_apart_and_titles_share_labels(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    sections = [a + b for a in "xyz" for b in letters]
    titles = [a + b + "-title" for a in letters for b in letters[:10]]
    paths = [f"{s}/{i}" for s in [*sections, "de"] for i in range(30)] + [f"{part}/{t}" for part in ("spam", "news", "mixed") for t in titles]
    paths += [f"few/{t}" for t in titles] + [f"{a}{b}-rare" for a in "pq" for b in letters]
    rules = [("big.net", "/de/", "block"), ("big.net", "/few/aa", "block"), ("big.net", "/pa-rare", "block")]
    rules += [("big.net", f"/{part}/{a}", verdict) for part, a, verdict in (
        ("spam", "a", "block"), ("spam", "b", "block"), ("news", "a", "allow"), ("mixed", "a", "block"), ("mixed", "b", "allow"))]
    pages = spark.createDataFrame([(f"http://big.net/{p}",) for p in paths * 2], "url string")
    learnt = filter_urls(pages, rules).where("rule is null").select("path", "verdict").collect()
    assert {r["path"].split("/")[1] for r in learnt if r["verdict"] == "block"} == {"spam"}
    assert sum(r["verdict"] == "block" for r in learnt) == 2 * 240


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
