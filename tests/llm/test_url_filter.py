"""URL parts and rules on made-up URLs; the model on names that it was not trained on."""

import re

from telemetra.llm import url_filter


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def rule(host, path):
    found = [r for r in url_filter.RULES if (host == r[0].split("/")[0] or host.endswith("." + r[0].split("/")[0]))
             and path.startswith("/" + r[0].split("/", 1)[1])]
    return max(found, key=lambda r: len(r[0]), default=(None, None))


# Made up for the test: addresses with missing, doubled or unusual parts.
URLS = [None, "", "no-scheme.example.net/en/", "http://", "HTTP://WWW.Example.NET/en/1", "https://example.net/EN/1",
        "https://example.net", "https://example.net?x=/en/", "http://net/", "http://a.net/b", "http://planet/",
        "http://m.example.com/de/5", "http://example.com/de", "http://x.org/fr/2#t", "http://org/fr/", "a\nb://x.org/fr/é",
        "http://x.com/a://y.net/", "http://É.example.net/en/ok", "http://fr.example.org/en/?q=fr"]


def test_parts_and_rules(spark, odd_dir):
    urls = URLS + [r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge(df, url_filter.train(url_filter.labelled_urls(spark))).select("row.page_id", "*").collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = split(urls[r.page_id])
        assert (r.host, r.path) == (host, path), urls[r.page_id]
        assert r.rule == rule(host, path)[0] and r.verdict in ("allow", "block")
        if r.rule:
            assert r.verdict == rule(host, path)[1]
    assert next(r.verdict for r in rows if r.page_id == 0) == "allow"


def test_model_on_unseen_names(spark):
    model = url_filter.train(url_filter.labelled_urls(spark))
    held = {"online-casino-royal": "block", "pills4cheap": "block", "spam-links": "block", "adult-xxx": "block",
            "gardening": "allow", "tionble": "allow", "ththere": "allow", "museums": "allow"}
    df = spark.createDataFrame([(f"https://www.{n}.example.com/en/5",) for n in held], "url string")
    got = {r.host.split(".")[1]: r.verdict for r in url_filter.judge(df, model).collect()}
    assert sum(got[n] == v for n, v in held.items()) >= 7, got


def test_empty_table(spark):
    model = url_filter.train(url_filter.labelled_urls(spark))
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string, host int"), model).count() == 0
