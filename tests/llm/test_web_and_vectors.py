"""URL rules, not-modified captures and vector search against plain versions."""

import re
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from spamdex.llm import url_filter, vector_search, warc_revisits

URLS = [
    None, "", "nope", "HTTP://A.Net", "http://a.net/", "http://a.net?x/y", "http://WWW.Example.NET/en/1?q#f", "x://net/q#a://b", "http://anet/1",
    "ftp://example.com/de/", "http://example.com/DE/", "https://www.cheap-pills.example.org/en/450", "http://a.org/fr/x", "http://cheap-pillsx.de/",
    "http://example.com/x.net/", "http://a.net/", "http://example.net/en\n/", "http://casino.example.org/museum/",
]


def plain_verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = []
    for verdict, rule in url_filter.SITE_RULES:
        site, _, rest = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + rest):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_site_rules_match_plain_ones(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, rule string, token string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.rule_table(spark)).collect()}
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain_verdict(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert verdict in (None, rows[i].verdict)
    assert rows[11].verdict == "block" and rows[13].verdict == "allow" and rows[17].verdict == "allow"
    none = url_filter.judge_urls(pages, url_filter.rule_table(spark, (), ()))
    assert none.where("verdict = 'allow' and rule is null").count() == len(URLS)
    assert url_filter.judge_urls(pages.limit(0), url_filter.rule_table(spark)).isEmpty()


def test_unwanted_kinds_of_sites_are_blocked(spark):
    # Addresses made up for the test.
    unwanted = ["http://free-bets.example.org/en/1", "http://m.ads-track.example.org", "http://best-poker.de/", "http://ads.a.de/x", "http://nudes.b.de/?q",
                "http://viagra.c.de/", "http://x.de/adserver/1", "http://my-spyware.d.de/", "http://BETS.de/"]
    wanted = ["http://news.de/malicious", "http://health.de/pills/", "http://a.de/poker", "http://loads.de/", "http://adult-education.de/", "http://betsy.de/bets"]
    pages = spark.createDataFrame(list(enumerate(unwanted + wanted)), "page_id long, url string")
    rows = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.rule_table(spark)).collect()}
    assert [rows[i] for i in range(len(rows))] == ["block"] * len(unwanted) + ["allow"] * len(wanted)


def fits(rule, place):
    """Whether a pattern rule fits, by trying every way to read its marks."""
    host_end = len(place.split("/")[0])
    text = rule.lstrip("|")

    def rest_fits(text, at):
        if not text:
            return True
        if text.startswith("^*^"):
            ends = [i for i in range(at, len(place)) if not (place[i].isascii() and place[i].isalnum())]
            return bool(ends) and ends[0] == at and any(rest_fits(text[3:], e + 1) for e in ends)
        if text[0] == "*":
            return any(rest_fits(text[1:], i) for i in range(at, len(place) + 1))
        if text[0] == "^":
            here = at < len(place) and not (place[at].isascii() and place[at].isalnum())
            return here and rest_fits(text[1:], at + 1) or at in (0, len(place)) and rest_fits(text[1:], at)
        return place[at : at + 1] == text[0] and rest_fits(text[1:], at + 1)

    if rule.startswith("||"):
        return any(rest_fits(text, i) for i in range(host_end + 1) if i == 0 or place[i - 1] == ".")
    if rule.startswith("|"):
        return any(rest_fits(text[1:], i) for i in range(host_end + 1) if i == 0 or not place[i - 1].isalnum())
    return any(rest_fits(text, i) for i in range(len(place) + 1))


def test_pattern_rules_match_trying_every_rule(spark):
    rng = np.random.default_rng(3)
    rules = url_filter.PATTERN_RULES
    words = sorted({w for _, r in rules for w in re.findall("[a-z]+", r)})
    urls = []
    for _, rule in rules:  # addresses made up from each rule's own words and others
        own = re.findall(r"[a-z0-9]+|[^a-z0-9]+", rule.lstrip("|"))
        near = "".join(t if t.isalnum() else rng.choice(["-", "/", ".", "x", "-a-", "/b/"]) if set(t) & set("^*") else t for t in own)
        urls += [near.strip("/"), f"www.a.de/{near.strip('/')}", f"{rng.choice(words)}-{near.strip('/')}.de/{rng.choice(words)}"]
    pages = spark.createDataFrame([(i, f"http://{u}") for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.rule_table(spark, ())).collect()}
    for i, url in enumerate(urls):
        verdicts = {verdict for verdict, rule in rules if fits(rule, url)}
        assert found[i] == ("block" if verdicts == {"block"} else "allow"), url
    assert 100 < sum(v == "block" for v in found.values()) < len(urls) - 50


def test_sites_that_write_about_unwanted_things_are_allowed(spark):
    urls = ["https://en.wikipedia.org/wiki/Malware", "https://tracker.debian.org/pkg/spyware", "https://news.de/online-casino-law", "http://anti-spam.de/",
            "https://en.wikipedia.org", "http://notwikipedia.org/keygen1.exe", "http://a.de/get/keygen-2.exe?x", "http://a.de/ads/1/x.js"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.rule_table(spark, ())).collect()}
    assert [rows[i] for i in range(len(urls))] == ["allow"] * 5 + ["block"] * 3


def test_url_verdicts_use_no_python(spark, small_dir):
    plan = url_filter.page_url_verdicts(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_revisits_refer_to_the_latest_earlier_response(spark):
    start = datetime(2026, 1, 1)
    # Web captures made up for the test.
    rows = [
        (1, "http://www.a.example/x/", 0, 200, {"ETag": '"1"', "Server": "s", "Date": "d0"}, "p1"),
        (2, "https://a.example:443/x#top", 60, 304, {"etag": 'W/"1"', "Date": "d1", "Server": "t"}, None),
        (3, "http://a.example/x", 90_000, 200, {"ETag": '"2"'}, "p2"),
        (4, "http://a.example/x", 90_000, 304, {"ETag": '"1"'}, None),
        (5, "http://a.example/x", 990_000, 304, {"ETag": '"1"'}, None),
        (6, "http://a.example/x", 990_001, 304, None, None),
        (6, "http://a.example/x", 990_001, 304, None, None),
        (7, "http://b.example/", 5, 304, {}, None),
        (8, None, 5, 304, {}, None),
        (9, "http://b.example/", 9, 404, {}, None),
    ]
    table = spark.createDataFrame(
        [(i, u, start + timedelta(seconds=s), st, h, d, "own") for i, u, s, st, h, d in rows],
        "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string, stored string",
    )
    found = warc_revisits.resolve_revisits(table).orderBy("record_id").collect()
    assert [(r.record_id, r.outcome, r.refers_to, r.payload_digest) for r in found] == [
        (2, "confirmed", 1, "p1"), (4, "confirmed", 1, "p1"), (5, "changed", None, None), (6, "unchecked", 3, "p2"),
        (6, "unchecked", 3, "p2"), (7, "missing", None, None), (8, "missing", None, None),
    ]
    assert found[0].headers == {"date": "d1", "etag": 'W/"1"', "server": "s"}
    assert warc_revisits.resolve_revisits(table.limit(0)).isEmpty()


def test_revisits_pass_over_partial_responses(spark):
    start = datetime(2026, 1, 1)
    # Web captures made up for the test; the last one lies in a later slice of time.
    rows = [(1, 0, 200, "whole"), (2, 10, 206, "part"), (3, 20, 304, None), (4, 90_000, 304, None)]
    table = spark.createDataFrame(
        [(i, "http://a.example/", start + timedelta(seconds=s), status, {}, digest) for i, s, status, digest in rows],
        "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string",
    )
    found = warc_revisits.resolve_revisits(table).orderBy("record_id").collect()
    assert [(r.record_id, r.refers_to, r.payload_digest) for r in found] == [(3, 1, "whole"), (4, 1, "whole")]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(900, 24)) * rng.uniform(0.5, 1.5, (900, 1))
    points[100:140] = points[100] + rng.normal(size=(40, 24)) * 0.001
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0]), (5, points[5].tolist())]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    table = spark.createDataFrame([(i, p, "own") for i, p in rows], "vec_id long, embedding array<double>, score string")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, 10, block_rows=300).collect()
    right = 0
    for query in range(0, 900, 20):
        products = points @ points[query]
        products[query] = -np.inf
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11)) and all(abs(r.score - products[r.vec_id]) < 1e-9 for r in mine)
        right += len({r.vec_id for r in mine} & set(np.argsort(-products)[:10].tolist()))
    assert right >= 0.9 * 450 and {r.query_id for r in found} == set(range(0, 900, 20))
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).isEmpty()


def test_equal_vectors_tie_wherever_they_are_stored(spark):
    rng = np.random.default_rng(8)
    same = rng.normal(size=64)
    points = [same if i % 3 else rng.normal(size=64) for i in range(400)]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    for block_rows in (400, 30):
        found = vector_search.nearest_vectors(table, F.col("vec_id") == 1, 20, block_rows=block_rows).orderBy("rank").collect()
        assert [r.vec_id for r in found] == [i for i in range(2, 400) if i % 3][:20] and len({r.score for r in found}) == 1
