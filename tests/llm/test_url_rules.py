"""URL verdicts against a search through all rules, with hosts and paths made up for the test."""

from __future__ import annotations

import random
import re

from labprep.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("Example.com", "/en/", "allow"), ("a.b.com", None, "block"), ("b.com", "/longer", "allow"), (None, "/", "block"),
         ("org", "/", None)]
URLS = [None, "", "no scheme.com/", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?x#y", "x://a.b.com?q",
        "x://xexample.com/en/", "x://example.com./en/", "x://É.com/", "a://b.com/longer/é\n/x", "a://c://d.com/", "x://example.com:80/en/"]


def judged(url: str | None) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [(len(h + (p or "")), len(h), v, h + (p or "")) for h, p, v in ((h and h.lower(), p, v) for h, p, v in RULES)
               if h and v and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
    best = max(fitting, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_verdicts_equal_a_search_through_all_rules(spark):
    rng = random.Random(5)
    hosts = ["example.com", "www.example.com", "a.b.com", "x.a.b.com", "b.com", "c.net", "d.org", "en.example.com"]
    urls = URLS + [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/es/', '/longer'])}{rng.randrange(20)}" for _ in range(400)]
    urls += ["http://www.example.com/en/same"] * 300  # one URL with a large share of the rows
    pages = spark.createDataFrame([(i if i % 9 else None, u, "h", "p") for i, u in enumerate(urls)],
                                  "page_id bigint, url string, host string, place string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(map(str, map(tuple, judge_urls(pages, rules).collect())))
    assert got == sorted(str((i if i % 9 else None, *judged(u))) for i, u in enumerate(urls))
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
