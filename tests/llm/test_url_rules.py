"""URL verdicts against a plain loop over the rules."""

import random

from equitylens.llm.url_rules import LANGUAGE_RULES, Rule, judge_urls, url_verdicts


def expected(url, rules):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_all_pages(spark, data_root):
    base = f"{data_root}/sf0.01"
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url").collect()}
    rows = url_verdicts(spark, base).collect()
    assert len(rows) == len(urls)
    assert all(tuple(r)[1:] == expected(urls[r.page_id], LANGUAGE_RULES) for r in rows)


def test_many_rules_and_odd_urls(spark):
    rng = random.Random(5)
    name = lambda: ".".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 4)))
    path = lambda: "".join(rng.choice(["/", "a", "b", "é"]) for _ in range(rng.randint(0, 4)))
    rules = list({r[0] + r[1]: r for r in [Rule(name(), "/" + path(), rng.choice(["allow", "block"])) for _ in range(300)]}.values())
    urls = [f"http://{name()}/{path()}{rng.choice(['', '?x=/a', '#/a'])}" for _ in range(3000)]
    urls += [None, "", "a/b", "x://", "x://A.B", "x://a?b", "x:///a", "x://a://b/", "x://a.b:80/", "http://" + "a." * 5000 + "b/" + "a" * 9000, "x://a/\n/b"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(urls) and {r.verdict for r in rows} == {"allow", "block"}
    for r in rows:
        assert tuple(r)[1:] == expected(urls[r.page_id], rules), urls[r.page_id]
    assert judge_urls(pages.limit(0), rules).count() == 0 and {r.verdict for r in judge_urls(pages, [], "block").collect()} == {"block"}
