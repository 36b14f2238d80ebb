from effectlab.llm.url_filter import Rule, host_reputation, judge_urls, with_url_parts

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def _judge(spark, urls, outcomes=()):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame(list(outcomes), "url string, bad boolean")
    return {r["page_id"]: r for r in judge_urls(pages, outcomes, RULES).collect()}


def test_the_longest_rule_decides(spark):
    cases = {
        "http://A.Example.NET/en/1": "example.net/en/", "http://example.net/en": "net/", "http://badexample.com/de/": None, "http://net": None,
        "https://example.com/de/x?y#z": "example.com/de/", "http://www.example.org/fr/": "org/fr/", "http://org?/fr/": None, "no url": None, None: None,
    }
    got = _judge(spark, cases)
    assert [got[i]["rule"] for i in range(len(cases))] == list(cases.values())
    assert [got[i]["verdict"] for i in range(len(cases))] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "allow", "allow"]


def test_url_parts(spark):
    urls = ["HTTP://ÉA.B:80/P/Q?r#s", "a://b://c/d", "://", "x://h#/p", "mailto:a", None, "http://h/a\nb"]
    got = with_url_parts(spark.createDataFrame([(u,) for u in urls], "url string")).select("host", "path").collect()
    assert list(map(tuple, got)) == [("Éa.b:80", "/P/Q"), ("b:", "//c/d"), ("", ""), ("h", ""), ("", ""), ("", ""), ("h", "/a\nb")]


def test_hosts_are_shrunk_towards_their_domain(spark):
    pages = lambda host, bad, good: [(f"http://{host}/{i}", i < bad) for i in range(bad + good)]
    outcomes = pages("a.spam.com", 200, 5) + pages("b.spam.com", 150, 3) + pages("new.spam.com", 1, 0) + pages("a.fine.com", 2, 300)
    outcomes += pages("new.fine.com", 1, 0) + pages("x.fine.co.uk", 0, 90) + [("http://unseen.spam.com/", None), (None, None), (None, True)]
    got = _judge(spark, ["http://new.spam.com/", "http://new.fine.com/", "http://unseen.spam.com/", "http://a.spam.com/", "http://never.com/"], outcomes)
    assert [got[i]["verdict"] for i in range(5)] == ["block", "allow", "block", "block", "allow"]
    assert got[0]["share"] > got[2]["share"] > got[1]["share"] and got[4]["share"] is None


def test_no_labels_and_no_rows(spark):
    none = spark.createDataFrame([("h", None)], "host string, bad boolean")
    assert [tuple(r) for r in host_reputation(none).collect()] == [("h", 0, 0.0, 0.0)]
    assert host_reputation(none.limit(0)).count() == 0
    assert _judge(spark, ["http://a.com/"])[0]["verdict"] == "allow"


def test_suffixes_from_a_table(spark):
    outcomes = spark.createDataFrame([(f"{h}.co.za", h == "bad") for h in ("bad", "good") for _ in range(200)] + [("new.bad.co.za", None), ("co.za", None)], "host string, bad boolean")
    share = lambda table: {r["host"]: r["share"] for r in host_reputation(outcomes, suffixes=table).collect()}["new.bad.co.za"]
    assert share(None) == 0.5 < 0.9 < share(spark.createDataFrame([("co.za",), ("co.za",), (None,)], "suffix string"))


def test_repeated_rows_null_ids_long_urls_and_an_empty_table(spark):
    urls = ["http://a.net/" + "x" * 100_000, "http://a.net/", "http://a.net/"]
    pages = spark.createDataFrame([(None, u) for u in urls], "page_id long, url string")
    outcomes = spark.createDataFrame([("http://a.net/", False)] * 2, "url string, bad boolean")
    got = judge_urls(pages, outcomes, RULES).collect()
    assert sorted(len(r["path"]) for r in got) == [1, 1, 100_001] and {(r["page_id"], r["verdict"], r["rule"]) for r in got} == {(None, "block", "net/")}
    assert judge_urls(pages.limit(0), outcomes, RULES).count() == 0


def test_one_posterior_in_plain_python(spark):
    counts = {"a.x.com": (40, 30), "b.x.com": (60, 5), "c.y.com": (50, 25), "d.z.org": (80, 8)}  # labelled pages, bad ones
    outcomes = spark.createDataFrame([(h, i < bad) for h, (n, bad) in counts.items() for i in range(n)], "host string, bad boolean")

    def shrunk(groups, prior):
        """Posterior share of each group (n, bad), and what the prior is worth."""
        total = sum(n for n, _ in groups.values())
        spread = sum(n * (bad / n - prior[g]) ** 2 / (prior[g] * (1 - prior[g])) for g, (n, bad) in groups.items())
        free = len(groups) - 1
        scale = total - sum(n * n for n, _ in groups.values()) / total - free
        related = (spread - free) / scale if scale else 0
        worth = min(max(1 / related - 1, 1), 1000) if related > 0 else 1000
        return {g: (bad + worth * prior[g]) / (n + worth) for g, (n, bad) in groups.items()}, worth

    def gathered(name):
        return {g: tuple(sum(c[i] for h, c in counts.items() if name(h) == g) for i in (0, 1)) for g in {name(h) for h in counts}}

    suffix, domain = (lambda h: h.rsplit(".", 1)[1]), (lambda h: h.split(".", 1)[1])
    overall = sum(b for _, b in counts.values()) / sum(n for n, _ in counts.values())
    by_suffix, _ = shrunk(gathered(suffix), dict.fromkeys(map(suffix, counts), overall))
    by_domain, _ = shrunk(gathered(domain), {domain(h): by_suffix[suffix(h)] for h in counts})
    want, worth = shrunk(counts, {h: by_domain[domain(h)] for h in counts})
    for r in host_reputation(outcomes).collect():
        share = want[r["host"]]
        assert abs(r["share"] - share) < 1e-9
        assert abs(r["low"] - max(0, share - 1.645 * (share * (1 - share) / (counts[r["host"]][0] + worth + 1)) ** 0.5)) < 1e-9
