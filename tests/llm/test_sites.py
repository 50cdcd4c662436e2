from churnwise.llm.sites import judge

# Pages and hosts made up for the tests.
LINK = '<p><a class=x href="https://{}/page">link</a></p>'


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "clash") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, host string")


def test_rules(spark):
    urls = {
        "http://A.Example.com/en/x?y": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://sub.www.example.com/en/#a": ("sub.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://x.net/fr/a/b": ("x.net", "/fr/a/b", "net/fr/", "block"),
        "https://y.net/frx": ("y.net", "/frx", None, "allow"),
        "https://z.com": ("z.com", "", None, "allow"),
        "ftp://q.org?x=://z/": ("q.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    got = judge(pages(spark, [(u, None) for u in urls])).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == dict(enumerate(urls.values()))
    assert judge(pages(spark, []).limit(0)).count() == 0


def test_distrust_runs_against_links_and_trust_along_them(spark):
    rows = [("http://bad.net/es/1", None), ("http://bad.net/other", None), ("http://bad.net/fr/2", None),
            ("http://linker.org/", LINK.format("BAD.net") * 3), ("http://good.com/", LINK.format("friend.org")),
            ("http://friend.org/", LINK.format("bad.net") + LINK.format("quiet.org") * 3), ("http://quiet.org/", LINK.format("quiet.org"))]
    got = {r.page_id: r for r in judge(pages(spark, rows)).collect()}
    assert got[1].verdict == "block" and got[1].rule is None  # two thirds of its host are blocked
    assert got[3].distrust > got[5].distrust > 0 and got[5].trust > got[5].distrust
    assert got[3].verdict == "block" and got[3].rule is None  # it links to nothing else
    assert got[5].verdict == "allow" and got[6].verdict == "allow" and got[6].distrust == 0


def test_hosts_that_link_to_each_other_gain_no_distrust(spark):
    rows = [(f"http://{a}.net/{'es' if k == 0 else 'page'}/{k}", LINK.format(f"{b}.net")) for a, b in ("xy", "yx") for k in range(13)]
    got = judge(pages(spark, rows)).collect()
    assert all(abs(r.distrust - 1 / 13) < 1e-9 for r in got) and {r.verdict for r in got if r.rule is None} == {"allow"}


def test_distrust_does_not_shrink_with_the_number_of_linkers(spark):
    for n in (1, 30):
        rows = [("http://bad.net/es/", None), ("http://mixed.org/", LINK.format("bad.net") + LINK.format("fine.org") * 3)]
        rows += [(f"http://linker{k}.org/", LINK.format("bad.net")) for k in range(n)]
        got = {r.host: r for r in judge(pages(spark, rows)).collect()}
        assert all(got[f"linker{k}.org"].verdict == "block" and abs(got[f"linker{k}.org"].distrust - 0.85) < 1e-9 for k in range(n))
        assert got["mixed.org"].verdict == "allow" and abs(got["mixed.org"].distrust - 0.85 / 4) < 1e-9
