from pyspark.sql import functions as F

from churnwise.llm.boilerplate import without_shared_lines


def test_lines_on_many_sites_go_but_for_the_first(make):
    rows = [(i, f"own line {i}\nAll rights reserved. \n\nnear line", f"site{i % 12}") for i in range(40)]
    rows = [(i, t.replace("near line", "near line" if i % 12 < 4 else f"other {i}"), s) for i, t, s in rows]
    rows += [(50, None, "x"), (51, "", "x"), (None, "All rights reserved.", "y"), (52, "All rights reserved.", None), (1, rows[1][1], "site1")]
    docs = make(rows)
    got = without_shared_lines(docs.withColumn("line", F.lit(1)), min_sites=5).collect()
    text = {r.doc_id: r.text for r in got}
    assert len(got) == len(rows) and text[0] == rows[0][1]
    assert text[1] == "own line 1\n\nnear line" and text[5] == "own line 5\n\nother 5" and text[52] == ""
    assert text[50] is None and text[51] == "" and text[None] == "All rights reserved."
    lower = {r.doc_id: r.text for r in without_shared_lines(docs, min_sites=4).collect()}
    assert lower[1] == "own line 1\n" and lower[0] == rows[0][1]
    assert without_shared_lines(docs.limit(0)).count() == 0


def test_line_ends_of_other_systems(make):
    rows = [(i, f"own line {i}\r\n\r\nShared notice\t\r\nend {i}\r\n", f"site{i}") for i in range(12)]
    text = {r.doc_id: r.text for r in without_shared_lines(make(rows)).collect()}
    assert text[0] == rows[0][1] and text[5] == "own line 5\r\n\r\nend 5\r\n"


def test_long_lines_go_from_the_second_site_on(make):
    long, short = (" ".join(f"{name}{k}" for k in range(n)) for name, n in (("long", 51), ("short", 50)))
    rows = [(1, f"{long}\n{short}\none", "a"), (2, f"two\n{long} \n{short}", "b"), (3, f"{long}\nthree", "a")]
    rows += [(k, f"mine {k}\n" + " ".join(["again"] * 60), "c") for k in (4, 5)]
    got = {r.doc_id: r for r in without_shared_lines(make(rows)).collect()}
    assert got[1].text == rows[0][1] and got[2].text == f"two\n{short}" and got[3].text == "three"
    assert [got[k].cut_lines for k in range(1, 6)] == [0, 1, 1, 0, 0]  # one site may repeat itself
