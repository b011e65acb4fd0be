"""Page outcomes, and reputation that follows from them."""

from tickspark.llm import reputation


def test_outcomes_of_pages(spark):
    clean = "<p>" + "word " * 30 + "</p>"
    pages = [(1, f"<script>var a='#####';</script>{clean}<!-- ### $$$ -->&copy;"), (2, clean + "### $"), (3, "<p></p>"), (4, None), (5, "a\n" * 50_000 + "*" * 5001)]
    rows = reputation.page_outcomes(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert {r.page_id: r.bad for r in rows} == {1: False, 2: True, 3: None, 4: None, 5: True}


def test_few_pages_leave_a_host_near_its_domain(spark):
    pages, bad = [], []
    for host, good, poor in (("junk.one.com", 2, 60), ("fine.one.com", 60, 2), ("new.two.com", 0, 1), ("x.two.com", 80, 1), ("y.three.com", 70, 2)):
        for k in range(good + poor):
            pages.append((len(pages), f"https://{host}/a"))
            bad.append((len(bad), k < poor))
    found = reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(bad, "page_id long, bad boolean"), (), ())
    assert {r.host: r.verdict for r in found.collect()} == {"junk.one.com": "block", "fine.one.com": "allow", "new.two.com": "allow", "x.two.com": "allow", "y.three.com": "allow"}
