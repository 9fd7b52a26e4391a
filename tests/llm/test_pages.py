"""URL trust and main text of web pages; all pages are made up for the tests."""

from starmart.llm import host_trust, site_templates
from starmart.llm.host_trust import rule

RULES = [rule("allow", "com/"), rule("block", "example.com/en/"), rule("block", "net/es/")]
SCHEMA = "page_id long, url string, html string, host string, verdict string"


def pages(spark, *rows):
    return spark.createDataFrame([(*row, "own", "own") for row in rows], SCHEMA)


def test_longest_rule_wins_and_odd_urls_are_allowed(spark):
    rows = [
        (1, "HTTP://WWW.Example.com/en/x?q", ""), (2, "http://example.com/en", ""), (3, "http://notexample.com/en/", None),
        (4, None, None), (5, "no scheme", ""), (6, "http://a.net/es/#x", ""), (7, "http://com", ""),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_urls(pages(spark, *rows), RULES).collect()}
    assert got == {
        1: ("www.example.com", "/en/x", "example.com/en/", "block"), 2: ("example.com", "/en", "com/", "allow"),
        3: ("notexample.com", "/en/", "com/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("a.net", "/es/", "net/es/", "block"), 7: ("com", "", None, "allow"),
    }


def test_distrust_flows_back_along_links(spark):
    link = lambda host: f'<p><a class=x href="https://{host}/">l</a></p>'
    rows = [
        (1, "http://bad.net/es/1", ""), (2, "http://good.com/1", link("liked.org")),
        (3, "http://farm.org/1", link("bad.net")), (4, "http://far.org/1", link("farm.org")), (5, "http://liked.org/", ""),
    ]
    got = {r.page_id: r.verdict for r in host_trust.judge_urls(pages(spark, *rows), RULES).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow"}


def test_far_links_to_a_blocked_host_do_not_block(spark):
    rows = [(0, "http://h0.net/es/", "")]
    rows += [(i, f"http://h{i}.net/", f'<a href="http://h{i - 1}.net/">l</a>') for i in range(1, 40)]
    got = {r.page_id: r.verdict for r in host_trust.judge_urls(pages(spark, *rows), RULES).collect()}
    assert got == {i: "block" if i <= 3 else "allow" for i in range(40)}  # distrust halves at each link


def test_verdicts_do_not_depend_on_unrelated_hosts(spark):
    rows = [(1, "http://bad.net/es/1", ""), (2, "http://farm.org/1", '<a href="https://bad.net/">l</a>')]
    rows += [(10 + i, f"http://shop{i}.com/", "") for i in range(10_000)]
    got = host_trust.judge_urls(pages(spark, *rows), RULES).where("page_id < 10").collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block"}


def test_main_text_leaves_out_everything_else(spark):
    html = (
        "<title>t</title><header>site</header><nav>menu</nav><div class='cookie-notice'>c</div><article><header><h1>A &amp; B</h1></header>"
        "<p><b>one  two<br>three<p>four<ul><li>five<li>six</ul><section id=comments>reader</section><script>'</p>'</script></article><footer>f</footer>"
    )
    got = site_templates.main_text(pages(spark, (1, "http://a.org/", html), (2, None, None), (3, "x", "plain"))).collect()
    assert {r.page_id: (r.text, r.n_chars) for r in got} == {1: ("A & B\none two three\nfour\nfive\nsix", 33), 2: ("", 0), 3: ("plain", 5)}


def test_recurring_subtrees_of_a_host_are_removed(spark):
    box = "<div class=q><p>All about our site</p></div>"
    body = lambda i: f"<div><p>Story number {i} is much longer than the box.</p></div>"
    rows = [(i, f"http://a.org/{i}", box + body(i)) for i in range(6)]
    rows += [(10 + i, f"http://b.org/{i}", "<div><p>The same story on every page.</p></div>") for i in range(6)]
    got = {r.page_id: r.text for r in site_templates.main_text(pages(spark, *rows)).collect()}
    assert got[3] == "Story number 3 is much longer than the box."
    assert got[12] == "The same story on every page."


def test_menus_and_boxes_inside_the_article_are_templates(spark):
    box = "<div class=q><p>All about our site</p></div>"
    story = lambda i: f"<p>Story number {i} is much longer than the box.</p>"
    page = lambda i: f"<nav><ul><li>Home<li>News</ul></nav><article>{story(i)}{box}<div class=ad>Buy {i}</div></article>"
    rows = [(i, f"http://a.org/{i}", page(i)) for i in range(6)] + [(9, "http://b.org/", page(9))]
    got = {r.page_id: (r.text, r.template_chars) for r in site_templates.main_text(pages(spark, *rows)).collect()}
    assert got[3] == ("Story number 3 is much longer than the box.", len("HomeNewsAll about our site"))
    assert got[9] == ("Story number 9 is much longer than the box.\nAll about our site", 0)


def test_boxes_of_many_sections_are_removed(spark):
    box = lambda i: f"<div class=q><p>All about section {'abcdefgh'[i % 8]}</p></div>"
    body = lambda i: f"<div><p>Story number {i} is much longer than the box.</p></div>"
    rows = [(i, f"http://a.org/{i}", box(i) + body(i)) for i in range(160)]
    got = {r.page_id: r.text for r in site_templates.main_text(pages(spark, *rows)).collect()}
    assert got == {i: f"Story number {i} is much longer than the box." for i in range(160)}


def test_no_pages(spark):
    none = pages(spark, (1, "", "")).limit(0)
    assert host_trust.judge_urls(none, RULES).count() == site_templates.main_text(none).count() == 0
