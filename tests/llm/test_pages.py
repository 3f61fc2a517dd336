"""Web address rules and page texts, over made-up pages."""

from staylake.llm import page_text, url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/old", "block"),
         ("a.example.net", "/", "allow"), ("com", "/x", "block"), ("com", "/x", "allow"), (None, "/", "block")]
URLS = ["https://Example.NET/en/1?q=/x#t", "http://www.example.net/en/older", "http://b.a.example.net/de", "http://notexample.net/en/",
        "http://a.com/xy", "http://a.com", "no address", "", None, None, "http://x.net", "https://net/en", "x://a.net/?://b.org/"]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), h + p, a) for h, p, a in RULES
               if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    rows = spark.createDataFrame([(k, url, "mine", "mine") for k, url in enumerate(URLS)], "key int, url string, id string, rule string")
    found = {r.key: (r.host, r.path, r.rule, r.verdict, r.id) for r in url_rules.judge(rows, rules, blocks=3).collect()}
    assert found == {k: (*plain_verdict(url), "mine") for k, url in enumerate(URLS)}
    assert url_rules.judge(rows, rules.limit(0)).filter("verdict = 'allow' and rule is null").count() == len(URLS)
    assert url_rules.judge(rows.limit(0), rules).count() == 0


PAGE = ("<html><head><title>T</title><style>p{}</style><script>var a = '</p>';</script></head><body><nav><a>Home</a></nav>"
        "<div class='ad top'>Buy</div>%s<footer>&copy; me</footer>")


def test_article_stays_and_the_rest_goes(spark):
    article = "<article><h1>A &amp; B</h1><p><b>One\n two<p>three&nbsp;four<br>five<div id='comments'>Nice!</div></article>"
    pages = [(1, "http://h.com/a/1", PAGE % article), (2, "http://h.com/a/2", PAGE % article), (3, None, None), (4, "http://k.com/", ""),
             (5, "http://m.com/1", "<div class='box'>Shop of the year</div><p>First story</p>"),
             (6, "http://m.com/2", "<div class='box'>Open today</div><p>Second story</p>"), (7, "http://n.com", "Text only")]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string"
                                                                                 ).coalesce(1)).collect()}
    assert found == {1: "A & B One two three four five", 2: "A & B One two three four five", 3: "", 4: "", 5: "First story",
                     6: "Second story", 7: "Text only"}


def test_text_outside_a_declared_article_stays(spark):
    """Made-up pages whose articles stand in classed paragraphs and plain blocks."""
    page = "<div class='box'>All rights reserved.</div><p class='lead'>%s</p><div class='body'>%s</div>"
    pages = [(k, f"http://h.com/{k}", page % (f"Lead {k}", f"Story {k} is told here.")) for k in range(3)]
    found = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Lead {k} Story {k} is told here." for k in range(3)}


def test_copies_and_task_edges_do_not_change_texts(spark):
    """Made-up pages, some stored again or in another version, give the same texts over one task and over many."""
    page = "<div>Welcome to our pages, dear reader.</div><p>Story %s</p><p>%s</p>"
    rows = [(10 * k + copy, f"http://h.com/{k}", page % (k, "old" if copy < 2 else "new")) for k in range(12) for copy in range(3)]
    rows += [(1000 + k, f"http://h.com/5/{k}", page % ("copied", "often")) for k in range(60)]
    expected = {10 * k + copy: f"Story {k}" for k in range(12) for copy in range(3)} | {1000 + k: "Story copied often" for k in range(60)}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for count in (1, 7, 40):
            spark.conf.set("spark.sql.shuffle.partitions", str(count))
            found = {r.page_id: r.text for r in page_text.extract(pages).collect()}
            assert found.keys() == expected.keys()
            assert all(text.startswith(expected[k]) for k, text in found.items())
            assert count == 1 or found == one
            one = found
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_names_of_outer_blocks_do_not_cost_an_article(spark):
    """Made-up pages in layouts whose class names speak of sidebars, comments or widgets."""
    story = "A long enough story about nothing in particular, told twice over."
    outer = ["form id='aspnetForm'", "div class='content has-sidebar'", "div class='page no-comments'", "div class='elementor-widget box'"]
    side = "<div class='sidebar'>Side</div><div id='comments'><article class='comment'>Me first!</article></div><form>Name</form>"
    pages = []
    for k, tag in enumerate(outer):
        end = tag.split()[0]
        pages.append((k, f"http://h{k}.com", f"<{tag}><article><p>{story}</p></article>{side}</{end}>"))
        pages.append((10 + k, f"http://k{k}.com", f"<{tag}><p>{story}</p>{side}</{end}>"))
    found = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 8 and {r.text for r in found} == {story}


def test_no_pages_give_no_rows(spark):
    assert page_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_common_lines_are_a_longest_common_subsequence():
    assert page_text.common_lines(list("axbxc"), list("abc")) == {0, 2, 4}
    assert len(page_text.common_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert page_text.common_lines([], list("a")) == set()
