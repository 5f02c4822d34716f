from functools import cache

from uptake.llm import html_text as h

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>x="</p><article>"</script></head>
<body class="home"><header>Site</header><nav><ul><li><a href=/a>Menu</a></li></ul></nav><!-- <p>gone</p> -->
<div class="top ad">Buy<div>now</div></div><article class="post"><h1>Title &amp; more</h1><p>One <b>two</b><br>three&nbsp;
 four<p>Copy<form><p>Sign up</form><p>caf&eacute; &lt;b&gt; 1 < 2</p><div id="comments"><p>Nice!</p></div><p>Copy</article>
<aside>Side</aside><footer>&copy; x</footer></body></html>"""


def text_of(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r.page_id: r.text for r in h.main_text(df, ["page_id"]).collect()}


def test_markup_and_frames_go_and_the_article_stays(spark):
    copies = [(i, f"http://a.b/x/{i}", PAGE) for i in range(3)]
    odd = [(10, None, None), (11, "http://[bad", ""), (12, "http://a.b/", "no markup"), (13, "", "<p>cut off &am"), (14, "x", "<article><p>open <b"), (12, "http://c.d/", "<nav>only")]
    found = text_of(spark, copies + odd[:-1])
    assert {found[i] for i in range(3)} == {"Title & more\nOne two three four\nCopy\ncafé <b> 1 < 2\nCopy"}
    assert [found[i] for i in range(10, 14)] == ["", "", "no markup", "cut off &am"]
    assert text_of(spark, []) == {}


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda *lines: "".join(f"<div>{x}</div>" for x in lines)
    found = text_of(spark, [
        (1, "http://a.b/news/1", page("Home", "First story", "Imprint")),
        (2, "http://a.b/news/2", page("Home", "Second story", "Imprint")),
        (3, "http://a.b/shop/9", page("Shop", "Second story")),
        (4, "http://z.z/news/1", page("Home", "Another site")),
    ])
    assert found == {1: "First story", 2: "Second story", 3: "Shop", 4: "Home\nAnother site"}


def test_copies_and_near_copies_keep_their_text(spark):
    page = lambda *lines: "".join(f"<div>{x}</div>" for x in lines)
    story = "A story that is told at some length, so that a changed date makes up little of the page. " * 2
    found = text_of(spark, [
        (1, "http://a.b/news/1?print=0", page("Home", story, "Monday")),
        (2, "http://a.b/news/1?print=1", page("Home", story, "Monday")),
        (3, "http://a.b/news/1b", page("Home", story, "Friday")),
        (4, "http://a.b/news/2", page("Home", "Something else")),
        (5, "http://c.d/1?a", page("Only", "page")),
        (6, "http://c.d/1?b", page("Only", "page")),
    ])
    story = story.strip()
    assert found == {1: f"{story}\nMonday", 2: f"{story}\nMonday", 3: f"{story}\nFriday", 4: "Something else", 5: "Only\npage", 6: "Only\npage"}


def test_unclosed_frame_elements_end_where_html_ends_them():
    kept = lambda page: [text for text, place in h.page_lines(page) if place != h.FRAME]
    assert kept('<div><p class="notice">Ad<p>One</div><article>Two</article>') == ["One", "Two"]
    assert kept('<div><p class="notice">Ad</div><article><p>Two</article>') == ["Two"]
    assert kept('<ul><li class="share">Ad<ul><li>inner</ul><li>One<li class="share">Ad</ul><main>Two</main>') == ["One", "Two"]
    assert kept('<dl><dt class="ad">Ad<dd>One</dl><table><tr class="ad"><td>Ad<td>Ad<tr><td class="ad">Ad<td>Two</table>Three') == ["One", "Two", "Three"]
    assert kept('<p class="ad">Ad <span>more</span></div> and more<p>One') == ["One"]


def test_headings_and_sections_of_articles_stay():
    kept = lambda page: [text for text, place in h.page_lines(page) if place != h.FRAME]
    assert kept('<article><header><h1>Title</h1></header><h2 id="social-impact">One</h2><h2 class="section-header">Two</h2></article>') == ["Title", "One", "Two"]
    assert kept('<main><section id="related-work"><h3 id="notice">Three</h3><p>Four</section></main>') == ["Three", "Four"]
    assert kept('<article><div class="section-header">Five</div><p data-id="comments">Six</article>') == ["Five", "Six"]
    assert kept('<article>One<ul class="share-buttons"><li>Mail</ul><div class="wide ad">Buy</div><div id=comment-list><header>Nice</header></div></article>') == ["One"]
    assert kept('<h2 class="nav-title">Menu</h2><header><h1>Site</h1></header><p>One') == ["One"]


def test_removed_lines_are_counted(spark):
    page = lambda own: f"<nav>Home</nav><p>Imprint<div class=ad>{own}</div><article>{own}</article>"
    df = spark.createDataFrame([(i, f"http://a.b/{i}", page(f"Story {i}")) for i in range(3)], "page_id long, url string, html string")
    assert {tuple(r) for r in h.main_text(df, ["page_id"]).collect()} == {(i, f"Story {i}", 2, 1) for i in range(3)}


def test_longest_common_subsequence():
    import random

    r = random.Random(1)
    for _ in range(200):
        a, b = (r.choices("abcd", k=r.randint(0, 9)) for _ in range(2))

        @cache
        def best(i, j):
            if i == len(a) or j == len(b):
                return 0
            return max(best(i + 1, j), best(i, j + 1), 1 + best(i + 1, j + 1) if a[i] == b[j] else 0)

        shared = h.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == best(0, 0) and all(a[i] in rest for i in shared)
