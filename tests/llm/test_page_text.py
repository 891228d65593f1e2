"""Main text of made-up pages."""

from wattline.llm.page_text import Page, main_texts, style_tree

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li>One<li>Two</ul></nav><!-- a <p>comment</p> --><div class="ad">Buy</div>
<article class="post category-social"><header><h1>A &amp; B</h1></header><p><b>First  line<br>goes
on<p title="a > b">Second&nbsp;one &lt;b&gt;<ul><li>x<li>y</ul><div class="share-links">Share</div><section id="comments"><p>Nice!</p></section>
</article><aside>More</aside><form>Name <input></form><footer>&copy; us</footer>"""


def test_article_without_the_parts_around_it():
    assert Page(PAGE).text() == "A & B\n\nFirst line goes on\n\nSecond one <b>\n\nx\n\ny"


def test_odd_markup():
    assert Page(None).text() == Page("").text() == Page("<nav>x</nav>").text() == ""
    assert Page("1 < 2 &amp; 3 > 2").text() == "1 < 2 & 3 > 2"
    assert Page("<p>a<script>never closed <p>b").text() == "a"
    assert Page("<p>a</div></span>b<!-- open <p>c").text() == "a b".replace(" ", "\n\n")
    assert Page("<table><tr><td>a<td>b<tr><td>c</table>d").text() == "a\n\nb\n\nc\n\nd"
    assert len(Page("<div>" * 3000 + "deep" + "<p>x</p>" * 3000).blocks) == 3001


def test_what_a_site_repeats_is_cut_whatever_its_name(spark):
    rows = [(k, f"https://a.example/{k}", f'<div class="intro"><p>Welcome back</p></div><div class="tale"><p>Story {k}</p><p>It goes on {k}</p></div>')
            for k in range(6)]
    rows += [(6, "https://b.example/", '<div class="intro"><p>Welcome back</p></div>'), (7, None, None), (7, None, None), (8, "https://a.example/8", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    importance = sorted(r.importance for r in style_tree(pages.where("page_id < 6")).collect())
    assert importance == [0, 0.5]
    found = sorted((r.page_id, r.text) for r in main_texts(pages).collect())
    assert found == [*((k, f"Story {k}\n\nIt goes on {k}") for k in range(6)), (6, "Welcome back"), (7, ""), (7, ""), (8, "")]
    assert main_texts(pages.where("page_id < 0")).count() == 0


def test_equal_articles_of_a_site_stay(spark):
    page = "<div class='x1'>Menu of words</div><article><p>The same story</p></article>"
    pages = spark.createDataFrame([(k, "http://a.example/x", page) for k in range(3)], "page_id long, url string, html string")
    assert {r.text for r in main_texts(pages).collect()} == {"The same story"}
