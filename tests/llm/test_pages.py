"""Main text of made-up pages."""

from vaultflow.llm.pages import extract_main_text, main_text

MENU = "<div class='x1'><ul><li><a href='/'>Home</a></li><li>Shop</li></ul></div>"


def page(k):
    return (f"<!doctype html><html><head><title>T{k}</title><style>p > a {{}}</style></head><body>{MENU}<nav>Top</nav>"
            f"<div class=\"story\"><h1>Title {k}</h1><p>First &amp; <b>bo</b>ld&nbsp;text\n number {k}.<br>Next line &#233;{'n' * k}</p><script>if (a < b) {{}}</script>"
            f"<p>Last {k}</p></div><div id='comments'><p>Nice {k}</p></div><footer>All rights</footer></body></html>")


def test_pages_of_a_site(spark):
    rows = [(k, f"https://News.example:80/{k}", page(k), "c") for k in range(40)]
    odd = [(100, "https://news.example/x", None, "c"), (101, None, "", "c"), (102, "::", "plain text", "c"), (103, None, "<p>open <b>text", "c"), (1, "https://news.example/1", page(1), "c"),
           (None, "http://[bad", "<div><p>a<p>b", None)]
    found = extract_main_text(spark.createDataFrame(rows + odd, "page_id long, url string, html string, host string")).toPandas()
    assert len(found) == len(rows) + len(odd) and (found["n_chars"] == found["text"].str.len()).all()
    text = {k: t for k, t in zip(found["page_id"].fillna(-1), found["text"])}
    for k in range(40):
        assert text[k] == f"Title {k} First & bold text number {k}. Next line é{'n' * k} Last {k}"
    assert [text[k] for k in (100, 101, 102, 103, -1)] == ["", "", "plain text", "open text", "a b"]


def test_wrappers_around_the_article_stay():
    article = "<article><h1>Title</h1><p>Text</p><div class='related'><article>More</article></div></article>"
    for wrapped in (f"<html><body class='has-sidebar'>{article}</body></html>", "<body><form action='/'><p>Title</p>Text<button>Go</button></form></body>",
                    f"<html><head><title>T</title><body>{article}", "<head><meta charset=utf-8><title>T</title><p>Title<p>Text",
                    f"<div class='with-sidebar'>{article}</div><div class='sidebar'><p>Other</p></div>", f"<main><div class='no-comments'>{article}</div></main>"):
        assert main_text(wrapped, frozenset()) == "Title Text", wrapped


def test_names_within_the_article():
    """Sections called after their own words stay; forms and boxes called after adverts or comments go."""
    article = ("<article><h2 id='social-impact'>Impact</h2><section id='related-work'><p>Work</p></section><p class='share-price'>Price</p><h3 id='comments'>On notes</h3>"
               "{}</article>")
    for extra in ("<form><p>Write to us</p><label>Your email</label><input></form>", "<div class='comments'><p>Nice</p></div>", "<div class='share-buttons'>Share</div>",
                  "<ul id='comment-list-12'><li>Nice</ul>", "<div class='x ad-slot'>Buy</div>"):
        assert main_text(article.format(extra), frozenset()) == "Impact Work Price On notes", extra
    assert main_text("<body><div><p>A longer text of the page</p></div><form><p>Write to us</p></form></body>", frozenset()) == "A longer text of the page"


def test_tree_judges_text_within_the_article(spark):
    """Boxes with names that say nothing go if they repeat, and stay if they don't; copies of one article prove nothing."""
    def story(k, title):
        return (f"<body><div class='zq'>Hello reader</div><article class='k{'abc'[k % 3]}'><h1 id='t-{k}'>{title}</h1><div class='b7 wx'>Get our letter every day</div>"
                f"<p>Text of {title}</p><div class='yv'>Fact {title}</div></article></body>")

    rows = [(k, "https://a.example/1", story(k % 3, f"number {k}")) for k in range(150)]
    rows += [(1000 + k, "https://b.example/1", "<article><p>Same</p><div class='only'>Again and again</div></article>") for k in range(300)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k] == f"number {k} Text of number {k} Fact number {k}" for k in range(150))
    assert all(found[1000 + k] == "Same Again and again" for k in range(300))


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
