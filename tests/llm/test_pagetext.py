"""Main text of made-up web pages with menus, adverts, comments and broken markup."""

import pytest
from adlake.llm.pagetext import Page, extract_text

SCHEMA = "page_id long, url string, html string, host string, path string, text string"


@pytest.mark.parametrize("html, text", [
    ("<p>a<p>b &amp;amp; c&nbsp; d<br>e", "a\nb &amp; c d e"),
    ("<article><p>1 < 2<!-- <p>x --><b>bold<p>next</b> one</article>", "1 < 2bold\nnext one"),
    ("<main><ul><li>i<li>j</ul><table><tr><td>a</td><td>b<tr><th>c</table></main>", "i\nj\na\nb\nc"),
    ("<p>a</p><script>var t = '</p><p>b'</script><style>p{}</style><div class='side-ad'>x</div><p>c", "a\nc"),
    ("<body class='has-sidebar'><header><h1>Site</h1></header><article><header><h1>T</h1>by me</header><p>x</article>", "T\nx"),
    ("<form id=all><p>text<form><p>asked</form></form>", ""),
    ("<body><form id=all><p>text<input value='v'><select><option>o</select></form>", "text"),
    ("<p>a</p><div id=comments><p>first!</div><nav>n</nav><p title='a>b'>b</p><p cut", "a\nb"),
    ("<script>never closed <p>x", ""),
    ("", ""),
])
def test_blocks(html, text):
    assert Page(html).text(None) == text


def test_pages_of_a_host_agree(spark):
    long, short = "word " * 300, "Short news."
    page = lambda k, body, box: f"<html><body><div class='box-{k} box'>{box}</div><div class='story n{k}'><h1>T{k}</h1><p>{body}</p></div></body></html>"
    rows = [(k, f"https://a.example/{k}", page(k, long, "Tip of the day"), "x", "x", "x") for k in range(6)]
    # Here the box holds more than the article, which this page alone couldn't tell.
    rows += [(6, "https://A.example/6", page(6, short, "Tip of the day. " * 40), "", "", "")] * 2
    rows += [(7, "https://a.example/7", "<p>other layout</p>", "", "", ""), (8, "not a url", page(8, long, ""), "", "", "")]
    rows += [(9, None, None, None, None, None), (10, "https://b.example", "", None, None, None)]
    out = extract_text(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["page_id", "url", "text"]
    got = sorted((r.page_id, r.text) for r in out.collect())
    plain = long.strip()
    want = [(k, f"T{k}\n{plain}") for k in range(6)] + [(6, f"T6\n{short}")] * 2 + [(7, "other layout"), (8, f"T8\n{plain}"), (9, ""), (10, "")]
    assert got == want


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
