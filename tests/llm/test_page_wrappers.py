"""Main text of web pages: small pages made up for the tests."""

import random
import re
from html import unescape

import pytest

from farebox.llm.markup import blocks
from farebox.llm.page_wrappers import align, extract, fold, learn, match, read, run_extract, written


def test_blocks():
    html = (
        '<title>T</title><body class=x><script>var a = "</p><p>no";</script><!-- <p>no --><p>One&nbsp;&amp; <b>t</b>wo\n three<br>four'
        '<p title="a>b">5 < 6<ul><li>a<li><a href="#">b</a></ul>end<p cut'
    )
    found = [(path, text) for path, text, _ in blocks(html)]
    assert found == [
        ("/title", "T"), ("/body.x/p", "One\xa0& two three four"), ("/body.x/p", "5 < 6"),
        ("/body.x/ul/li", "a"), ("/body.x/ul/li", "b"), ("/body.x", "end"),
    ]
    assert list(blocks("")) == [] and [t for _, t, _ in blocks("plain  text")] == ["plain text"]
    assert len(list(blocks("<p>x" * 50_000))) == 50_000 and len(list(blocks("<a '\"" * 20_000))) <= 1


def test_fold_and_align():
    slots, places, repeats = fold(["h", "p", "p", "h", "p", "u", "u"])
    assert (slots, places, repeats) == (["h", "p", "u"], [0, 1, 1, 0, 1, 2, 2], {(1, 2), (0, 2), (2, 3)})
    assert written(slots, set(), repeats) == "h p +1 +2 u +1"
    assert align("a b +1 c", "a c d") == "a b ? +1 c d ?"
    assert align("a b ? c", "a b c") == "a b ? c"
    assert match("b c", "b ? a ? b c") == [2, 3] and match("x c", "b c") == [-1, 1]


def test_wrapper_fits_all_its_streams():
    chosen = random.Random(4)
    for _ in range(200):
        streams = [written(*(lambda f: (f[0], set(), f[2]))(fold(chosen.choices("abcd", k=chosen.randint(1, 9))))) for _ in range(6)]
        wrapper = streams[0]
        for stream in streams[1:]:
            wrapper = align(wrapper, stream)
        slots, optional, _ = read(wrapper)
        for stream in streams:
            found = match(stream, wrapper)
            assert found == sorted(set(found)) and [slots[j] for j in found] == read(stream)[0]
            assert set(range(len(slots))) - set(found) <= optional


def page(number: int, semantic: bool) -> tuple[str, str]:
    """A page's HTML and its main text."""
    chosen = random.Random(number)
    lines = [f"Line {chosen.random()} of text &amp; more" for _ in range(chosen.randint(1, 6))]
    around = "article" if semantic else "div"
    notice = "<div>We use small files.</div>" if number % 3 else ""
    menu = "".join(f"<li><a href='/{i}'>Part {i} {number}</a>" for i in range(4))
    html = (
        f"<html><head><title>{number}</title></head><body><ul>{menu}</ul>{notice}<{around}><h1>Title {number}</h1>"
        + "".join(f"<p>{line}\n</p>" for line in lines) + f"</{around}><div id=comments-{number}><p>Me too {number}</p></div><footer>Firm</footer></body></html>"
    )
    return html, "\n\n".join([f"Title {number}", *map(unescape, lines)])


@pytest.mark.parametrize("semantic", [True, False])
def test_main_text(spark, semantic):
    expected = {i: page(i, semantic) for i in range(120)}
    rows = [(i, f"https://Site.example/{i}", html, "own", None) for i, (html, _) in expected.items()]
    rows += [(200, None, None, None, None), (201, "https://new.example", "", None, None), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string").repartition(4)
    wrappers = learn(pages).collect()
    assert "site.example" in [w.host for w in wrappers]
    known = spark.createDataFrame(wrappers)
    found = extract(pages, known)
    assert sorted(found.columns) == sorted(pages.columns) and found.count() == len(rows)
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {i: text for i, (_, text) in expected.items()} | {200: "", 201: ""}
    assert learn(pages.limit(0)).count() == 0


def test_articles_of_tables(spark, odd):
    found = run_extract(spark, odd).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    assert len(found) == spark.read.parquet(f"{odd}/pages.parquet").count()
    for r in found:
        article = re.search(r"(?s)<article>(.*?)(</article>|$)", pages[r.page_id] or "<article>")[1]
        lines = [" ".join(unescape(re.sub("<br>", " ", re.sub("</?b>", "", part))).split()) for part in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(filter(None, lines)) and r.n_chars == len(r.text)
