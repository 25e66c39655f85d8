"""Tree matching against trying every way to match, and frames of made-up hosts."""

import random
from functools import lru_cache

from portolan.llm import html


def extracted(spark, rows):
    """``rows``: url, page and the text wanted."""
    pages = spark.createDataFrame([(i, url, page) for i, (url, page, _) in enumerate(rows)], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html.extract_pages(pages).collect()}
    assert found == {i: text for i, (_, _, text) in enumerate(rows)}


def frozen(item):
    tag, mark, held = item
    return (tag, mark, held if mark else tuple(map(frozen, held)))


@lru_cache(maxsize=None)
def best_match(one, other):
    """The most that any ordered matching of two lists gives, trying each choice for the first elements."""
    if not one or not other:
        return 0
    (tag, mark, held), (other_tag, other_mark, other_held) = one[0], other[0]
    best = max(best_match(one[1:], other), best_match(one, other[1:]))
    if tag == other_tag and (mark == 0) == (other_mark == 0):
        inside = 1 + (mark == other_mark) if mark else 1 + best_match(held, other_held)
        best = max(best, inside + best_match(one[1:], other[1:]))
    return best


def test_matching_is_the_best_there_is():
    rng = random.Random(8)

    def made_up(depth):
        parts = [f"<{t}>{made_up(depth - 1) if depth and rng.random() < 0.5 else f'text {rng.randrange(4)}'}</{t}>" for t in rng.choices(["div", "p", "h2"], k=rng.randrange(1, 5))]
        return "".join(parts)

    for _ in range(150):
        one, other = (html.tree(html._read(made_up(3))) for _ in range(2))
        score, pairs = html._match([one], [other])
        assert score == best_match((frozen(one),), (frozen(other),))
        assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)


def test_a_varying_node_is_content_also_where_pages_agree(spark):
    # Made-up pages: two of ten tell the same first sentence, all have the same line at the end of the article.
    first = ["Same start" if i in (3, 4) else f"Start {i}" for i in range(10)]
    rows = [(f"https://a.example/{i}", f"<article><h1>{t}</h1>{'<p>More</p>' * (i % 3)}<p>End {i}</p><p>Read our terms</p></article>",
             " ".join([t, *["More"] * (i % 3), f"End {i}"])) for i, t in enumerate(first)]
    # Two versions of one article are no frame.
    rows += [(f"https://b.example/{i}", f"<article><h1>Title</h1><p>One text</p><p>Edit {i}</p></article>", f"Title One text Edit {i}") for i in range(2)]
    extracted(spark, rows)


def test_a_frame_without_telling_names(spark):
    # Made-up pages with menus and notices in plain elements, paragraphs of any number, and very deep or long ones.
    def page(i, body):
        return f"<div><div><span>Home</span> <span>News</span></div><div><div><h2>Tale {i}</h2>{body}</div><div>All rights kept</div></div></div>"

    bodies = {i: [f"Part {i} {k}" for k in range(i % 7)] for i in range(40)} | {40: [f"Line {k}" for k in range(4000)]}
    rows = [(f"https://c.example/{i}", page(i, "".join(f"<p>{t}</p>" for t in parts)), " ".join([f"Tale {i}", *parts])) for i, parts in bodies.items()]
    rows.append(("https://c.example/deep", page("deep", "<div>" * 3000 + "Down here" + "</div>" * 3000), "Tale deep Down here"))
    extracted(spark, rows)


def plain_match(one, other):
    """Score of two lists of children by the textbook recursion."""
    best = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i, (tag, mark, held) in enumerate(one):
        for j, (other_tag, other_mark, other_held) in enumerate(other):
            gain = 0
            if tag == other_tag and bool(mark) == bool(other_mark):
                gain = 1 + (mark == other_mark) if mark else 1 + plain_match(held, other_held)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain)
    return best[-1][-1]


def test_long_lists_are_matched_whole():
    # Made-up lists: the second lacks the first 100 of 1,700 texts, so texts move across any cut.
    texts = [["p", 1000 + i, i] for i in range(1700)]
    score, pairs = html._match(texts, [[tag, mark, i - 100] for tag, mark, i in texts[100:]])
    assert score == 3200 and dict(pairs) == {i: i - 100 for i in range(100, 1700)}


def test_many_parents_are_matched_by_the_order_inside():
    # Made-up rows of a table; some hold the same texts in another order, and some a further level.
    def row(i, seed):
        cells = [["td", 1 + (i * seed + k * k) % 5, 10 * i + k] for k in range(2 + (i + seed) % 3)]
        return ["tr", 0, [*cells, ["td", 0, cells[::-1]]] if i % 4 == 0 else cells]

    one, other = [row(i, 3) for i in range(26)], [row(i, 7) for i in range(31)]
    score, _ = html._match(one, other)
    assert score == plain_match(one, other)
