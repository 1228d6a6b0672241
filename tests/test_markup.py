"""Tests for extracting links and text from HTML. The malformed pages are synthetic."""

import random
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from batchlens.graph.pagerank import pagerank
from batchlens.operators import links, pages
from batchlens.plans import wiki
from tests import brute_force
from tests.support import (
    assert_rows,
    assert_top_k,
    get_executed_plan,
    make_lines_df,
    rows,
    sql_rows,
)

BODY_START_TAG = '<div id="bodyContent">'


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_pages_df(spark, html_docs):
    page_rows = [(f"page{index}", html) for index, html in enumerate(html_docs)]
    return spark.createDataFrame(page_rows, "page string, html string")


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            f'<a href="n">{BODY_START_TAG}<div><a href="1"></div><a href="2"></div><a href="f">',
            ["1", "2"],
        ),
        ("<DIV class='x' id='BODYCONTENT'><A href='1'></DIV>", ["1"]),
        (
            f'{BODY_START_TAG}<a href="1"></div><a href="n">{BODY_START_TAG}<a href="2"></div>',
            ["1", "2"],
        ),
        (
            f'{BODY_START_TAG}{BODY_START_TAG}</div><a href="1"></div><a href="n">',
            ["1"],
        ),
        (
            f'</div></div>{BODY_START_TAG}<div/><p><br><a href="1"/></div><a href="n">',
            ["1"],
        ),
        ('<div id="bodyContent"/><a href="n">', []),
        ('<div ID="bodyContent"><div data-id="bodyContent"><a href="n">', []),
        (
            '<span id="bodyContent"><div id=bodyContent><div id="bodyContents"><a href="n">',
            [],
        ),
        ("""<div title=' id="bodyContent"'><a href="n">""", []),
        (
            f'{BODY_START_TAG}<a HREF="n"><a href=n><area href="n"><a name="n"><a data-href="n">',
            [],
        ),
        (
            f"""{BODY_START_TAG}<a title="a > href='n'" href = 'x>"y'><a href="">""",
            ['x>"y', ""],
        ),
        (
            f'{BODY_START_TAG}<!-- </div><a href="n"> --><![CDATA[</div>]]><a href="1">',
            ["1"],
        ),
        (f"""{BODY_START_TAG}<img alt='</div><a href="n">'><a href="1">""", ["1"]),
        (f'{BODY_START_TAG}<a href="1"><a href="n"', ["1"]),
        (f'{BODY_START_TAG}<a href="1"><!-- <a href="n">', ["1"]),
        (f"""{BODY_START_TAG}<a title='open><a href="n">""", []),
        (f'{BODY_START_TAG}1 < 2 <a href="a&amp;b">', ["a&amp;b"]),
        ("", []),
        (None, []),
    ],
)
def test_extracts_hrefs_only_from_body_container(spark, html, expected):
    actual_df = links.extract_hrefs(make_pages_df(spark, [html])).select("pos", "href")
    assert rows(actual_df) == list(enumerate(expected))


def test_link_targets(spark):
    expected_targets = {
        "../../a/b/B.html": "B",
        "./x~y/C.html": "C",
        "./Caf%C3%A9.html": "Café",
        "./a+b.html": "a b",
        "./100%.html": "100%",
        "./a+%+1.html": "a+%+1",
        "./%FF.html": "\ufffd",
        "./%2541.html": "%41",
        "./AC%2FDC.html": "DC",
        "./A&amp;B.html": "A&amp;B",
        "./a/.html": "a/",
    }
    ignored_hrefs = [
        "./User%7EZ.html",
        "/abs/D.html",
        "http://x/F.html",
        "../E.html#s",
        "./G.HTML",
        "",
    ]
    hrefs_df = spark.createDataFrame(
        [(href,) for href in [*expected_targets, *ignored_hrefs, None]], "href string"
    )
    actual_df = links.link_targets(links.decode_hrefs(hrefs_df)).select("href", "dst")
    assert dict(rows(actual_df)) == expected_targets


def test_extraction_matches_reference_scanner_on_random_tag_soup(spark):
    fragments = [
        *[BODY_START_TAG, "</div>", "</a>", '<a href="./A.html">', "<A href='./B.html'"]
        * 3,
        *["<div>", "<div/>", "</DIV >", "<div", "<a", "</a", "<p"],
        *["<!--", "-->", "<![CDATA[", "]]>"],
        *[
            " id=",
            " href=",
            " title=",
            "'bodycontent'",
            '"./C.html"',
            "word",
            "é",
            "\n",
        ],
        *"<>>>/'\"=  ",
    ]
    rng = random.Random(3)
    html_docs = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)
    ]
    pages_df = make_pages_df(spark, html_docs)
    html_by_page = {f"page{i}": html for i, html in enumerate(html_docs)}
    assert_rows(
        links.extract_hrefs(pages_df),
        [
            (page, *link)
            for page in html_by_page
            for link in enumerate(brute_force.extract_hrefs(html_by_page[page]))
        ],
    )
    word_counts = Counter(
        (word, page)
        for page in html_by_page
        for word in brute_force.extract_body_words(html_by_page[page])
    )
    assert_rows(
        pages.count_words_per_page(pages_df),
        [(*key, n) for key, n in word_counts.items()],
    )
    assert_rows(
        links.count_anchor_texts(pages_df), expected_anchor_counts(html_by_page.items())
    )


def test_large_page_is_fully_parsed(spark):
    n = 30_000
    items = "".join(
        f'<div><a title="t" href="./P{index}.html">text</a>' for index in range(n)
    )
    html = f"{BODY_START_TAG}<p {'a=1 ' * n}><!--{'-x' * n}-->{items}{'</div>' * (n + 1)}<a href='./N.html'>"
    pages_df = make_pages_df(spark, [html])
    assert links.extract_outlinks(pages_df).first().outlinks == [
        f"P{index}" for index in range(n)
    ]
    assert links.count_anchor_texts(pages_df).count() == n
    assert rows(pages.count_body_words(pages_df)) == [("text", n, 1)]


def test_pages_with_unclosed_links_or_many_containers_are_fully_parsed(spark):
    n = 30_000
    unclosed_links = "".join(f'<a href="./P{index}.html">' for index in range(n))
    external_links = '<a href="http://elsewhere/">word ' * n
    containers = "".join(
        f'{BODY_START_TAG}<a href="./C{index}.html">y</a></div>z' for index in range(n)
    )
    html_docs = [
        f"{BODY_START_TAG}{unclosed_links}x</a>",
        f'{BODY_START_TAG}{external_links}<a href="./E.html">e</a>',
        containers,
    ]
    expected = [
        (f"{prefix}{i}", text, 1, 1) for prefix, text in ("Px", "Cy") for i in range(n)
    ]
    assert_rows(
        links.count_anchor_texts(make_pages_df(spark, html_docs)),
        [*expected, ("E", "e", 1, 1)],
    )


def test_chained_transforms_match_extract_outlinks(spark, small_data):
    articles_df = wiki.wiki_articles(spark, small_data)
    chained_df = (
        articles_df.withColumnRenamed("page", "src")
        .transform(links.extract_hrefs)
        .transform(links.decode_hrefs)
        .transform(links.link_targets)
        .transform(links.distinct_links, "line_id")
        .transform(links.drop_self_links)
    )
    fused_df = links.explode_outlinks(links.extract_outlinks(articles_df)).filter(
        F.isnotnull("dst")
    )
    sorted_results = [
        edges_df.orderBy("line_id", "pos").select("line_id", "src", "dst").collect()
        for edges_df in (chained_df, fused_df)
    ]
    assert sorted_results[0] == sorted_results[1]


def test_link_extraction_scans_each_page_once_without_shuffle_or_python_udf(spark):
    articles_df = pages.parse_articles(make_lines_df(spark, ["A:<p>"]))
    edges_df = links.explode_outlinks(links.extract_outlinks(articles_df)).filter(
        F.isnotnull("dst")
    )
    plan = get_executed_plan(edges_df)
    assert plan.count("aggregate(") == 1
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_link_edges(spark, data_dir):
    expected = [
        (line_id, page, dst, pos)
        for line_id, page, html in brute_force.load_dump_articles(data_dir)
        for pos, dst in enumerate(brute_force.outlinks(page, html))
    ]
    assert_rows(wiki.wiki_link_edges(spark, data_dir), expected)


def test_adjacency_list(spark, data_dir):
    adjacency = brute_force.build_adjacency_list(
        brute_force.build_dump_edges(brute_force.load_dump_articles(data_dir))
    )
    expected = [(page, targets, len(targets)) for page, targets in adjacency.items()]
    assert_rows(wiki.stored_adjacency(spark, data_dir), expected)


def test_adjacency_slices(spark, data_dir):
    adjacency = brute_force.build_adjacency_list(
        brute_force.build_dump_edges(brute_force.load_dump_articles(data_dir))
    )
    expected = [
        (page, slice_index, targets[start : start + 100], len(targets))
        for page, targets in adjacency.items()
        for slice_index, start in enumerate(range(0, len(targets) or 1, 100))
    ]
    assert_rows(wiki.stored_adjacency_slices(spark, data_dir), expected)


def test_pagerank_on_stored_adjacency_list(spark, awkward_data):
    edges_df = links.explode_outlinks(wiki.stored_adjacency(spark, awkward_data))
    expected_edges = brute_force.build_dump_edges(
        brute_force.load_dump_articles(awkward_data)
    )
    assert_rows(
        pagerank(edges_df, iterations=2),
        brute_force.pagerank(expected_edges, 2).items(),
    )


def test_wanted_pages(spark, data_dir):
    edges = set(brute_force.build_dump_edges(brute_force.load_dump_articles(data_dir)))
    backlinks = brute_force.build_adjacency_list(brute_force.reverse_edges(edges))
    missing_pages = backlinks.keys() - {src for src, _ in edges}
    expected = [
        (page, len(backlinks[page]), min(backlinks[page])) for page in missing_pages
    ]
    assert_rows(wiki.wanted_pages(spark, data_dir), expected)


def test_href_audit(spark, data_dir):
    articles = brute_force.load_dump_articles(data_dir)
    href_counts = Counter(
        href for _, _, html in articles for href in brute_force.extract_hrefs(html)
    )
    expected = [
        (h, n, brute_force.decode(h), brute_force.target(h))
        for h, n in href_counts.items()
    ]
    assert_rows(wiki.href_targets(spark, data_dir), expected)


def test_nav_hrefs(spark, data_dir):
    expected = [
        (page_id, *link)
        for page_id, html in sql_rows(
            data_dir, "SELECT page_id, coalesce(html, '') FROM pages"
        )
        for link in enumerate(
            brute_force.extract_hrefs(html, tag="nav", element_id=None)
        )
    ]
    assert_rows(wiki.nav_hrefs(spark, data_dir), expected)


def expected_anchor_counts(page_rows):
    sources_by_anchor = defaultdict(list)
    for page, html in page_rows:
        for href, text in brute_force.anchors(html):
            if text and brute_force.target(href) not in (None, page):
                sources_by_anchor[brute_force.target(href), text].append(page)
    return [
        (*key, len(source_pages), len(set(source_pages)))
        for key, source_pages in sources_by_anchor.items()
    ]


def test_anchor_texts(spark, data_dir):
    expected = expected_anchor_counts(
        article[1:] for article in brute_force.load_dump_articles(data_dir)
    )
    assert_rows(wiki.anchor_text_counts(spark, data_dir), expected)


def collect_word_occurrences(data_dir):
    occurrences = defaultdict(Counter)
    for _, page, html in brute_force.load_dump_articles(data_dir):
        for word in brute_force.extract_body_words(html):
            occurrences[word][page] += 1
    return occurrences


def test_body_word_counts(spark, data_dir):
    expected = [
        (word, counts.total(), len(counts))
        for word, counts in collect_word_occurrences(data_dir).items()
    ]
    assert_rows(wiki.wiki_body_word_count(spark, data_dir), expected)


def test_search_index(spark, data_dir):
    edges = brute_force.build_dump_edges(brute_force.load_dump_articles(data_dir))
    ranks = brute_force.pagerank(edges, conserve=True)
    occurrences = collect_word_occurrences(data_dir)
    index = defaultdict(dict)
    for word, page, count, rank in wiki.ranked_word_index(spark, data_dir).collect():
        assert count == occurrences[word][page]
        index[word][page] = rank
    assert index.keys() == occurrences.keys()
    for word, postings in index.items():
        assert_top_k(postings, {page: ranks[page] for page in occurrences[word]}, 10)


def test_check_markup_reports_well_formedness(spark):
    expected_by_html = {
        "<html><p>a & b &nbsp;</p><br/></html>": True,
        '<!DOCTYPE html PUBLIC "only one id"><x:y/>': True,
        '<?xml version="1.0" encoding="latin-1"?><p>\U0001d533</p>': True,
        '<?xml version="1.0"?><!DOCTYPE p SYSTEM "http://dtd.invalid/p.dtd"><p/>': True,
        "<html><p></html>": False,
        "<p></P>": False,
        "<p/><p/>": False,
        "<p a='1' a='2'/>": False,
        "<p>\x00</p>": False,
        "<!DOCTYPE cut": False,
        "": False,
        None: False,
    }
    checked_df = pages.check_markup(
        make_pages_df(spark, expected_by_html).withColumn("page", F.col("html"))
    )
    assert dict(rows(checked_df)) == expected_by_html
    assert "Python" not in get_executed_plan(checked_df)


def parses(html: str) -> bool:
    document = html.partition(">")[2] if html.startswith("<!DOCTYPE") else html
    try:
        return ElementTree.fromstring(document.replace("&", "&amp;")) is not None
    except ElementTree.ParseError:
        return False


def test_check_markup_matches_strict_parser_on_fuzzed_documents(spark):
    seed_documents = [
        """<a x="1" y='>"'><b/>t]]<!-- c - d --><é z = ""><![CDATA[<]]><?p i?></é ></a>""",
        "<!--c--><a><b><a></a></b><b></b></a> <!---->",
        """ <!DOCTYPE a PUBLIC "p'" 's' [<!ELEMENT a ((b|c)*, (d))+><!ELEMENT b (#PCDATA|c)*>"""
        """<!ATTLIST a x (y|z) "y" w ID #IMPLIED><!ENTITY e "<v>"><!NOTATION n PUBLIC "n">]><a/>""",
    ]
    fragments = [*"<>/'\"=-?![]()|,*& \nax1", "", "", ""]
    fragments += ["<a>", "</a>", "<b/>", " x=''", "]]>", "<?xml ?>"]
    rng = random.Random(6)
    documents = set(seed_documents)
    for _ in range(6000):
        document = rng.choice(seed_documents)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(document))
            n_deleted = rng.choice([0, 1, 3])
            document = (
                document[:offset]
                + rng.choice(fragments)
                + document[offset + n_deleted :]
            )
        documents.add(document)
    checked_df = pages.check_markup(
        make_pages_df(spark, documents).withColumn("page", F.col("html"))
    )
    assert [row for row in rows(checked_df) if row[1] != parses(row[0])] == []
    assert sum(map(parses, documents)) > 300


def test_page_markup_check_on_dump(spark, data_dir):
    articles = brute_force.load_dump_articles(data_dir)
    expected = [(line_id, page, parses(html)) for line_id, page, html in articles]
    assert_rows(wiki.page_markup_check(spark, data_dir), expected)
