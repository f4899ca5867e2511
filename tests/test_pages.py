"""Tests for parsing product cards from stored pages, using deliberately malformed synthetic HTML."""

from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.operators.listings import validate_listings
from pricetrail.queries import collection
from pricetrail.sources.cards import CardParser
from tests.compare import assert_rows_equal, fetch_sql_rows, collect_tuples

PAGE_URL = "https://shop.test/search/?q=1"
CARD_TAG = '<div class="catalog-product">'
NAME_TAG = '<a class="catalog-product__name" href="/p/1">'
PRICE_TAG = '<div class="product-buy__price">'
PRODUCT_URL = "https://shop.test/p/1"


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            f"{CARD_TAG}{NAME_TAG}<b>A</b>&nbsp; B</a>{PRICE_TAG}4&nbsp;5&#8381;</div></div>",
            [(1, "A B", PRODUCT_URL, "4 5₽")],
        ),
        (
            f"{CARD_TAG}</div>{CARD_TAG}{NAME_TAG}A</a></div>{PRICE_TAG}9</div>",
            [(2, "A", PRODUCT_URL, None)],
        ),
        (
            f"{CARD_TAG}{NAME_TAG} A <br> <p>B</a>{PRICE_TAG}1<div>2</div><i>3</i>4",
            [(1, "A\nB", PRODUCT_URL, "1\n2\n34")],
        ),
        (
            f"{CARD_TAG}{NAME_TAG}A</a>{NAME_TAG}B</a>{PRICE_TAG}</div>{PRICE_TAG}2</div></div>",
            [(1, "A", PRODUCT_URL, "")],
        ),
        (
            f"<!-- {CARD_TAG}{NAME_TAG}A --><script>'{CARD_TAG}'</SCRIPT ><style>{CARD_TAG}{NAME_TAG}B",
            [],
        ),
        (
            f"{CARD_TAG}{NAME_TAG}A<!-- x --><script>1<2</script>B < C",
            [(1, "AB < C", PRODUCT_URL, None)],
        ),
        (
            f'<div class="catalog-products">{NAME_TAG}A</a></div><p class="catalog-product">{NAME_TAG}',
            [],
        ),
        (
            "<DIV title='a>b' CLASS='x\ncatalog-product'>"
            "<A HREF=../p/1 class=catalog-product__name>A",
            [(1, "A", PRODUCT_URL, None)],
        ),
        (
            f'{CARD_TAG}<a class="catalog-product__name" data-href="/p/1">A',
            [(1, "A", None, None)],
        ),
        (
            f'{CARD_TAG}<a class="catalog-product__name" href="//[bad">A',
            [(1, "A", None, None)],
        ),
        (
            f'{CARD_TAG}<a class="catalog-product__name" href="/p/1?a=1&amp;b=2&copy=3">A',
            [(1, "A", f"{PRODUCT_URL}?a=1&b=2&copy=3", None)],
        ),
        (
            f"{CARD_TAG}{CARD_TAG}{NAME_TAG}A</div>B{PRICE_TAG}1</div></div>",
            [(1, "A", PRODUCT_URL, "1"), (2, "A", PRODUCT_URL, None)],
        ),
        (f'</div></div>{CARD_TAG}<a class="catalog-product__name" href="/p', []),
    ],
)
def test_parser_handles_html_edge_cases(html, expected):
    assert list(CardParser().read(PAGE_URL, html)) == expected


HTML_FRAGMENTS = [
    CARD_TAG,
    NAME_TAG,
    PRICE_TAG,
    "</div>",
    "</a>",
    "<",
    ">",
    '"',
    "<!--",
    "<script>",
]
MALFORMED_ENTITIES = ["&#xD800;", "&#", "&#" + "9" * 5000]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS + MALFORMED_ENTITIES) | st.text(max_size=5)
    ),
    st.text(),
)
def test_parser_does_not_raise_on_arbitrary_input(fragments, url):
    for card in CardParser().read(url, "".join(fragments)):
        assert repr(card).encode()


class ReferenceTreeParser(HTMLParser):
    """Reference parser that builds a full element tree with the standard library's HTMLParser."""

    def __init__(self, html):
        super().__init__()
        self.open = [Element("page")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "text").text = data


def select(element, tag, class_name):
    return [
        node
        for node in element.iter(tag)
        if class_name in node.get("class", "").split()
    ]


def get_visible_text(element):
    def get_raw_text(node):
        separator = "\0" * (node.tag in ("br", "div", "p"))
        return (
            separator + (node.text or "") + "".join(map(get_raw_text, node)) + separator
        )

    return "\n".join(
        filter(
            None, (" ".join(line.split()) for line in get_raw_text(element).split("\0"))
        )
    )


def test_extracted_listings_match_reference_parser(spark, medium_folder):
    expected = []
    for page_id, url, html, target, fetched_at in fetch_sql_rows(
        medium_folder, "FROM listing_pages"
    ):
        root = ReferenceTreeParser(html or "").open[0]
        for card_no, card in enumerate(select(root, "div", "catalog-product"), 1):
            price_nodes = select(card, "div", "product-buy__price")
            for name_node in select(card, "a", "catalog-product__name")[:1]:
                link = (
                    urljoin(url, name_node.get("href"))
                    if "href" in name_node.attrib
                    else None
                )
                fields = (
                    get_visible_text(name_node),
                    link,
                    get_visible_text(price_nodes[0]) if price_nodes else None,
                )
                expected.append((page_id, card_no, target, *fields, fetched_at))
    assert_rows_equal(collection.extract_listings(spark, medium_folder), expected)


def test_coverage_has_one_row_per_search_target_and_day(spark, awkward_folder):
    cards_df = validate_listings(collection.extract_listings(spark, awkward_folder))
    verdicts = collect_tuples(cards_df.select("page_id", "verdict"))
    n_listings = Counter(page_id for page_id, _ in verdicts)
    n_priced = Counter(page_id for page_id, verdict in verdicts if verdict == "priced")
    pages = fetch_sql_rows(
        awkward_folder, "SELECT page_id, target, fetched_at::DATE FROM listing_pages"
    )
    target_days_sql = """
        SELECT target, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE
        FROM search_targets,
             (SELECT min(fetched_at)::DATE a, max(fetched_at)::DATE b FROM listing_pages)
    """
    expected = []
    for target_day in fetch_sql_rows(awkward_folder, target_days_sql):
        page_ids = [page[0] for page in pages if page[1:] == target_day]
        counts = [
            len(page_ids),
            sum(n_listings[i] for i in page_ids),
            sum(n_priced[i] for i in page_ids),
            0,
        ]
        status = ["no_pages", "no_listings", "no_prices", "ok"][counts.index(0)]
        n_empty = sum(not n_listings[i] for i in page_ids)
        expected.append((*target_day, len(page_ids), n_empty, *counts[1:3], status))
    assert {"no_pages", "no_prices", "ok"} <= {row[-1] for row in expected}
    assert_rows_equal(collection.collection_coverage(spark, awkward_folder), expected)
