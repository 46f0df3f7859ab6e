"""Test parsing of feed pages, lookups and sitemaps. All responses are synthetic, and many are deliberately malformed."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from shelfpulse.operators import feed, sitemaps
from shelfpulse.schemas import (
    CATALOG_SNAPSHOTS,
    LOOKUP_RESPONSES,
    SEARCH_RESPONSES,
    SITEMAP_RESPONSES,
)
from shelfpulse.sources.store import validate_schema
from tests.builders import (
    MISSING,
    SITEMAP_NAMESPACE,
    SITE_URL,
    make_lookup_response,
    make_df,
    to_decimal,
    make_search_response,
    make_raw_item,
    make_raw_product,
    make_raw_seller,
    make_sitemap_response,
)
from tests.support import rows, values


def test_document_has_all_fields_and_first_seller_offer(spark):
    raw_item = make_raw_item(
        ean="0789",
        sellers=[make_raw_seller(8.5), make_raw_seller(7, sellerId="2")],
        referenceId="R1",
    )
    product = make_raw_product("100", raw_item, brandId=7, properties={"a": 1})
    documents_df = feed.build_catalog_documents(
        make_df(spark, SEARCH_RESPONSES, [make_search_response(0, product)]),
        f"{SITE_URL}/",
    )
    (document,) = validate_schema(
        CATALOG_SNAPSHOTS, documents_df.drop("page")
    ).collect()
    assert (document.url, document.brand_id, document.properties) == (
        f"{SITE_URL}/feijao-100/p",
        "7",
        '{"a":1}',
    )
    assert json.loads(document.raw) == product
    (item,) = document["items"]
    assert (item.ean, item.price, item.seller_id, item.reference_id) == (
        "0789",
        to_decimal(8.5),
        "1",
        '"R1"',
    )


def test_validation_rejects_explicit_nulls_but_allows_missing_keys(spark):
    def make_product_with_item(**fields) -> dict:
        return make_raw_product("1", make_raw_item(), make_raw_item(**fields))

    cases = [
        (None, "product"),
        ("text", "product"),
        (make_raw_product(items=None), "items"),
        (make_raw_product(items=[None, make_raw_item(sellers=[])]), "items"),
        (make_product_with_item(sellers=[]), "sellers"),
        (make_product_with_item(sellers=None), "sellers"),
        (make_product_with_item(sellers=[None, make_raw_seller()]), "sellers"),
        (
            make_raw_product(
                "1", make_raw_item(images=None), make_raw_item(sellers=[])
            ),
            "sellers",
        ),
        (
            make_product_with_item(sellers=[make_raw_seller(commertialOffer=None)]),
            "offer",
        ),
        (make_product_with_item(images=None), "images"),
        (make_product_with_item(images=[{}, None]), "images"),
        ({}, None),
        (make_raw_product(items=[]), None),
        (make_product_with_item(sellers=MISSING, images=MISSING), None),
        (make_product_with_item(sellers=[{}, None], images=[]), None),
    ]
    validated_df = feed.validate_pages(
        make_df(
            spark,
            SEARCH_RESPONSES,
            [make_search_response(0, *(product for product, _ in cases))] * 2,
        )
    )
    assert rows(validated_df, "pos", "reason") == [
        (pos, reason) for pos, (_, reason) in enumerate(cases)
    ]
    rejected = rows(validated_df.dropna(subset="reason"), "pos", "raw")
    assert all(json.loads(raw) == cases[pos][0] for pos, raw in rejected)


def test_skips_malformed_bodies_and_failed_responses(spark):
    valid_body = make_search_response(0, make_raw_product())["body"]
    malformed_bodies = [
        None,
        "",
        valid_body[:-1],
        f"{valid_body}]",
        f"{valid_body} x",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
    ]
    malformed_bodies += ["<html>", '{"products": {}}']
    pages = [
        make_search_response(page_number, body=body)
        for page_number, body in enumerate(malformed_bodies)
    ]
    pages += [
        make_search_response(20, body=valid_body, status=500),
        make_search_response(21, body=valid_body, status=None),
    ]
    pages += [
        make_search_response(30, body=f" {valid_body}\n"),
        make_search_response(31, body='{"products": null, "products": [{}]}'),
    ]
    assert values(
        feed.extract_raw_products(make_df(spark, SEARCH_RESPONSES, pages)), "page"
    ) == [30, 31]


def test_deduplication_keeps_last_valid_record_per_product(spark):
    pages = [
        make_search_response(
            9,
            make_raw_product("1", brand="early"),
            make_raw_product(None, brand="early"),
        ),
        make_search_response(
            10,
            make_raw_product("1", brand="first"),
            make_raw_product("1", brand="last"),
            make_raw_product(MISSING, brand="last"),
        ),
        make_search_response(11, make_raw_product("1", brand="malformed", items=None)),
    ]
    documents_df = feed.build_catalog_documents(
        make_df(spark, SEARCH_RESPONSES, pages), SITE_URL
    )
    assert rows(documents_df, "product_id", "brand", "page") == [
        (None, "last", 10),
        ("1", "last", 10),
    ]


def test_prices_must_be_numeric_and_are_rounded_half_up(spark):
    prices = [1.00005, 8.489999999999998, 7, 1e-7, "8.5", True, 1e20, None, MISSING]
    product = make_raw_product("1", *(make_raw_item(price=price) for price in prices))
    offers_df = feed.item_offers(
        make_df(spark, SEARCH_RESPONSES, [make_search_response(0, product)])
    )
    expected = [to_decimal("1.0001"), to_decimal("8.49"), 7, 0, *[None] * 5]
    assert rows(offers_df, "item_pos", "price") == list(enumerate(expected))


def test_price_gaps_count_only_cheaper_in_stock_sellers_with_positive_price(spark):
    in_stock_prices = {"free": 0, "same": 10, "b": 8, "a": 8, "c": 9}
    other_sellers = [
        make_raw_seller(1, available=False),
        *(
            make_raw_seller(price, sellerId=seller_id)
            for seller_id, price in in_stock_prices.items()
        ),
    ]
    product = make_raw_product(
        "1",
        make_raw_item(sellers=[make_raw_seller(10), None, *other_sellers]),
        make_raw_item(sellers=[{}, *other_sellers]),
    )
    gaps_df = feed.find_seller_price_gaps(
        make_df(spark, SEARCH_RESPONSES, [make_search_response(0, product)])
    )
    assert rows(
        gaps_df,
        "item_pos",
        "rival_count",
        "best_price",
        "best_seller_id",
        "gap_percent",
    ) == [(0, 3, 8, "b", 20)]


def test_lookup_uses_first_exact_match(spark):
    lookups = [
        make_lookup_response(
            "1",
            make_raw_product("10"),
            None,
            make_raw_product("1", brand="first"),
            make_raw_product("1", brand="second"),
        ),
        make_lookup_response(
            "2", make_raw_product("2", items=None), make_raw_product("2")
        ),
        make_lookup_response("3", make_raw_product(3), make_raw_product("03")),
        make_lookup_response("4", body="{}"),
        make_lookup_response("5", make_raw_product("5"), status=503),
        make_lookup_response("6", status=429),
        make_lookup_response("7", status=None),
    ]
    results_df = feed.parse_lookup_results(
        make_df(spark, LOOKUP_RESPONSES, lookups * 2), SITE_URL
    )
    outcomes = [
        "ok",
        "malformed",
        "no_match",
        "bad_body",
        "http_error",
        "throttled",
        "no_answer",
    ]
    assert rows(results_df, "product_id", "outcome") == list(zip("1234567", outcomes))
    assert rows(feed.get_found_documents(results_df), "product_id", "brand") == [
        ("1", "first")
    ]
    assert rows(feed.get_malformed_lookups(results_df), "product_id", "reason") == [
        ("2", "items")
    ]


def test_sitemap_ids_require_namespace_and_well_formed_xml(spark):
    sitemap_paths = [f"sitemap/product-{i}.xml" for i in range(6)]
    prefixed_xml = f"""<s:urlset xmlns:s="{SITEMAP_NAMESPACE}" xmlns:image="urn:image"><s:url>
        <s:loc><![CDATA[x-2/p]]></s:loc><image:loc>x-90/p</image:loc><loc>x-91/p</loc><s:loc>x&#45;007/p</s:loc>
        <!-- <s:loc>x-92/p</s:loc> --><s:loc/></s:url></s:urlset>"""
    responses = [
        make_sitemap_response(
            "sitemap.xml", *sitemap_paths, "sitemap/brand-0.xml", root="sitemapindex"
        ),
        make_sitemap_response(
            sitemap_paths[0],
            "a-5kg-007/p",
            "a-007/p",
            "a-80/p?x",
            "a-81/P",
            "a-82/p/",
            "a-83/p\n",
            "a/p",
        ),
        make_sitemap_response(sitemap_paths[1], body=prefixed_xml),
        make_sitemap_response(
            sitemap_paths[2], body=make_sitemap_response("", "a-93/p")["body"][:-3]
        ),
        make_sitemap_response(
            sitemap_paths[3], body="<urlset><url><loc>a-94/p</loc></url></urlset>"
        ),
        make_sitemap_response(sitemap_paths[4], body=None),
        make_sitemap_response(
            "sitemap/product-unlisted.xml",
            "a-95/p",
            "sitemapindex/sitemap/product-9.xml",
        ),
    ]
    responses_df = make_df(spark, SITEMAP_RESPONSES, responses * 2)
    ids_df = sitemaps.extract_sitemap_product_ids(responses_df, SITEMAP_NAMESPACE)
    assert rows(ids_df, "product_id", "sitemap_count") == [("007", 2), ("2", 1)]
    status_df = sitemaps.get_product_sitemap_status(responses_df, SITEMAP_NAMESPACE)
    assert rows(status_df, "sitemap_url", "landed") == [
        (f"{SITE_URL}/{path}", path != sitemap_paths[5]) for path in sitemap_paths
    ]


@pytest.mark.parametrize(
    "tail", [',"end of body"] junk', ',{"end":""}] junk', ",{}", "]"]
)
def test_rejects_body_with_spoofed_end_marker(spark, tail):
    spoofed_response = make_search_response(
        0, body='{"products":[{"productId":"1"}]}' + tail
    )
    assert feed.explode_page_elements(
        make_df(spark, SEARCH_RESPONSES, [spoofed_response])
    ).isEmpty()


def test_oversized_page_raises_unless_malformed(spark):
    oversized_response = make_search_response(
        7, make_raw_product("1", description="x" * 21_000_000)
    )
    truncated_response = {**oversized_response, "body": oversized_response["body"][:-1]}
    assert feed.explode_page_elements(
        make_df(spark, SEARCH_RESPONSES, [truncated_response])
    ).isEmpty()
    with pytest.raises(SparkRuntimeException, match='too large to parse.*"page":7'):
        feed.explode_page_elements(
            make_df(spark, SEARCH_RESPONSES, [oversized_response])
        ).count()
