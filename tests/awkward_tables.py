"""Generate a small synthetic dataset with far more edge cases than real data.

Values are sampled from short lists so that nulls, ties, duplicates and exact window boundaries are common.
"""

from __future__ import annotations

import random
from pathlib import Path

from shelfpulse import schemas
from tests import builders as make
from tests.builders import MISSING, at, to_decimal

BARCODES = ["78900001", "078900001", "7890000000002", "00000000", "SEM GTIN", ""]
ITEMS = [
    *((sku, ean) for sku in ("1", "10", "9") for ean in ("23", "")),
    *(
        (sku, BARCODES[index % 4])
        for index, sku in enumerate(["007", "7", "7 ", "é", "😀", "ﬁ", "9", "5", "6"])
    ),
    ("12", "3"),
    ("7", "7890000000002"),
]
PRICES = [None, 0, 0.005, 1, 5, 5, 5, 5.0001, 9.995, 25, 25, 1234.5, -2]
PATHS = [
    "/A/",
    "/A/B/",
    "/A/B/C/D/",
    "/A//C/",
    "A/B",
    "/a/",
    "/ A/",
    "/",
    "",
    "//E//",
    "/Ç/x/",
]
WORDS = "Leite leites FEIJÕES feijao de com Pães pão mel anéis luzes gás 1kg 500g 1,5L a 𝐀𝐁s cafe\u0301 🛒".split()
TIMES = [
    *(
        "2025-02-20 03:00:00",
        "2025-02-21T03:00:00.5Z",
        "2025-03-01T00:00:00",
        "2025-03-02 21:00:00-03:00",
    ),
    *(
        "2025-03-04 03:00:00.123456+05:30",
        "2025-03-05T01:02:03",
        "2025-02-30 00:00:00",
        " 2025-03-01 00:00:00",
    ),
    *(
        "2025-03-01 24:00:00",
        "2025-03-01 00:00:00.1234567",
        "2025-03-01",
        "ontem",
        "",
        None,
    ),
]
LAST_RUN_DAY = 98


class EdgeCaseGenerator(random.Random):
    """Random test data generator. Each public method returns the rows for the table of the same name."""

    def runs(self) -> list[dict]:
        return [
            {"id": 2 * day + 1, "run_ts": at(day)}
            for day in range(2, LAST_RUN_DAY + 1, 4)
        ]

    def prices(self) -> list[dict]:
        """Generate price history that extends past the last run and overlaps the landed collection runs."""
        days = [*range(0, 70, 5), *(half_day / 2 for half_day in range(140, 201))]
        rows = []
        for sku, ean in ITEMS:
            price = self.choice(PRICES)
            change_probability = self.choice([0, 0.2, 0.6])
            for day in days[
                self.choice([0, 0, 20]) : self.choice([None, None, None, 50])
            ]:
                for _ in range(self.choice([0, 1, 1, 1, 1, 2])):
                    price = (
                        self.choice(PRICES)
                        if self.random() < change_probability
                        else price
                    )
                    offer = {
                        "list_price": self.choice([None, 0, price, price, 30]),
                        "available": self._flag(),
                    }
                    run_id = self.choice([int(2 * day) + 1] * 8 + [None, 5])
                    rows.append(
                        make.make_observation(
                            sku, day, price, ean=ean, run_id=run_id, **offer
                        )
                    )
        self.shuffle(rows)
        return make.with_ids(rows)

    def products(self) -> list[dict]:
        keys = ITEMS[1:] + [
            (f"x{index // 2}", f"7891000{(index + 1) // 2:02d}") for index in range(60)
        ]
        return [
            {
                **self._details(),
                "sku": sku,
                "ean": ean,
                "last_seen": self._maybe(at(98)),
            }
            for sku, ean in keys
        ]

    def categories(self) -> list[dict]:
        return [
            {"id": category_id, "category_path": path}
            for category_id, path in enumerate([*PATHS[:9], "/A/"], 1)
        ]

    def product_categories(self) -> list[dict]:
        return [
            {**self._key(), "category_id": self._maybe(self.randint(1, 12))}
            for _ in range(80)
        ]

    def catalog_snapshots(self) -> list[dict]:
        def random_item() -> dict:
            images = self.choice([None, [], [None, "b"], ["a", "b"]])
            offer = {
                "price": to_decimal(self.choice(PRICES)),
                "list_price": to_decimal(self._maybe(5)),
            }
            return {
                **self._key(),
                **offer,
                "available": self._flag(),
                "images": images,
                "name": self._text(),
            }

        def random_document(day: float, product_id: str | None) -> dict:
            text_fields = {
                name: self._text()
                for name in ("product_name", "brand", "url", "description")
            }
            array_fields = {
                "items": self._some(random_item),
                "categories": self._some(lambda: self.choice(PATHS)),
            }
            return make.make_document(day, product_id, **text_fields, **array_fields)

        ids = [None, "", "1", "10", "9", "09", "2", "3"]
        documents = [
            random_document(day, product_id)
            for day in (51, 98, 99, 99.75, 101)
            for product_id in ids
        ]
        return self._repeated([*documents, make.make_document(100.5, "1")])

    def search_responses(self) -> list[dict]:
        def random_page(day: float, page_number: int) -> dict:
            return self._damaged(
                make.make_search_response(
                    page_number, *(self._raw_product() for _ in range(12)), days=day
                )
            )

        pages = [
            random_page(day, page_number)
            for day in (98, 100, 102)
            for page_number in range(6)
        ]
        return self._repeated(
            [*pages, make.make_search_response(0, days=101, status=500)]
        )

    def lookup_responses(self) -> list[dict]:
        def random_lookup(day: float, product_id: str) -> dict:
            products = [
                self._raw_product(
                    self.choice([product_id] * 4 + [int(product_id), "0"])
                )
                for _ in range(2)
            ]
            return self._damaged(
                make.make_lookup_response(product_id, *products, days=day)
            )

        return self._repeated(
            [
                random_lookup(day, str(index))
                for day in (80, 100, 100.25, 103)
                for index in range(25)
            ]
        )

    def sitemap_responses(self) -> list[dict]:
        names = [f"sitemap/product-{index}.xml" for index in range(4)]
        rows = [make.make_sitemap_response("sitemap.xml", days=101, body=None)]
        for day in (98, 100, 103):
            rows.append(
                make.make_sitemap_response(
                    "sitemap.xml",
                    *names[:3],
                    "sitemap/brand-0.xml",
                    days=day,
                    root="sitemapindex",
                )
            )
            for name in [*names[1:], names[1]]:
                suffixes = (
                    f"-{self.randrange(30)}{self.choice(['/p'] * 6 + ['/P', '/p/', '/p?x'])}"
                    for _ in range(15)
                )
                rows.append(
                    make.make_sitemap_response(
                        name, *(f"a&amp;b{suffix}" for suffix in suffixes), days=day
                    )
                )
        return self._repeated(rows)

    def api_requests(self) -> list[dict]:
        def random_request(request_id: int) -> dict:
            return {
                **self._key(),
                "request_id": request_id,
                "requested_at": at(self.randint(-8, 440) / 4),
                "endpoint": self.choice(["search", "search", "product", "other"]),
                "q": self._text(2),
                "max_rows": self.choice([None, -1, 0, 1, 3, 200, 2**31 - 1]),
                "sort_by": self.choice(
                    [None, "relevance", "price_asc", "price_desc", "PRICE_ASC"]
                ),
                "page_no": self.choice([None, None, 0, 0, 1, -1, 2**31 - 1]),
                "range_days": self.choice([None, 0, 7, 30, -7, 1]),
            }

        return self._repeated([random_request(request_id) for request_id in range(300)])

    def legacy_prices(self) -> list[dict]:
        amounts = [
            None,
            5.0,
            0.1 + 0.2,
            1.00005,
            -1.00005,
            25.0,
            1e14,
            float("nan"),
            float("inf"),
        ]

        def random_row() -> dict:
            offer = {name: self.choice(amounts) for name in ("price", "list_price")}
            offer["available"] = self.choice([None, 0, 1, 2])
            return {**self._key(), **offer, "observed_at": self.choice(TIMES)}

        return make.with_ids(random_row() for _ in range(200))

    def legacy_products(self) -> list[dict]:
        def random_row() -> dict:
            return {
                **self._details(),
                **self._key(),
                "first_seen": self.choice(TIMES),
                "last_seen": self.choice(TIMES),
            }

        return self._repeated([random_row() for _ in range(40)])

    def _maybe(self, value):
        return None if self.random() < 0.15 else value

    def _flag(self) -> bool | None:
        return self.choice([True] * 6 + [False, None])

    def _some(self, element_factory) -> list | None:
        return self._maybe(
            [self._maybe(element_factory()) for _ in range(self.randrange(6))]
        )

    def _repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows

    def _key(self) -> dict:
        sku, ean = self.choice(
            [
                *ITEMS,
                ("new", ""),
                ("new", "1"),
                ("", "1"),
                (None, "1"),
                ("1", None),
                (None, None),
            ]
        )
        return {"sku": sku, "ean": ean}

    def _text(self, max_words: int = 9) -> str | None:
        return self._maybe(
            self.choice([" ", " ", '"\n']).join(
                self.choices(WORDS, k=self.randint(0, max_words))
            )
        )

    def _details(self) -> dict:
        return {
            "product_id": self._maybe(str(self.randrange(90))),
            "name": self._text(),
            "brand": self._text(1),
        }

    def _raw_product(self, product_id=MISSING):
        def maybe_corrupt(value, *replacements):
            return self.choice(replacements) if self.random() < 0.06 else value

        def random_seller():
            price = maybe_corrupt(
                self.choice([*PRICES, 1.00005, 8.489999999999998]),
                "5",
                True,
                1e20,
                MISSING,
            )
            seller = make.make_raw_seller(
                price, self._flag(), sellerId=self._maybe(str(self.randrange(9)))
            )
            return maybe_corrupt(
                seller, None, {}, {"commertialOffer": None}, {"commertialOffer": []}
            )

        def random_item():
            key = self._key()
            sellers = maybe_corrupt(
                [random_seller() for _ in range(self.randint(1, 4))],
                [],
                None,
                MISSING,
                {},
            )
            images = maybe_corrupt(
                [{"imageUrl": "a"}, {}], [], None, MISSING, [None], ["a"]
            )
            reference_id = self.choice([None, MISSING, "R1", 7, [{"Key": "é"}]])
            item = make.make_raw_item(
                key["sku"],
                ean=key["ean"],
                sellers=sellers,
                images=images,
                referenceId=reference_id,
            )
            return maybe_corrupt(item, None, {}, "item")

        product_id = (
            maybe_corrupt(str(self.randrange(14)), None, MISSING)
            if product_id is MISSING
            else product_id
        )
        product = make.make_raw_product(
            product_id,
            items=maybe_corrupt(
                [random_item() for _ in range(self.randint(1, 3))],
                [],
                None,
                MISSING,
                {},
            ),
            productName=self._text(),
            linkText=maybe_corrupt("a", None, MISSING, ""),
            categories=maybe_corrupt(self._some(lambda: self.choice(PATHS)), MISSING),
        )
        return maybe_corrupt(product, None, "product", [], {})

    def _damaged(self, response: dict) -> dict:
        body = response["body"]
        faults = [
            *({"status": status} for status in (None, 404, 429)),
            *(
                {"body": text}
                for text in (
                    None,
                    "",
                    body[:-1],
                    f"{body} x",
                    f"[{body}]",
                    '{"products": null}',
                )
            ),
        ]
        return {**response, **self.choice(faults)} if self.random() < 0.25 else response


TABLES = (
    *schemas.CORE_TABLES,
    schemas.CATALOG_SNAPSHOTS,
    schemas.SEARCH_RESPONSES,
    schemas.SITEMAP_RESPONSES,
    schemas.LOOKUP_RESPONSES,
    schemas.API_REQUESTS,
    schemas.LEGACY_PRICES,
    schemas.LEGACY_PRODUCTS,
)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = EdgeCaseGenerator(seed)
    for table in TABLES:
        rows = getattr(generator, table.name)()
        for batch in (rows[::2], rows[1::2]):
            make.append_parquet_file(output_dir / f"{table.name}.parquet", table, batch)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for table in TABLES:
        make.append_parquet_file(output_dir / f"{table.name}.parquet", table, [])
    return str(output_dir)
