"""Small tables sampled from a few edge-case values to produce many ties, nulls and duplicates.

All data is synthetic, including the malformed JSON and HTML.
"""

import json
import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal

from shelfline.schema import JSON_KEYS, NOT_FOUND, SPEC_COLUMNS

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
MISSING_VALUES = [
    None,
    "",
    " \t",
    NOT_FOUND,
    f" {NOT_FOUND}",
    "None",
    f"nan{NO_BREAK}",
    "<NA>",
    "NULL",
]
NAMES = [
    "Samsung Galaxy Z Flip7",
    f"{NO_BREAK}Samsung Galaxy Z Flip7\n",
    "SAMSUNG GALAXY Z FLIP7",
    "Điện thoại Nokia portable",
    unicodedata.normalize("NFD", "Điện thoại Nokia portable"),
    'poco "X7", a\\b',
    "iPad Air\r\n2",
    "Samsung case for iPhone",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z} phone",
    "\N{MOBILE PHONE} phone",
    "Oppo " + "very " * 60 + "long",
]
SOURCES = [
    "Shop A",
    "Shop A",
    "Chợ B",
    f" Shop A{WIDE_SPACE}",
    "The Gioi Di Dong",
    "a/b=c%",
    "007",
]
URLS = [
    "https://a.example/dien-thoai-iphone.html",
    " https://a.example/dien-thoai-iphone.html?x=1/2#y",
    "https://b.example/dtdd/Đồng-Hồ_OPPO/",
    "https://b.example/dtdd/samsung.v2.html#xiaomi",
    "http://c.example/%/",
    "no address",
]
PRICE_TEXTS = [
    *(
        "24.990.000đ",
        "5.990.000₫",
        "990.000đ",
        "1.234,56",
        "1,234.56",
        "1,234",
        "12,5",
        "-5",
    ),
    *("2.675", "1.2,3,4", "24.990.000đ 27.990.000đ", ".", "5.", ",5", " +7đ\n"),
    "9999999999999.995",
]
PRICES = [
    None,
    *map(Decimal, ("0", "-3", "9000", "10000", "10000", "90000.01", "100000", "5e7")),
]
SPEC_TEXTS = [
    "8 GB",
    " 8 GB\t",
    "8gb + 4GB",
    "1,5 TB",
    "1.2.3 GB",
    "512MB",
    "4.550mAh",
    "a||",
]
CRAWL_DATES = [
    *(
        None,
        None,
        "",
        " ",
        "21/11/2025",
        "2025-1-2",
        " 21-11-2025\n",
        "20251121",
        "1/2/2026 8:3:0",
    ),
    *(
        "31/02/2025",
        "2025/11/21",
        "21/11/25",
        "21/11/2025 24:00:00",
        "2025-11-21 08:30:00",
    ),
]
STATUSES = ["success"] * 5 + [" SUCCESS\t", "Failed ", "failed", "running", None]
TABLE_NAMES = [
    "general",
    "stg_products",
    "dim_product",
    "dim_brand",
    "date_dims",
    "",
    None,
]

# Covers month-end, year-end, the rollover into the next year, and a DST gap in some time zones.
TIMES = [
    datetime(2025, 3, 9, 2, 30),
    *(datetime(2025, 11, 28) + timedelta(hours=12 * step) for step in range(14)),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 1, 6, 0, 0, 0, 1),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    files = [rng.crawl_file(index) for index in range(60)]
    staged_rows = [rng.staged_row(row_id) for row_id in rng.ids(400)]
    events = [rng.event(event_id) for event_id in rng.ids(150)]
    dim_rows = [rng.version(product_id) for product_id in rng.ids(90)]
    log_rows = [rng.run(etl_id, files) for etl_id in rng.ids(200)]
    return {
        "raw_listings": [rng.landed_row(listing_id) for listing_id in rng.ids(400)],
        "crawl_files": files,
        "stg_products": staged_rows + staged_rows[::7],
        "dim_product": dim_rows,
        "dim_brand": [
            {"brand_key": key, "brand_name": name}
            for key, name in [
                (9, "Nokia"),
                (2, "Nokia"),
                (3, "APPLE"),
                (5, None),
                (7, "Other"),
            ]
        ],
        "mart_product": [
            rng.mart_row(row) for row in dim_rows[::2] + [rng.version(5000)]
        ],
        "etl_log": log_rows + _recent_successes(),
        "etl_events": events + events[::5],
        "crawl_pages": [rng.page(page_id) for page_id in rng.ids(150)],
        **_SITE_RULES,
    }


class _RandomDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-20, 1000), count)

    def mostly(self, common_values: list, rare_values: list = MISSING_VALUES):
        return self.choice(common_values if self.random() < 0.8 else rare_values)

    def listing(self) -> dict:
        """Generate a listing from a small pool of seeds, so that duplicates are frequent."""
        rng = _RandomDataGenerator(self.randrange(50))
        specs = {spec: rng.mostly(SPEC_TEXTS) for spec in SPEC_COLUMNS}
        column_choices = {
            "product_name": NAMES,
            "price": PRICE_TEXTS,
            "url": URLS,
            "source": SOURCES,
        }
        return specs | {
            column: rng.mostly(choices) for column, choices in column_choices.items()
        }

    def landed_row(self, listing_id: int) -> dict:
        timestamps = {
            "crawl_date": self.choice(CRAWL_DATES),
            "created_at": self.choice(TIMES),
        }
        return {"listing_id": listing_id, **self.listing(), **timestamps}

    def attributes(self) -> dict:
        """Generate mostly identical attributes, so rows sharing a name often count as unchanged."""
        defaults = {spec: "8 GB" for spec in SPEC_COLUMNS} | {
            "url": URLS[0],
            "category": "Tablet",
        }
        varied_column = self.choice([*SPEC_COLUMNS, "ram", "rom", "battery"])
        return defaults | {
            varied_column: self.mostly(SPEC_TEXTS[:2], SPEC_TEXTS + MISSING_VALUES),
            "url": self.mostly([None], URLS + MISSING_VALUES),
            "sale_price_vnd": self.choice([Decimal(100000), self.choice(PRICES)]),
            "source": self.mostly(SOURCES[:3], [*SOURCES, None, ""]),
            "brand": self.mostly(["Nokia"], ["Apple", "Other", " Nokia"]),
            "crawled_at": self.mostly(TIMES[:-1], [None, *TIMES]),
        }

    def staged_row(self, row_id: int) -> dict:
        date_key = self.choice(
            ["20251121", "7630.0", " 7630.0 ", "7630.0.0", " NaT", ".0", None]
        )
        name = self.mostly(
            NAMES + [f"Model {n}" for n in range(12)],
            MISSING_VALUES + [f"Only {row_id}"],
        )
        return {
            "row_id": row_id,
            "product_name": name,
            "date_key": date_key,
            **self.attributes(),
        }

    def version(self, product_id: int) -> dict:
        return self.attributes() | {
            "product_id": product_id,
            "product_name": self.choice(
                [*NAMES[:-2], " ", *(f"Model {n}" for n in range(9))]
            ),
            "brand": self.mostly(["Nokia"], ["Apple", None]),
            "date_key": self.choice([None, 0, 1, 7670, 7671]),
            "effective_start": self.choice(TIMES),
            "effective_end": self.choice([None, self.choice(TIMES)]),
            "is_current": self.random() < 0.4,
            "version_no": self.randrange(5),
        }

    def mart_row(self, dim_row: dict) -> dict:
        column_mapping = {"cpu": "chip", "storage": "rom", "screen_size": "screen_tech"}
        collected_at = dim_row["crawled_at"] and min(dim_row["crawled_at"], TIMES[9])
        return (
            dim_row
            | {
                mart_col: self.mostly([dim_row[dim_col]])
                for mart_col, dim_col in column_mapping.items()
            }
            | {
                "price": dim_row["sale_price_vnd"],
                "expired_dt": dim_row["effective_end"],
            }
            | {
                "brand_key": self.choice([None, 0, 2, 3, 5, 7, 9]),
                "date_collected": collected_at,
            }
        )

    def crawl_file(self, index: int) -> dict:
        extra_fields = {
            "Size (W.H)": "7 x 15",
            "a`b": [1, {"é": None}],
            "In stock": True,
            "Never": None,
        }
        records = [
            {
                JSON_KEYS[column]: v
                for column, v in self.listing().items()
                if self.random() < 0.98
            }
            | dict(
                self.sample(
                    [*extra_fields.items(), ("Giá", 24990000)], self.randrange(3)
                )
            )
            for _ in range(self.randrange(1, 6))
        ]
        wrapped = [
            {"n": "[1]", "list": records, "more": []},
            {"first": [], "data": records},
        ]
        malformed = [
            [],
            {},
            [*records, None],
            [records],
            "text",
            7,
            None,
            {"data": None},
        ]
        payload = self.mostly([records] * 5 + wrapped, malformed)
        text = json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 2])
        )
        return {
            "file_name": self.mostly(
                ["a_b_{}.json"], ["m-{}.json", "a_b_{}.JSON"]
            ).format(index),
            "modified_at": self.choice(TIMES[1:-3]),
            "content": self.mostly(
                [text], ["", "\n", text[:-2], text + "]", f"{text},{text}"]
            ),
        }

    def outcome(self) -> dict:
        count_columns = ("records_inserted", "records_updated", "records_skipped")
        return {column: self.choice([None, 0, 0, 4]) for column in count_columns} | {
            "batch_id": f"batch_{min(self.randrange(9), self.randrange(9))}",
            "process_id": self.choice([1, 1, 2, 3, 4, 4, 5, 5, 6]),
            "source_table": self.choice(TABLE_NAMES),
            "target_table": self.choice(TABLE_NAMES),
            "status": self.choice(STATUSES),
            "error_message": self.choice(
                [None, "", "ỗ" * 100, "\N{MOBILE PHONE}" * 101]
            ),
        }

    def run(self, etl_id: int, files: list[dict]) -> dict:
        row = self.outcome() | {"etl_id": etl_id, "start_time": self.choice(TIMES[:5])}
        file_column = {1: "target_table", 2: "source_table"}.get(row["process_id"])
        if file_column:
            row[file_column] = self.mostly(
                [f["file_name"] for f in files[:9]], ["gone.json", None]
            )
        return row | {"end_time": self.mostly(TIMES, [None])}

    def event(self, event_id: int) -> dict:
        return self.outcome() | {
            "event_id": event_id,
            "etl_id": self.randrange(50),
            "event_type": self.mostly(
                ["start", "finish"], ["start", "finish", "START"]
            ),
            "event_time": TIMES[0] + timedelta(minutes=30 * self.randrange(5)),
        }

    def page(self, page_id: int) -> dict:
        page_kind = self.mostly(["product"], ["list"])
        body = self.product_page() if page_kind == "product" else self.list_page()
        ignored_markup = (
            "<script>'<h1>no</h1>'</script><!-- <h1 class='sale-price'>no</h1> -->"
        )
        html = f"<!DOCTYPE html><html><body>{ignored_markup}{body}<p>foot<p>note</body></html>"
        truncated_html = html[
            : html.index("><", self.randrange(len(ignored_markup) + 27, len(html) - 8))
            + 1
        ]
        return {
            "page_id": page_id,
            "site_name": self.mostly(
                ["Plain", "Pattern"], ["Broken", "Bare", "Off", "Unknown"]
            ),
            "page_kind": page_kind,
            "url": "https://a.example"
            + self.choice(["/c/d/iphone-1?p=2", "/dtdd/oppo"]),
            "fetched_at": self.choice(TIMES),
            "html": self.mostly(
                [html], [None, "", "blocked", truncated_html, truncated_html]
            ),
        }

    def product_page(self) -> str:
        values = [
            "8&nbsp;GB",
            " a \n b<BR> c <br/><br>d ",
            "<b>x</b><!-- y -->&lt;z",
            "",
            "R&D",
        ]
        labels = [
            "RAM:",
            "ram",
            "CHIP ĐỒ HỌA",
            "Chip",
            "Bộ nhớ trong",
            "URL",
            "Weight.g",
            ":",
            "",
        ]
        specs = [
            (self.choice(labels), self.choice(values)) for _ in range(self.randrange(4))
        ]
        cells = [
            "<td></td>",
            *(f"<td>{k}</td><TD>{v}</TD><td>3</td>" for k, v in specs),
        ]
        rows = "".join(
            f"<tr class='x technical-content-item'>{row}</tr>" for row in cells
        )
        items = "".join(f"<li><p>{k}</p><div><i>{v}</i></div></li>" for k, v in specs)
        name = self.mostly(["Phone &#273;", "Phone B"], ["", NOT_FOUND])
        parts = [
            f'<div class="box-product-name"><span><H1>{name}</H1></span></div>',
            f"<p class=sale-price-note>no</p><p class='sale-price'>{self.choice(values[2:4])}</p>",
            "<div id=buy><p class='box-price-present'>5 > 4</p></div>",
            f'<table class="technical-content"><tbody>{rows}</tbody></table>',
            f'<ul class="specs"><li><p>Heading</p></li>{items}</ul>',
        ]
        return "".join(part for part in parts if self.random() < 0.85)

    def list_page(self) -> str:
        hrefs = [
            *(
                "/dtdd/oppo",
                " ../SAMSUNG-1?a=1&amp;b=2 ",
                "iphone-1#top",
                "./iphone-1?p=3",
                "?p=1",
            ),
            *(
                "//b.example/nokia",
                "/tin-tuc/iphone",
                "javascript:void(0)",
                "",
                "/../sony/.",
            ),
        ]
        css_class = self.choice(["item", "other"])
        links = (
            f'<a title="a > b" href="{self.choice(hrefs)}">x</a>' for _ in range(8)
        )
        return (
            "<ul>"
            + "".join(f"<li class={css_class}>{link}<a>none</a></li>" for link in links)
            + "</ul>"
        )


def _recent_successes() -> list[dict]:
    """Return recent successful runs that satisfy the jobs' upstream dependency checks."""
    recent_times = {
        "start_time": datetime(2026, 2, 1),
        "end_time": datetime(2026, 2, 2),
    }
    return [
        {
            "etl_id": 2000 + stage,
            "batch_id": "batch_0",
            "process_id": stage,
            "target_table": target,
        }
        | {"status": "Success ", "records_updated": 1, **recent_times}
        for stage, target in [(2, "general"), (3, "stg_products"), (4, "dim_product")]
    ]


def _make_rows(columns: str, rows: list[tuple]) -> list[dict]:
    return [
        dict(zip(columns.split(), (row_id, *row)))
        for row_id, row in enumerate(rows, start=1)
    ]


_SITE_RULES = {
    "crawl_site_config": _make_rows(
        "site_id site_name is_active link_validation_pattern",
        [
            ("Plain", True, ""),
            ("Pattern", True, r"/(DTDD|c)/\w+"),
            ("Broken", True, "iphone("),
            ("Bare", True, None),
            ("Off", False, None),
            ("Plain", True, "never"),
            (None, None, None),
        ],
    ),
    "crawl_selector_config": _make_rows(
        "selector_id site_id selector_key selector_values priority",
        [
            (1, "product_name", '["h1[", ".box-product-name > h1", "div h1"]', None),
            (1, "product_name", '["h2", 1]', 9),
            (1, "price", '["h1"]', 5),
            (1, "price", '[".sale-price", "div#buy>p"]', 5),
            (1, "price", '["h1"] []', 6),
            (1, "specs_table_rows", '["table tr", "ul.specs li"]', 1),
            (1, "product_link_selectors", '["li.item > a", "a[href*=\'o\']"]', 1),
            (2, "product_name", "[]", 2),
            (2, "product_name", '["h1"]', 1),
            (2, "price", "[\"//p[contains(@class, 'price')]\"]", 1),
            (2, "price", '["h1", null]', 2),
            (2, "specs_table_rows", '["UL > LI"]', 1),
            (2, "specs_table_rows", "['tr']", 2),
            (2, "product_link_selectors", '["a"]', -1),
            (2, "product_link_selectors", '["p"]', None),
            (3, "product_link_selectors", '["a"]', 1),
            (3, "specs_table_rows", '["tr"]', 1),
            (None, None, None, None),
        ],
    ),
    "crawl_field_mapping": _make_rows(
        "mapping_id site_id field_name mapping_keywords regex_pattern",
        [
            (1, "graphics", '["Đồ Họa"]', None),
            (1, "chip", '["chip"]', ""),
            (1, "ram", '["ram"', "^RAM$"),
            (1, "rom", None, "BỘ NHỚ|storage"),
            (2, "ram", '["ram"]', "(("),
            (2, None, '["weight"]', None),
            (2, "os", '["."]', "^$"),
            (2, "ip_rating", '["ip", 7]', None),
        ],
    ),
}
