"""Validate the crawl jobs, queries and persisted output against the reference crawler."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from shelfline.expected import load_expected_sql
from shelfline.operators.links import (
    EXCLUDED_KEYWORDS,
    FIXED_LINK_SELECTORS,
    LIST_LAYOUT_EXCLUDED_KEYWORDS,
    PRODUCT_KEYWORDS,
)
from shelfline.operators.pages import LABEL_KEYWORDS
from shelfline.plans import crawl as jobs
from shelfline.plans.landing import import_crawl_files
from shelfline.plans.staging import stage_listings
from shelfline.queries import crawl as queries
from shelfline.queries.listings import combine_listing_sources
from shelfline.schema import JSON_KEYS, NOT_FOUND, NULL_TOKENS, SPEC_COLUMNS
from shelfline.sources.run_log import RunLog
from shelfline.sources.warehouse import Warehouse
from tests.expected import assert_same_rows, to_tuples, run_sql
from tests.plain_crawler import (
    ReferenceCrawler,
    first_text,
    extract_links,
    extract_spec_pairs,
)
from tests.tables import day, read_rows, values, version, write_tables

SPEC_ROW_SELECTORS = ["table.technical-content tr.technical-content-item"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def crawler(data_dir) -> ReferenceCrawler:
    return ReferenceCrawler(data_dir)


def assert_result_rows(result_df, expected) -> None:
    expected = list(expected)
    assert expected
    assert_same_rows(result_df.collect(), expected)


def read_json_lines(folder) -> list[dict]:
    texts = (file.read_text(encoding="utf-8") for file in Path(folder).rglob("part-*"))
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def test_page_links(spark, data_dir, crawler):
    expected = (
        (p["page_id"], pos, p["site_name"], link) for p, pos, link in crawler.links()
    )
    assert_result_rows(queries.extract_page_links(spark, data_dir), expected)


def reference_discovered_links(crawler) -> dict:
    occurrences = defaultdict(list)
    for page, position, url in crawler.product_links():
        occurrences[page["site_name"], url].append((page["page_id"], position))
    return occurrences


def test_discovered_links(spark, data_dir, crawler):
    expected = (
        (*key, *occurrences[0], len(occurrences))
        for key, occurrences in reference_discovered_links(crawler).items()
    )
    assert_result_rows(queries.discover_product_links(spark, data_dir), expected)


def test_fixed_layout_links(spark, sample_dir):
    occurrences_by_link = defaultdict(list)
    for page in ReferenceCrawler(sample_dir).fetched("list", active_only=False):
        for position, link in extract_links(page, FIXED_LINK_SELECTORS):
            if "/dtdd/" in link.lower():
                allowlist = ["/dtdd/"]
                denylist = LIST_LAYOUT_EXCLUDED_KEYWORDS
            else:
                allowlist = PRODUCT_KEYWORDS
                denylist = EXCLUDED_KEYWORDS
            link_contains = link.lower().__contains__
            if any(map(link_contains, allowlist)) and not any(
                map(link_contains, denylist)
            ):
                occurrences_by_link[page["site_name"], link.split("?")[0]].append(
                    (page["page_id"], position)
                )
    expected = (
        (*key, *occurrences[0], len(occurrences))
        for key, occurrences in occurrences_by_link.items()
    )
    assert_result_rows(queries.discover_fixed_layout_links(spark, sample_dir), expected)


def test_discovery_filters_by_site(spark, awkward_dir):
    links_df = queries.discover_product_links(
        spark, awkward_dir, sites=["Pattern", "Off"]
    )
    assert set(values(links_df, "site_name")) == {"Pattern"}


@pytest.mark.parametrize("limit", [3, 0])
def test_first_links(spark, data_dir, crawler, limit):
    urls_by_crawl = defaultdict(dict)
    for page, _, url in crawler.product_links():
        urls_by_crawl[page["site_name"], page["fetched_at"].date()][url] = None
    expected = (
        (*crawl_key, rank, url)
        for crawl_key, urls in urls_by_crawl.items()
        for rank, url in enumerate(list(urls)[: limit or None], start=1)
    )
    assert_result_rows(
        queries.first_links_per_site(spark, data_dir, limit=limit), expected
    )


def test_unfetched_links(spark, data_dir, crawler):
    attempts_by_link = defaultdict(list)
    for page in crawler.pages:
        if page["page_kind"] == "product":
            attempts_by_link[page["site_name"], page["url"].split("?")[0]].append(page)
    expected = (
        (
            *key,
            len(occurrences),
            len(attempts),
            attempts[-1]["fetched_at"] if attempts else None,
        )
        for key, occurrences in reference_discovered_links(crawler).items()
        for attempts in [attempts_by_link[key]]
        if all(page["html"] is None for page in attempts)
    )
    assert_result_rows(queries.unfetched_product_links(spark, data_dir), expected)


def extract_name_and_price(crawler, page) -> list:
    return [
        first_text(page, crawler.selectors(page, key))
        for key in ("product_name", "price")
    ]


def test_name_and_price(spark, data_dir, crawler):
    expected = (
        (p["page_id"], *extract_name_and_price(crawler, p))
        for p in crawler.fetched("product")
    )
    assert_result_rows(queries.extract_name_and_price(spark, data_dir), expected)


def test_spec_pairs(spark, data_dir, crawler):
    expected = (
        (page["page_id"], position, *pair)
        for page in crawler.fetched("product")
        for position, pair in enumerate(crawler.pairs(page), start=1)
    )
    assert_result_rows(queries.extract_spec_pairs(spark, data_dir), expected)


def test_label_mapping(spark, data_dir, crawler):
    pages = crawler.fetched("product")
    label_counts = Counter(
        (page["site_name"], pair[0]) for page in pages for pair in crawler.pairs(page)
    )
    expected = (
        (*key, *crawler.rule(*key), count) for key, count in label_counts.items()
    )
    assert_result_rows(queries.map_spec_labels(spark, data_dir), expected)


def reference_configured_listings(crawler):
    for page in crawler.fetched("product"):
        site = page["site_name"]
        specs = {
            crawler.rule(site, label)[1]: value for label, value in crawler.pairs(page)
        }
        name_and_price = extract_name_and_price(crawler, page)
        yield page["page_id"], *name_and_price, *map(specs.get, SPEC_COLUMNS), page[
            "url"
        ], site


def test_configured_sites(spark, data_dir, out_dir, crawler):
    expected = list(reference_configured_listings(crawler))
    assert_result_rows(jobs.crawl_configured_sites(spark, data_dir, out_dir), expected)

    for partition_dir in Path(out_dir).glob("site_listings/*/source_key=*"):
        assert (
            len({listing["Nguồn"] for listing in read_json_lines(partition_dir)}) == 1
        )
    saved_listings = read_json_lines(Path(out_dir, "site_listings"))
    assert {tuple(listing) for listing in saved_listings} == {
        ("page_id", *JSON_KEYS.values())
    }
    assert_same_rows((listing.values() for listing in saved_listings), expected)

    attempts = Counter(
        p["site_name"] for p in crawler.pages if p["page_kind"] == "product"
    )
    successes = Counter(listing[-1] for listing in expected if listing[1])
    expected_report = (
        (s, attempts[s], successes[s], attempts[s] - successes[s])
        for s in attempts
        if s in crawler.sites
    )
    assert_result_rows(
        Warehouse(spark, None, out_dir).read("site_crawl_report"), expected_report
    )


def test_combines_all_listing_sources(spark, data_dir, crawler):
    file_rows = to_tuples(run_sql(load_expected_sql("import_crawl_files"), data_dir))
    landed_rows = (list(row.values()) for row in read_rows(data_dir, "raw_listings"))
    expected = [
        *(
            ("page", str(page_id), *listing)
            for page_id, *listing in reference_configured_listings(crawler)
        ),
        *(
            ("file", f"{name}#{position}", *listing)
            for name, position, *listing in file_rows
        ),
        *(
            ("landing", str(listing_id), *listing)
            for listing_id, *listing, _, _ in landed_rows
        ),
    ]
    assert_result_rows(combine_listing_sources(spark, data_dir), expected)


def test_configured_sites_resume_after_interruption(
    spark, awkward_dir, out_dir, monkeypatch
):
    original_write = jobs.write_listings
    batch_sizes = []

    def interrupt_after_second_write(listings, *args, **kwargs):
        batch_sizes.append(listings.count())
        original_write(listings, *args, **kwargs)
        if len(batch_sizes) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "write_listings", interrupt_after_second_write)
    with pytest.raises(KeyboardInterrupt):
        jobs.crawl_configured_sites(spark, awkward_dir, out_dir)
    expected = list(reference_configured_listings(ReferenceCrawler(awkward_dir)))
    assert_result_rows(
        jobs.crawl_configured_sites(spark, awkward_dir, out_dir), expected
    )
    assert batch_sizes[0] > 0 and batch_sizes[0] + sum(batch_sizes[2:]) == len(expected)


def test_extracted_listings_land_and_can_be_staged(spark, data_dir, out_dir, crawler):
    fetched_at = {page["page_id"]: page["fetched_at"] for page in crawler.pages}
    expected = [
        (*row, None, fetched_at[row[0]])
        for row in reference_configured_listings(crawler)
    ]
    jobs.crawl_sites_to_landing(
        spark, data_dir, out_dir, sites=[expected[0][-3]], saves=1
    )
    assert_result_rows(jobs.crawl_sites_to_landing(spark, data_dir, out_dir), expected)
    assert_result_rows(jobs.crawl_sites_to_landing(spark, data_dir, out_dir), expected)
    loads = Warehouse.of(spark, out_dir).output("raw_listings").complete_loads()
    assert [load.kind for load in loads] == ["full", "append", "append"]
    valid_ids = sorted(
        row[0] for row in expected if row[1] not in (None, "", NOT_FOUND)
    )
    assert values(stage_listings(spark, out_dir), "listing_id") == valid_ids


def test_fixed_layouts(spark, data_dir, crawler):
    expected = []
    for page in crawler.fetched("product", active_only=False):
        specs = dict.fromkeys(SPEC_COLUMNS, NOT_FOUND)
        if "/dtdd/" in page["url"]:
            name = first_text(page, ["h1"], NOT_FOUND)
            price = first_text(page, [".box-price-present"], NOT_FOUND)
        else:
            name = first_text(page, [".box-product-name h1"])
            price = first_text(page, [".sale-price"], NOT_FOUND)
            for label, value in extract_spec_pairs(page, SPEC_ROW_SELECTORS):
                fields = [
                    field
                    for keyword, field in LABEL_KEYWORDS.items()
                    if keyword in label.lower()
                ]
                specs |= dict.fromkeys(fields[:1], value)
        if name is not None:
            source = (page["url"], page["site_name"])
            expected.append((page["page_id"], name, price, *specs.values(), *source))
    assert_result_rows(jobs.crawl_fixed_layouts(spark, data_dir), expected)


def reference_schemaless_records(crawler):
    for page in crawler.fetched("product", active_only=False):
        if "/dtdd/" not in page["url"]:
            base_fields = {
                "URL": page["url"],
                "Nguồn": page["site_name"],
                "Tên sản phẩm": first_text(page, [".box-product-name h1"], NOT_FOUND),
                "Giá": first_text(page, [".sale-price"], NOT_FOUND),
            }
            raw_pairs = extract_spec_pairs(page, SPEC_ROW_SELECTORS)
            pairs = [
                (label.replace(":", ""), value.replace("\n", " "))
                for label, value in raw_pairs
            ]
            yield page, base_fields | dict(filter(all, pairs))


def test_open_specs(spark, data_dir, out_dir, crawler):
    records = list(reference_schemaless_records(crawler))
    expected = (
        (page["page_id"], *pair) for page, record in records for pair in record.items()
    )
    assert_result_rows(jobs.crawl_open_specs(spark, data_dir, out_dir), expected)

    saved_records = read_json_lines(Path(out_dir, "open_spec_records"))
    assert_same_rows(
        (sorted(r.items()) for r in saved_records),
        (sorted(r.items()) for _, r in records),
    )
    report = Warehouse(spark, None, out_dir).last_report("crawl_open_specs")
    assert report["records"] == len(records)
    assert report["by_brand"]["Apple"] == sum(
        "iphone" in r["URL"].lower() for _, r in records
    )


def test_daily_run_matches_sequential_daily_loads(spark, data_dir, out_dir, crawler):
    latest_per_day = {}
    for page, record in reference_schemaless_records(crawler):
        key = (record["Tên sản phẩm"], page["fetched_at"].date())
        if (
            key not in latest_per_day
            or page["fetched_at"] > latest_per_day[key][0]["fetched_at"]
        ):
            latest_per_day[key] = (page, record)
    histories, current_records = defaultdict(list), {}
    for (name, _), (page, record) in sorted(latest_per_day.items()):
        if name not in ("", NOT_FOUND) and current_records.get(name) != record:
            history, start, current_records[name] = (
                histories[name],
                page["fetched_at"],
                record,
            )
            if history:
                history[-1][-2:] = start, False
            new_version = [name, len(history) + 1, page["page_id"], record["Giá"]]
            history.append([*new_version, start, None, True])

    assert_result_rows(
        jobs.daily_crawl_to_dimension(spark, data_dir, out_dir),
        sum(histories.values(), []),
    )
    warehouse = Warehouse(spark, None, out_dir)
    assert {"Bộ nhớ trong", "Nguồn"} <= {
        field.metadata.get("record_key")
        for field in warehouse.read("dim_open_product").schema
    }
    runs_df = RunLog(warehouse).all_runs()
    assert values(runs_df, "process_id", "status") == [(1, "success"), (4, "success")]


def test_failed_extraction_aborts_load(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError):
        jobs.daily_crawl_to_dimension(spark, str(tmp_path), out_dir)
    warehouse = Warehouse(spark, None, out_dir)
    assert values(RunLog(warehouse).all_runs(), "process_id", "status") == [
        (1, "failed")
    ]
    assert not warehouse.exists("dim_open_product")


def product_page(page_id: int, on: float, name: str, site: str = "S", **specs) -> dict:
    cells = (f"<td>{label}<td>{value}" for label, value in specs.items())
    rows = "".join(f'<tr class="technical-content-item">{pair}' for pair in cells)
    html = f'<div class="box-product-name"><h1>{name}</h1></div><table class="technical-content">'
    metadata = {
        "page_id": page_id,
        "site_name": site,
        "page_kind": "product",
        "url": "/x",
    }
    return metadata | {"fetched_at": day(on), "html": html + rows}


def test_incremental_loads_match_full_rebuild(spark, tmp_path, out_dir):
    wide_specs = {f"Key {number}": "v" for number in range(1200)}
    pages = [
        product_page(1, 1, "A", ram="4"),
        product_page(2, 1, "B", ram="4"),
        product_page(3, 2, "A", RAM="8"),
        product_page(4, 2, "B", ram="4"),
        product_page(5, 3, "A", **wide_specs),
    ]
    data_dir = write_tables(tmp_path, crawl_pages=pages)
    for day_number in (1, 2, 2, 3):
        incremental_df = jobs.daily_crawl_to_dimension(
            spark, data_dir, out_dir, day=day(day_number).date()
        )
    assert_result_rows(
        incremental_df, jobs.daily_crawl_to_dimension(spark, data_dir).collect()
    )
    stored_df = Warehouse.of(spark, out_dir).read("dim_open_product")
    assert values(stored_df, "page_id", "version_no", "ram", "RAM~2", "Key 999") == [
        (1, 1, "4", None, None),
        (2, 1, "4", None, None),
        (3, 2, None, "8", None),
        (5, 3, None, None, "v"),
    ]


def test_fixed_layout_pipeline_lands_only_extracted_listings(spark, data_dir, out_dir):
    dimension_df = jobs.fixed_layout_crawl_to_dimension(spark, data_dir, out_dir)
    listings = jobs.crawl_fixed_layouts(spark, data_dir).orderBy("page_id").collect()
    landed_df = Warehouse.of(spark, out_dir).read("raw_listings")
    assert_result_rows(landed_df.drop("crawl_date", "created_at"), listings)

    existing_rows = read_rows(data_dir, "dim_product")
    first_urls = {}
    for listing in listings:
        first_urls.setdefault(listing.product_name.strip(), listing.url)
    excluded_names = {
        "",
        NOT_FOUND,
        *NULL_TOKENS,
        *(row["product_name"].strip() for row in existing_rows),
    }
    next_id = max(row["product_id"] for row in existing_rows) + 1
    new_products = enumerate(sorted(first_urls.keys() - excluded_names), next_id)
    inserted_df = dimension_df.filter("is_new").select(
        "product_id", "product_name", "url", "date_key"
    )
    assert_result_rows(
        inserted_df,
        [
            (product_id, name, first_urls[name], 7630)
            for product_id, name in new_products
        ],
    )
    assert dimension_df.filter("NOT is_new").count() == len(existing_rows)


def test_fixed_layout_pipeline_resumes_and_writes_importable_files(
    spark, tmp_path, out_dir, monkeypatch
):
    pages = [
        product_page(n, 1, name, "Sợ_" + "ab"[n % 2]) for n, name in enumerate("ABCB")
    ]
    data_dir = write_tables(
        tmp_path, crawl_pages=pages, dim_product=[version(7, "A", 1, 1, 2)]
    )
    job_args = (spark, data_dir, out_dir)
    original_write = jobs.write_crawl_files
    written_dirs = []

    def interrupt_after_second_write(files, folder):
        original_write(files, folder)
        written_dirs.append(str(folder))
        if len(written_dirs) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "write_crawl_files", interrupt_after_second_write)
    with pytest.raises(ValueError, match="unreadable"):
        jobs.fixed_layout_crawl_to_dimension(*job_args, crawl_date="soon")
    with pytest.raises(KeyboardInterrupt):
        jobs.fixed_layout_crawl_to_dimension(*job_args)
    assert values(RunLog(Warehouse(*job_args)).all_runs(), "process_id", "status") == [
        (1, "failed")
    ]
    imported_df = import_crawl_files(spark, None, crawl_dir=written_dirs[0])
    assert values(imported_df, "position", "product_name") == [(1, "A"), (1, "B")]

    for is_new in (True, False):
        dimension_df = jobs.fixed_layout_crawl_to_dimension(*job_args)
        assert values(dimension_df, "product_id", "source", "is_new") == [
            *((7, "Shop", False), (8, "Sợ_b", is_new), (9, "Sợ_a", is_new))
        ]
        assert values(Warehouse(*job_args).read("raw_listings"), "listing_id") == [
            0,
            1,
            2,
            3,
        ]
