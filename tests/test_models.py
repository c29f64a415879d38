"""Tests for model accuracy on held-out data and approximation error against exact results."""

import math
import re
import statistics
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pytest

from shelfline.models.brands import infer_brand_from_specs
from shelfline.models.fair_price import predict_price_from_specs
from shelfline.models.label_suggestions import suggest_label_mappings
from shelfline.models.price_levels import retailer_price_levels
from shelfline.models.segments import cluster_market_segments
from shelfline.queries import estimates
from shelfline.queries.identity import match_similar_product_names
from shelfline.schema import NOT_FOUND
from shelfline.sources.warehouse import Warehouse
from tests.expected import assert_same_rows
from tests.tables import read_rows, make_staged_row, values, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_price_model_beats_median_baseline(spark, sample_dirs, out_dir):
    rows = predict_price_from_specs(
        spark, str(sample_dirs / "sf0.1"), out_dir
    ).collect()
    train_median = statistics.median(
        float(r.sale_price_vnd) for r in rows if r.split == "train"
    )
    test_pairs = [
        (float(r.sale_price_vnd), r.predicted_price) for r in rows if r.split == "test"
    ]
    test_error = statistics.median(
        abs(math.log(predicted / actual)) for actual, predicted in test_pairs
    )
    baseline_error = statistics.median(
        abs(math.log(train_median / actual)) for actual, _ in test_pairs
    )
    assert test_error <= 0.3 * baseline_error
    metrics = Warehouse.of(spark, out_dir).last_report("predict_price_from_specs")
    assert metrics == pytest.approx(
        {"test_error": test_error, "baseline_error": baseline_error}, rel=0.05
    )


def test_predicts_price_for_every_current_product(spark, awkward_dir):
    prices = values(predict_price_from_specs(spark, awkward_dir), "predicted_price")
    assert len(prices) == sum(
        row["is_current"] for row in read_rows(awkward_dir, "dim_product")
    )
    assert all(0 < price < math.inf for price in prices)


def products(*prices: int) -> list[dict]:
    attributes = {"ram": "8 GB", "rom": "1 TB", "is_current": True}
    return [
        make_staged_row(0, "A", price, product_id=n, **attributes)
        for n, price in enumerate(prices)
    ]


def test_holdout_rows_do_not_leak_into_price_model(spark, tmp_path):
    data_dir = write_tables(tmp_path, dim_product=products(999, 100))
    prices = values(predict_price_from_specs(spark, data_dir), "predicted_price")
    assert prices == pytest.approx([100, 100])


def test_brand_model_beats_majority_class_baseline(spark, sample_dir):
    test_rows = (
        infer_brand_from_specs(spark, sample_dir).filter("split = 'test'").collect()
    )
    error_count = sum(row.predicted_brand != row.brand for row in test_rows)
    assert error_count <= 0.25 * (
        len(test_rows) - max(Counter(row.brand for row in test_rows).values())
    )


def test_only_training_brands_are_inferred(spark, tmp_path):
    rows = [
        make_staged_row(1, "A", brand="Known", chip="x"),
        *[make_staged_row(5, "B", brand="Held out", chip="y")] * 2,
        make_staged_row(6, " ", brand="Other"),
    ]
    predictions_df = infer_brand_from_specs(
        spark, write_tables(tmp_path, stg_products=rows)
    )
    expected = [("nameless", "Known"), ("test", "Known")]
    assert values(predictions_df, "split", "predicted_brand") == expected


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_ordered_by_price(spark, sample_dirs, size):
    rows = np.array(
        cluster_market_segments(spark, str(sample_dirs / size)).collect(), float
    )
    log_features = np.log(rows[:, 1:4])
    labels = rows[:, 4].astype(int) - 1
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * (points**2).sum()


def test_recovers_five_well_separated_clusters(spark, tmp_path):
    prices = [10**power * (100 + step) for power in range(5) for step in range(4)] * 5
    data_dir = write_tables(tmp_path, dim_product=products(*prices))
    assignments = values(
        cluster_market_segments(spark, data_dir), "sale_price_vnd", "segment"
    )
    assert [segment for _, segment in assignments] == sorted([1, 2, 3, 4, 5] * 20)


@pytest.mark.parametrize(
    ("prices", "segments"), [((5, 5), [1, 1]), ((9, 5, 9, 0), [1, 2, 2])]
)
def test_fewer_points_than_segments(spark, tmp_path, prices, segments):
    data_dir = write_tables(tmp_path, dim_product=products(*prices))
    assert values(cluster_market_segments(spark, data_dir), "segment") == segments


@pytest.mark.parametrize("options", [{"sweeps": 20}, {"sweeps": 3, "few_retailers": 1}])
def test_price_levels_match_reference_implementation(spark, data_dir, options):
    prices = defaultdict(lambda: defaultdict(dict))
    for row in read_rows(data_dir, "stg_products"):
        name = (row["product_name"] or "").strip()
        price = row["sale_price_vnd"] or 0
        if name and row["source"] is not None and price >= 10000:
            prices[name][row["source"]][row["row_id"]] = price
    product_log_prices = [
        {
            source: math.log(statistics.median(observations.values()))
            for source, observations in sources.items()
        }
        for sources in prices.values()
        if len(sources) > 1
    ]
    effects = defaultdict(float)
    for _ in range(options["sweeps"]):
        residuals = defaultdict(list)
        for log_prices in product_log_prices:
            product_effect = statistics.fmean(
                log_price - effects[source] for source, log_price in log_prices.items()
            )
            for source, log_price in log_prices.items():
                residuals[source].append(log_price - product_effect)
        effects = {
            source: statistics.fmean(source_residuals)
            for source, source_residuals in residuals.items()
        }
    mean_effect = statistics.fmean(effects.values())
    expected = [
        (s, len(residuals[s]), math.exp(effect - mean_effect))
        for s, effect in effects.items()
    ]
    assert_same_rows(
        retailer_price_levels(spark, data_dir, **options).collect(), expected
    )


def test_suggestions_recover_removed_site_mappings(spark, sample_dir, tmp_path):
    table_names = (
        "crawl_pages",
        "crawl_site_config",
        "crawl_selector_config",
        "crawl_field_mapping",
    )
    tables = {name: read_rows(sample_dir, name) for name in table_names}
    (site,) = (
        row["site_name"] for row in tables["crawl_site_config"] if row["site_id"] == 1
    )
    tables[table_names[-1]] = [
        rule for rule in tables[table_names[-1]] if rule["site_id"] != 1
    ]
    rows = suggest_label_mappings(spark, write_tables(tmp_path, **tables)).collect()
    suggestions = {
        row.label: row.suggested_field for row in rows if row.site_name == site
    }
    expected = {
        "Công nghệ màn hình": "screen_tech",
        "Camera sau": "camera_back",
        "Camera trước": "camera_front",
        "Thẻ SIM": "sim",
        "Hỗ trợ mạng": "network_support",
        "Dung lượng RAM": "ram",
        "Bộ nhớ trong": "rom",
        "Pin": "battery",
        "Hệ điều hành": "os",
        "Chuẩn IP": "ip_rating",
        "Trọng lượng": None,
        "Màu sắc": None,
    }
    assert {label: suggestions[label] for label in expected} == expected


def test_similar_names_match_brute_force_jaccard(spark, data_dir):
    names = {
        (row["product_name"] or "").strip()
        for row in read_rows(data_dir, "stg_products")
    }
    tokens = {
        n: set(re.findall(r"[^\W_]+", unicodedata.normalize("NFC", n).lower()))
        for n in names
    }
    pairs = combinations(sorted(name for name in names if tokens[name]), 2)
    scored_pairs = [
        (a, b, len(tokens[a] & tokens[b]) / len(tokens[a] | tokens[b]))
        for a, b in pairs
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= 0.7]
    assert expected
    assert_same_rows(match_similar_product_names(spark, data_dir).collect(), expected)


def test_approx_distinct_products_within_tolerance(spark, data_dir):
    names_by_group = defaultdict(list)
    for row in read_rows(data_dir, "raw_listings"):
        name, source = (
            (row[column] or "").strip() for column in ("product_name", "source")
        )
        week = row["created_at"].date() - timedelta(row["created_at"].weekday())
        if source and name not in ("", NOT_FOUND):
            for group in product((source, None), (week, None)):
                names_by_group[group].append(name)
    actual = estimates.approx_distinct_products(spark, data_dir).collect()
    assert len(actual) == len(names_by_group)
    for source, week, listing_count, estimate in actual:
        assert listing_count == len(names_by_group[source, week])
        assert estimate == pytest.approx(
            len(set(names_by_group[source, week])), rel=0.03, abs=1
        )


def test_approx_price_quantiles_within_rank_tolerance(spark, data_dir):
    prices = defaultdict(list)
    for row in read_rows(data_dir, "stg_products"):
        if (row["sale_price_vnd"] or 0) > 0:
            prices[row["brand"], row["category"]].append(row["sale_price_vnd"])
    actual = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert len(actual) == len(prices)
    for brand, category, count, *quantiles in actual:
        sorted_prices = sorted(prices[brand, category])
        tolerance = 1 + count / 1000
        assert count == len(sorted_prices)
        for probability, price in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_prices, price) + 1
            max_rank = bisect_right(sorted_prices, price)
            assert (
                price in sorted_prices
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_overcrawled_urls_finds_all_heavy_hitters(spark, data_dir):
    urls = [(row["url"] or "").strip() for row in read_rows(data_dir, "raw_listings")]
    counts = Counter(re.split("[?#]", url)[0] for url in urls if url.startswith("http"))
    expected = [
        (url, count) for url, count in counts.items() if count * 200 >= counts.total()
    ]
    assert expected
    assert_same_rows(
        estimates.approx_overcrawled_urls(spark, data_dir).collect(), expected
    )
