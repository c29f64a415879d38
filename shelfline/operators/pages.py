"""Extract listings from stored product pages. Each page is parsed once and never shuffled."""

import functools
import logging
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, reverse, transform, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfline.functions.json_text import map_from_entries_keep_last
from shelfline.functions.text import match_first_keyword
from shelfline.operators import markup
from shelfline.operators.site_rules import (
    SELECTOR_KEYS,
    join_site_rules,
    find_first_matching_rules,
)
from shelfline.schema import JSON_KEYS, NOT_FOUND, SPEC_COLUMNS

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# The two built-in page layouts, which need no rule tables. The URL determines which one applies.
LIST_LAYOUT_PATH = "/dtdd/"
TABLE_LAYOUT = {
    "name_selectors": [".box-product-name h1"],
    "price_selectors": [".sale-price"],
    "row_selectors": ["table.technical-content tr.technical-content-item"],
}
LIST_LAYOUT = {
    "name_selectors": ["h1"],
    "price_selectors": [".box-price-present"],
    "row_selectors": [],
}

# Maps keywords in lowercased spec labels to spec columns for the built-in layouts, in match order.
LABEL_KEYWORDS = {
    "công nghệ màn hình": "screen_tech",
    "camera sau": "camera_back",
    "camera trước": "camera_front",
    "chip": "chip",
    "sim": "sim",
    "ram": "ram",
    "bộ nhớ trong": "rom",
    "pin": "battery",
    "hệ điều hành": "os",
    "mạng": "network_support",
    "ip": "ip_rating",
}


def parse_product_pages(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Parse ``product_name``, ``price`` and spec ``pairs`` using each page's selector columns."""
    schema_ddl = "product_name string, price string, pairs array<struct<label string, value string>>"
    return _parse_pages(
        pages, keep_columns, list(SELECTOR_KEYS)[:3], markup.product_parts, schema_ddl
    )


def parse_hrefs(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Parse ``hrefs`` in document order using each page's ``link_selectors`` column."""
    return _parse_pages(
        pages,
        keep_columns,
        ["link_selectors"],
        markup.link_parts,
        "hrefs array<string>",
    )


def spec_pairs(pages: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per spec ``label`` and ``value``, with its ``position`` on the page."""
    products_df = parse_product_pages(
        join_site_rules(pages, rules_df), ["page_id", "site_name"]
    )
    exploded_df = products_df.selectExpr("*", "posexplode(pairs) AS (index, pair)")
    return exploded_df.selectExpr(
        "page_id", "site_name", "index + 1 AS position", "pair.*"
    )


def extract_configured_listings(pages: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Extract listings for sites with configured selector and label rules; missing values are null."""
    products_df = parse_product_pages(
        join_site_rules(pages, rules_df), ["page_id", "site_name", "url"]
    )
    with_rules_df = join_site_rules(
        products_df, rules_df.select("site_name", "label_rules")
    )
    return _pivot_to_listings(
        with_rules_df,
        find_first_matching_rules(col("labels"), "label_rules")["field_name"],
    )


def fixed_layout_listings(pages: DataFrame) -> DataFrame:
    """Extract listings from the two built-in layouts, filling missing values with ``NOT_FOUND``.

    Table-layout pages without a product title are bot-block or error pages and are dropped.
    """
    is_list_layout = col("url").contains(LIST_LAYOUT_PATH)
    selectors = {
        name: when(is_list_layout, _texts(LIST_LAYOUT[name])).otherwise(
            _texts(table_selectors)
        )
        for name, table_selectors in TABLE_LAYOUT.items()
    }
    products_df = parse_product_pages(
        pages.withColumns(selectors), ["page_id", "site_name", "url"]
    )
    valid_df = products_df.where(is_list_layout | col("product_name").isNotNull())
    field_names = transform(
        "labels", lambda label: match_first_keyword(label, LABEL_KEYWORDS, None)
    )
    return _pivot_to_listings(valid_df, field_names).fillna(NOT_FOUND)


def extract_dynamic_records(pages: DataFrame) -> DataFrame:
    """Parse each table-layout page into a ``record`` map with a separate key per spec label."""
    table_pages_df = pages.where(~col("url").contains(LIST_LAYOUT_PATH)).withColumns(
        {name: _texts(selectors) for name, selectors in TABLE_LAYOUT.items()}
    )
    products_df = parse_product_pages(
        table_pages_df, ["page_id", "site_name", "url", "fetched_at"]
    )
    products_df = products_df.withColumnRenamed("site_name", "source")
    fixed_sql = ", ".join(
        f"struct('{JSON_KEYS[column]}' AS key, coalesce({column}, '{NOT_FOUND}') AS value)"
        for column in ("url", "source", "product_name", "price")
    )
    specs_sql = r"""filter(
        transform(
            coalesce(pairs, array()),
            p -> struct(replace(p.label, ':') AS key, replace(p.value, '\n', ' ') AS value)
        ),
        spec -> spec.key != '' AND spec.value != ''
    )"""
    entries_df = products_df.selectExpr(
        "page_id", "fetched_at", f"array({fixed_sql}) || {specs_sql} AS entries"
    )
    return entries_df.withColumn(
        "record", map_from_entries_keep_last(col("entries"))
    ).drop("entries")


def _texts(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def _pivot_to_listings(products_df: DataFrame, field_names: Column) -> DataFrame:
    """Pivot each page's pairs into spec columns within its row, keeping the last value per spec.

    ``field_names`` holds the target spec column for each of the page's lowercased ``labels``.
    """
    labelled_df = products_df.withColumn("labels", transform("pairs.label", lower))
    reversed_df = labelled_df.withColumns(
        {"fields": reverse(field_names), "values": reverse("pairs.value")}
    )
    spec_exprs = [
        f"get(values, int(array_position(fields, '{spec}')) - 1) AS {spec}"
        for spec in SPEC_COLUMNS
    ]
    return reversed_df.selectExpr(
        "page_id", "product_name", "price", *spec_exprs, "url", "site_name AS source"
    )


def _parse_pages(
    pages: DataFrame,
    keep_columns: Sequence[str],
    selector_columns: Sequence[str],
    parser: Callable,
    schema_ddl: str,
) -> DataFrame:
    """Return ``keep_columns`` and the ``parser`` output for each page, with nulls if parsing fails."""
    parsed_schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(parsed_schema)

    def parse_batches(batches):
        compile_cached = functools.cache(markup.compile_selector)

        def parse_page(html, *selector_lists):
            try:
                return parser(
                    markup.Page(html),
                    *(
                        [*map(compile_cached, selectors)]
                        for selectors in selector_lists
                    ),
                )
            except ValueError:
                logging.getLogger("shelfline").exception("passing over a broken page")
                return (None,) * arrow_type.num_fields

        for batch in batches:
            inputs = (batch[name].to_pylist() for name in ("html", *selector_columns))
            parsed = pa.array(list(map(parse_page, *inputs)), arrow_type)
            arrays = [*batch.select(keep_columns).columns, *parsed.flatten()]
            yield pa.RecordBatch.from_arrays(
                arrays, [*keep_columns, *parsed_schema.names]
            )

    input_df = pages.select(*keep_columns, "html", *selector_columns)
    return input_df.mapInArrow(
        parse_batches,
        StructType([*input_df.schema[: len(keep_columns)], *parsed_schema]),
    )
