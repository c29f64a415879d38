"""Per-site extraction rules: HTML selectors and spec label-to-field mappings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    inline_outer,
    lit,
    lower,
    min_by,
    regexp_like,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfline.functions.json_text import parse_string_list
from shelfline.functions.text import to_case_insensitive_pattern
from shelfline.operators.layout import broadcast_if_small

# Maps each selector list column to its key in the selector table.
SELECTOR_KEYS = {
    "name_selectors": "product_name",
    "price_selectors": "price",
    "row_selectors": "specs_table_rows",
    "link_selectors": "product_link_selectors",
}


def build_site_rules(
    sites: DataFrame,
    selectors: DataFrame,
    mappings: DataFrame | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per active site name, with its link pattern and four selector lists.

    Duplicate site names resolve to the lowest ``site_id``. For each site and selector key, the
    valid row with the highest priority is used. Passing ``mappings`` adds a ``label_rules`` column.
    ``only`` filters the result to the given site names.
    """
    active_sites = sites.filter("is_active")
    if only is not None:
        active_sites = active_sites.filter(col("site_name").isin(list(only)))
    unique_sites = active_sites.groupBy("site_name").agg(
        F.min("site_id").alias("site_id"),
        min_by("link_validation_pattern", "site_id").alias("link_validation_pattern"),
    )
    rules = unique_sites.join(
        _aggregate_selectors(selectors), "site_id", "left"
    ).withColumns({name: expr(f"coalesce({name}, array())") for name in SELECTOR_KEYS})
    return (
        rules
        if mappings is None
        else rules.join(_aggregate_label_rules(mappings), "site_id", "left")
    )


def join_site_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each page to its site's rules, dropping pages from sites without rules."""
    return pages.join(broadcast_if_small(rules), "site_name")


def find_first_matching_rules(labels: Column, label_rules: Column | str) -> Column:
    """Return the first matching rule's target, or null, for each lowercase label in an array.

    Rules form the outer loop because Spark recompiles a regex whenever the pattern changes.
    """

    def apply_rule(acc: Column, rule: Column) -> Column:
        def match_label(previous_match: Column, label: Column) -> Column:
            has_keyword = exists(rule["keywords"], label.contains)
            is_match = has_keyword | regexp_like(label, rule["pattern"])
            return coalesce(previous_match, when(is_match, rule["target"]))

        return zip_with(acc, labels, match_label)

    null_target = lit(None).cast("struct<mapping_id bigint, field_name string>")
    return aggregate(label_rules, array_repeat(null_target, size(labels)), apply_rule)


def map_labels(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``mapping_id`` and ``field_name`` from the first site rule matching each ``label``."""
    labels_with_rules = join_site_rules(
        labels, rules.select("site_name", "label_rules")
    )
    targets = find_first_matching_rules(array(lower("label")), "label_rules")
    return labels_with_rules.select(*labels.columns, inline_outer(targets))


def _aggregate_selectors(selectors: DataFrame) -> DataFrame:
    parsed = selectors.withColumn("list", parse_string_list("selector_values"))
    return parsed.groupBy("site_id").agg(
        *(
            expr(
                f"""max_by(list, struct(priority, selector_id))
                    FILTER (WHERE selector_key = '{key}' AND list IS NOT NULL) AS {name}"""
            )
            for name, key in SELECTOR_KEYS.items()
        )
    )


def _aggregate_label_rules(mappings: DataFrame) -> DataFrame:
    """Collect each site's manually defined label rules into an array, in evaluation order."""
    rule = struct(
        struct("mapping_id", "field_name").alias("target"),
        transform(parse_string_list("mapping_keywords"), lower).alias("keywords"),
        to_case_insensitive_pattern("regex_pattern").alias("pattern"),
    )
    rules_by_site = mappings.select("site_id", rule.alias("rule")).groupBy("site_id")
    return rules_by_site.agg(sort_array(collect_list("rule")).alias("label_rules"))
