WITH sites AS (
    FROM crawl_site_config WHERE is_active QUALIFY site_id = min(site_id) OVER (PARTITION BY site_name)
), lists AS (
    SELECT site_id, selector_key, json_extract_string(list, '$[*]') AS selectors
    FROM (SELECT *, TRY_CAST(selector_values AS JSON) AS list FROM crawl_selector_config)
    WHERE json_type(list) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(list, '$[*]'))
    QUALIFY row_number() OVER (
        PARTITION BY site_id, selector_key ORDER BY priority DESC NULLS LAST, selector_id DESC) = 1
)
SELECT page_id, site_id, link_validation_pattern,
    coalesce(any_value(selectors) FILTER (selector_key = 'product_name'), []) AS name_selectors,
    coalesce(any_value(selectors) FILTER (selector_key = 'price'), []) AS price_selectors,
    coalesce(any_value(selectors) FILTER (selector_key = 'specs_table_rows'), []) AS row_selectors,
    coalesce(any_value(selectors) FILTER (selector_key = 'product_link_selectors'), []) AS link_selectors
FROM crawl_pages JOIN sites USING (site_name) LEFT JOIN lists USING (site_id)
GROUP BY ALL
