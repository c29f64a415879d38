SELECT product_id,
    CASE WHEN m.product_id IS NULL THEN 'missing_in_mart'
         WHEN d.product_id IS NULL THEN 'missing_in_warehouse' ELSE 'different' END AS finding,
    [cell.key FOR cell IN map_entries(MAP {
        'product_name': m.product_name IS DISTINCT FROM d.product_name,
        'category': m.category IS DISTINCT FROM d.category,
        'price': price IS DISTINCT FROM coalesce(sale_price_vnd, 0),
        'cpu': cpu IS DISTINCT FROM chip,
        'ram': m.ram IS DISTINCT FROM d.ram,
        'storage': storage IS DISTINCT FROM rom,
        'os': m.os IS DISTINCT FROM d.os,
        'screen_size': screen_size IS DISTINCT FROM screen_tech,
        'battery': m.battery IS DISTINCT FROM d.battery,
        'date_collected': date_collected IS DISTINCT FROM crawled_at,
        'date_key': m.date_key IS DISTINCT FROM d.date_key,
        'expired_dt': expired_dt IS DISTINCT FROM effective_end
    }) IF cell.value AND m.product_id = d.product_id] AS differing_columns
FROM dim_product d FULL JOIN mart_product m USING (product_id)
WHERE finding != 'different' OR len(differing_columns) > 0
