-- The category of the column product_name.
CASE WHEN regexp_matches(upper(product_name), 'FOLD|FLIP|GALAXY Z') THEN 'Foldable'
     WHEN regexp_matches(upper(product_name), 'TAB|IPAD') THEN 'Tablet'
     ELSE 'Smartphone' END
