-- The calendar's key for the column crawled_at.
if(year(crawled_at) BETWEEN 2005 AND 2025, crawled_at::DATE - DATE '2004-12-31', NULL)::INTEGER
