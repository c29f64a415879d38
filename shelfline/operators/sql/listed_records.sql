-- The records of all files, whatever their names, in the listing columns.
SELECT file_name, position::INTEGER AS position, record ->> 'Tên sản phẩm' AS product_name,
    record ->> 'Giá' AS price, record ->> 'Công nghệ màn hình' AS screen_tech,
    record ->> 'Cam sau' AS camera_back, record ->> 'Cam trước' AS camera_front,
    record ->> 'Chip' AS chip, record ->> 'Sim' AS sim, record ->> 'Hỗ trợ mạng' AS network_support,
    record ->> 'RAM' AS ram, record ->> 'ROM' AS rom, record ->> 'Pin' AS battery,
    record ->> 'Hệ điều hành' AS os, record ->> 'Kháng nước bụi' AS ip_rating,
    record ->> 'URL' AS url, record ->> 'Nguồn' AS source, record, modified_at, is_wrapped
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS position
      FROM $file_record_lists)
