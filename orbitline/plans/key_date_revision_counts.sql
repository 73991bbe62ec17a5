-- Key-date rows per platform and date type.
SELECT platform_id, date_type, count(*) AS rows,
       count(DISTINCT platform_date_id) AS distinct_ids, count(date_comment) AS commented
FROM platform_dates GROUP BY platform_id, date_type
