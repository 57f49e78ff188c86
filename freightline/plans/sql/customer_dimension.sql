SELECT customer_id, address_id, name, country, group_key,
       strftime(try_strptime(create_date, '%Y%m%d'), '%d.%m.%Y') AS create_date_text,
       regexp_replace(location_no1, '^0+$', '') AS location_no1,
       regexp_replace(location_no2, '^0+$', '') AS location_no2,
       regexp_replace(location_no3, '^0+$', '') AS location_no3,
       substr(hierarchy_code, 3, 2) AS hier_region, substr(hierarchy_code, 5, 4) AS hier_district,
       substr(hierarchy_code, 9, 2) AS hier_group, employee_count, annual_sales,
       e.email
FROM customer_master
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(emails) > 0 THEN emails ELSE [NULL] END) AS email) e ON true
