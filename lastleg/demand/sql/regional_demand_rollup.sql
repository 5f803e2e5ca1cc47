WITH places AS (
    SELECT pin_code AS member, area_km2, level_name,
        if(level_name <> 'all', region_name, NULL) AS region_name,
        if(level_name IN ('pin', 'district'), district, NULL) AS district,
        if(level_name = 'pin', pin_code, NULL) AS pin_code
    FROM (SELECT *, unnest(['pin', 'district', 'region', 'all']) AS level_name FROM pin_areas)
), sized AS (
    SELECT *, sum(area_km2) OVER (PARTITION BY level_name, region_name, district, pin_code) AS area
    FROM places
)
SELECT level_name, region_name, district, sized.pin_code, month_start, count(*) AS order_count,
    count(DISTINCT requestor_id) AS requestor_count,
    if(max(area) > 0, count(*) / max(area), NULL) AS orders_per_km2
FROM (${opened_orders}) AS orders JOIN sized ON member = orders.pin_code
GROUP BY 1, 2, 3, 4, 5
