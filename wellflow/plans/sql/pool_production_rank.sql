-- North Dakota pools ranked by oil per year.
WITH nd AS (
    SELECT *, try_strptime(regexp_extract(Date, '^([0-9]{1,2})-([0-9]{4})', 0), '%m-%Y')::DATE AS m
    FROM (SELECT DISTINCT * FROM nd_production)
    WHERE NOT coalesce(length(trim(API_No)) = 0, true)
), per AS (
    SELECT CAST(year(m) AS INTEGER) AS year, upper(trim(Pool)) AS pool,
           CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(BBLS_Oil), '[0-9]+') THEN TRY_CAST(trim(BBLS_Oil) AS BIGINT) END), 0) AS BIGINT) AS oil_bbl, count(DISTINCT trim(API_No)) AS wells
    FROM nd WHERE m IS NOT NULL GROUP BY ALL
)
SELECT year, pool, oil_bbl, wells, CAST(rank() OVER (PARTITION BY year ORDER BY oil_bbl DESC) AS INTEGER) AS rank FROM per
