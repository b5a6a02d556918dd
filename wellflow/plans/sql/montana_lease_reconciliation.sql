-- Lease-unit reported oil against the sum of its wells' oil, per month.
WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY API_WELLNO, ST_FMTN_CD, month ORDER BY dt_mod DESC NULLS LAST, AMND_RPT DESC NULLS LAST, BBLS_OIL_COND DESC NULLS LAST, MCF_GAS DESC NULLS LAST, BBLS_WTR DESC NULLS LAST, DAYS_PROD DESC NULLS LAST, rpt_date DESC NULLS LAST, Name_ DESC NULLS LAST, Lease_Unit DESC NULLS LAST, OPNO DESC NULLS LAST, CoName DESC NULLS LAST, STATUS DESC NULLS LAST) AS rn FROM (SELECT *, date_trunc('month', try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'))::DATE AS month FROM mt_well_production WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true)) WHERE month IS NOT NULL) WHERE rn = 1),
lease AS (
    SELECT Lease_Unit, date_trunc('month', d)::DATE AS month, CAST(sum(CASE WHEN regexp_full_match(trim(Oil_Prod), '[0-9]+') THEN TRY_CAST(trim(Oil_Prod) AS BIGINT) END) AS BIGINT) AS lease_oil_bbl
    FROM (SELECT DISTINCT *, try_strptime(regexp_extract(Rpt_Date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y') AS d
          FROM mt_lease_production)
    WHERE NOT coalesce(length(trim(Lease_Unit)) = 0, true) AND d IS NOT NULL
    GROUP BY ALL
), wells AS (
    SELECT Lease_Unit, month, CAST(sum(CASE WHEN regexp_full_match(trim(BBLS_OIL_COND), '[0-9]+') THEN TRY_CAST(trim(BBLS_OIL_COND) AS BIGINT) END) AS BIGINT) AS wells_oil_bbl, count(DISTINCT API_WELLNO) AS wells
    FROM kept GROUP BY ALL
)
SELECT coalesce(l.Lease_Unit, w.Lease_Unit) AS Lease_Unit, coalesce(l.month, w.month) AS month,
       l.lease_oil_bbl, w.wells_oil_bbl, l.lease_oil_bbl - w.wells_oil_bbl AS diff_bbl, coalesce(w.wells, 0) AS wells
FROM lease l FULL OUTER JOIN wells w ON l.Lease_Unit = w.Lease_Unit AND l.month = w.month
