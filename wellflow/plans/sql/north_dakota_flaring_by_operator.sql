-- Share of produced gas flared per North Dakota operator and month.
WITH nd AS (
    SELECT * FROM (SELECT DISTINCT * FROM nd_production)
    WHERE NOT coalesce(length(trim(API_No)) = 0, true)
      AND try_strptime(regexp_extract(Date, '^([0-9]{1,2})-([0-9]{4})', 0), '%m-%Y') IS NOT NULL
), r AS (
    SELECT upper(trim(i.CurrentOperator)) AS operator,
           try_strptime(regexp_extract(nd.Date, '^([0-9]{1,2})-([0-9]{4})', 0), '%m-%Y')::DATE AS month,
           nd.API_No, CASE WHEN regexp_full_match(trim(nd.MCF_Gas), '[0-9]+') THEN TRY_CAST(trim(nd.MCF_Gas) AS BIGINT) END AS gas, CASE WHEN regexp_full_match(trim(nd.MCF_Flared), '[0-9]+') THEN TRY_CAST(trim(nd.MCF_Flared) AS BIGINT) END AS flared
    FROM nd JOIN nd_well_index i ON nd.API_No = i.API_No
    WHERE i.CurrentOperator IS NOT NULL
)
SELECT operator, month, CAST(coalesce(sum(gas), 0) AS BIGINT) AS gas_mcf, CAST(coalesce(sum(flared), 0) AS BIGINT) AS flared_mcf,
       count(DISTINCT API_No) AS wells,
       100.0 * coalesce(sum(flared), 0) / nullif(coalesce(sum(gas), 0), 0) AS flared_pct
FROM r GROUP BY operator, month
