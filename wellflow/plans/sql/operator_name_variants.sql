-- Name spellings per operator and the most used normalised name.
WITH n AS (
    SELECT OPERATOR_NO, OPERATOR_NAME, regexp_replace(trim(upper(OPERATOR_NAME)), '\s+', ' ', 'g') AS norm
    FROM tx_lease_cycle WHERE OPERATOR_NAME IS NOT NULL
), counts AS (
    SELECT OPERATOR_NO, norm, count(*) AS c FROM n GROUP BY ALL
)
SELECT OPERATOR_NO,
       (SELECT count(DISTINCT OPERATOR_NAME) FROM n x WHERE x.OPERATOR_NO = o.OPERATOR_NO) AS exact_variants,
       (SELECT count(DISTINCT norm) FROM n x WHERE x.OPERATOR_NO = o.OPERATOR_NO) AS normalized_variants,
       (SELECT norm FROM counts x WHERE x.OPERATOR_NO = o.OPERATOR_NO ORDER BY c DESC, norm LIMIT 1) AS canonical_name
FROM (SELECT DISTINCT OPERATOR_NO FROM n) o
