-- Yearly totals of New Mexico's well list beside the sums of its county files.
WITH listed AS (
    SELECT API, '2013' AS Year, CASE WHEN regexp_full_match(trim(oil_prod_2013), '[0-9]+') THEN TRY_CAST(trim(oil_prod_2013) AS BIGINT) END AS oil,
           CASE WHEN regexp_full_match(trim(gas_prod_2013), '[0-9]+') THEN TRY_CAST(trim(gas_prod_2013) AS BIGINT) END AS gas,
           CASE WHEN regexp_full_match(trim(water_prod_2013), '[0-9]+') THEN TRY_CAST(trim(water_prod_2013) AS BIGINT) END AS water FROM nm_wells
    UNION ALL
    SELECT API, '2014' AS Year, CASE WHEN regexp_full_match(trim(oil_prod_2014), '[0-9]+') THEN TRY_CAST(trim(oil_prod_2014) AS BIGINT) END AS oil,
           CASE WHEN regexp_full_match(trim(gas_prod_2014), '[0-9]+') THEN TRY_CAST(trim(gas_prod_2014) AS BIGINT) END AS gas,
           CASE WHEN regexp_full_match(trim(water_prod_2014), '[0-9]+') THEN TRY_CAST(trim(water_prod_2014) AS BIGINT) END AS water FROM nm_wells
    UNION ALL
    SELECT API, '2015' AS Year, CASE WHEN regexp_full_match(trim(oil_prod_2015), '[0-9]+') THEN TRY_CAST(trim(oil_prod_2015) AS BIGINT) END AS oil,
           CASE WHEN regexp_full_match(trim(gas_prod_2015), '[0-9]+') THEN TRY_CAST(trim(gas_prod_2015) AS BIGINT) END AS gas,
           CASE WHEN regexp_full_match(trim(water_prod_2015), '[0-9]+') THEN TRY_CAST(trim(water_prod_2015) AS BIGINT) END AS water FROM nm_wells
), months AS (
    SELECT API, Year, unnest([Oil1, Oil2, Oil3, Oil4, Oil5, Oil6, Oil7, Oil8, Oil9, Oil10, Oil11, Oil12]) AS oil,
           unnest([Gas1, Gas2, Gas3, Gas4, Gas5, Gas6, Gas7, Gas8, Gas9, Gas10, Gas11, Gas12]) AS gas,
           unnest([Water1, Water2, Water3, Water4, Water5, Water6, Water7, Water8, Water9, Water10, Water11, Water12]) AS water
    FROM (SELECT DISTINCT * FROM nm_county_production WHERE Year IN ('2013', '2014', '2015'))
), county AS (
    SELECT API, Year, CAST(sum(CASE WHEN regexp_full_match(trim(oil), '[0-9]+') THEN TRY_CAST(trim(oil) AS BIGINT) END) AS BIGINT) AS oil,
           CAST(sum(CASE WHEN regexp_full_match(trim(gas), '[0-9]+') THEN TRY_CAST(trim(gas) AS BIGINT) END) AS BIGINT) AS gas,
           CAST(sum(CASE WHEN regexp_full_match(trim(water), '[0-9]+') THEN TRY_CAST(trim(water) AS BIGINT) END) AS BIGINT) AS water
    FROM months GROUP BY API, Year
)
SELECT API, CAST(Year AS INTEGER) AS year, l.oil AS well_oil_bbl, c.oil AS county_oil_bbl, l.oil - c.oil AS oil_diff_bbl,
       l.gas AS well_gas_mcf, c.gas AS county_gas_mcf, l.water AS well_water_bbl, c.water AS county_water_bbl
FROM listed l FULL JOIN county c USING (API, Year)
