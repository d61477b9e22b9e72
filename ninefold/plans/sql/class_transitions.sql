SELECT
    a.year AS year_from, a.bimode AS bimode_from, b.bimode AS bimode_to, count(*) AS pair_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.year, a.bimode) AS share
FROM county_annual_classes AS a
JOIN county_annual_classes AS b ON a.state = b.state AND a.county = b.county AND b.year = a.year + 1
GROUP BY a.year, a.bimode, b.bimode
