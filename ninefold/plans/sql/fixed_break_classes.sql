WITH baseline AS (
    SELECT
        state,
        list(unemployment_percent ORDER BY unemployment_percent) FILTER (unemployment_percent IS NOT NULL) AS u,
        list(suicide_percent ORDER BY suicide_percent) FILTER (suicide_percent IS NOT NULL) AS s
    FROM county_suicide_rates
    WHERE year = 2007
    GROUP BY state
), limits AS (
    SELECT
        state,
        u[(len(u) + 2) // 3] AS u_lower, u[(2 * len(u) + 2) // 3] AS u_upper,
        s[(len(s) + 2) // 3] AS s_lower, s[(2 * len(s) + 2) // 3] AS s_upper
    FROM baseline
), classified AS (
    SELECT
        state, county, geoid20, year, unemployment_percent, suicide_percent,
        (1 + (unemployment_percent > u_lower)::INT + (unemployment_percent > u_upper)::INT) || '.'
            || (1 + (suicide_percent > s_lower)::INT + (suicide_percent > s_upper)::INT) AS bimode
    FROM county_suicide_rates
    LEFT JOIN limits USING (state)
)
SELECT * FROM classified LEFT JOIN class_colors USING (bimode)
