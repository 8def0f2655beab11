"""DuckDB SQL for fitting rating curves."""

from weirline.plans.records_sql import BASE_CTES

RATING_CURVES = f"""{BASE_CTES}, points AS (
    SELECT code, ln(quantile_disc(measuring, 0.5) FILTER (type_measuring = 'H1')) AS x,
        ln(quantile_disc(measuring, 0.5) FILTER (type_measuring = 'Q')) AS y
    FROM readings WHERE measuring > 0
    GROUP BY code, date_measuring::DATE HAVING x IS NOT NULL AND y IS NOT NULL
), lines AS (
    SELECT code, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS exponent
    FROM points GROUP BY code HAVING count(*) >= 7 AND min(x) < max(x)
)
SELECT code, count(*) AS points, intercept, exponent,
    sqrt(avg((y - intercept - exponent * x) ** 2)) AS rmse
FROM points JOIN lines USING (code) GROUP BY ALL
"""
