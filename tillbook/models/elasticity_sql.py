"""DuckDB reference query for discount elasticity, using the default parameters."""

from tillbook.plans.lines_sql import SALE_LINES

DISCOUNT_ELASTICITY = f"""
WITH observations AS (
    SELECT family_id, ln(gross::DOUBLE / (gross + coalesce(discount, 0))) AS x, ln(qty) AS y
    FROM {SALE_LINES} JOIN sku USING (sku_id)
    WHERE qty > 0 AND gross > 0 AND coalesce(discount, 0) >= 0 AND family_id IS NOT NULL),
fits AS (
    SELECT family_id, count(*) AS lines, count(*) >= 30 AND max(x) - min(x) >= 1e-6 AS can_fit,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS level
    FROM observations GROUP BY ALL)
SELECT family_id, lines, if(can_fit, if(abs(slope) < 1e-9, 0, slope), NULL) AS elasticity,
       if(can_fit, if(abs(level) < 1e-9, 0, level), NULL) AS intercept
FROM fits
"""
