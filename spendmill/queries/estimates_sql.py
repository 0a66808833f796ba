"""Reference SQL for the spend response model, the only model with a closed-form solution."""

from __future__ import annotations

from spendmill.queries.shared_sql import STORED_DAYS

SPEND_RESPONSE_SQL = f"""
SELECT shop_id, count(*) AS days,
    regr_intercept(ln(revenue_bdt), ln(ad_spend_bdt)) AS intercept,
    regr_slope(ln(revenue_bdt), ln(ad_spend_bdt)) AS elasticity,
    exp(intercept) * pow(9500, elasticity) AS revenue_at_9500,
    exp(intercept) * pow(12500, elasticity) AS revenue_at_12500
FROM {STORED_DAYS} WHERE revenue_bdt > 0 AND ad_spend_bdt > 0
GROUP BY shop_id HAVING days >= 7 AND count(DISTINCT ad_spend_bdt) > 1
"""
