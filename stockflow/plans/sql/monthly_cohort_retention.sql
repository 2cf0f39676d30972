-- Monthly first-order cohorts and the share active k months later.
WITH act AS (
  SELECT DISTINCT client_id, date_trunc('month', order_date) AS month FROM order_headers
  WHERE coalesce(lower(rtrim(status)) <> 'cancelled', true)),
coh AS (SELECT client_id, min(month) AS cohort_month FROM act GROUP BY client_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month),
lastm AS (SELECT max(month) AS m FROM act),
grid AS (
  SELECT s.cohort_month, s.cohort_size, k AS months_after
  FROM sizes s, lastm,
       range(0, CAST(datediff('month', s.cohort_month, lastm.m) AS BIGINT) + 1) AS r(k)),
per AS (
  SELECT coh.cohort_month, datediff('month', coh.cohort_month, act.month) AS months_after,
         count(*) AS active
  FROM act JOIN coh USING (client_id) GROUP BY 1, 2)
SELECT g.cohort_month, CAST(g.months_after AS INTEGER) AS months_after,
       CAST(coalesce(per.active, 0) AS BIGINT) AS active, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(per.active, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN per ON per.cohort_month = g.cohort_month AND per.months_after = g.months_after
