-- Refused rows per target and violation, with the first row refused for each.
WITH r AS (SELECT refused_id, any_value(target) AS target, first(source_key) AS source_key,
                  any_value(refused_at) AS refused_at, first(violations) AS v
           FROM refused_rows GROUP BY refused_id),
e AS (SELECT DISTINCT refused_id, target, source_key, refused_at, x.reason AS reason,
             x.column_name AS column_name, x.value AS value
      FROM (SELECT *, unnest(CASE WHEN len(v) > 0 THEN v ELSE [NULL] END) AS x FROM r)),
q AS (SELECT target, reason, count(DISTINCT refused_id) AS n FROM e GROUP BY ALL)
SELECT e.target, e.reason, e.column_name, e.value, count(*) AS rows, any_value(q.n) AS reason_rows,
       min(e.refused_at) AS first_refused_at,
       first(e.refused_id ORDER BY e.refused_at, e.refused_id) AS first_id,
       first(e.source_key ORDER BY e.refused_at, e.refused_id) AS first_key
FROM e JOIN q ON e.target = q.target AND e.reason IS NOT DISTINCT FROM q.reason
GROUP BY e.target, e.reason, e.column_name, e.value
