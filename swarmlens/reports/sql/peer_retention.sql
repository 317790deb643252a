WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date) AS cohort_peers
    FROM (SELECT peeruid, min(date) AS cohort_date FROM identified GROUP BY peeruid)
)
SELECT cohort_date, (date - cohort_date)::INT AS days_later, count(DISTINCT peeruid) AS peers, cohort_peers,
       peers / cohort_peers AS retention
FROM identified JOIN cohorts USING (peeruid) GROUP BY cohort_date, date, cohort_peers
