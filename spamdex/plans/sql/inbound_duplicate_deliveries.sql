-- Messages with more than one inbound row.
SELECT msg_id, count(*) AS n_deliveries, count(DISTINCT delivered_at) AS n_distinct_times,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM inbound_mails
GROUP BY msg_id
HAVING count(*) >= 2
