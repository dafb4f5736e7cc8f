-- uses: producer_inputs
SELECT topic, user_id, count(*) - count(error) AS published, count(error) AS rejected,
    min("timestamp") FILTER (error IS NULL) AS first_timestamp,
    max("timestamp") FILTER (error IS NULL) AS last_timestamp
FROM producer_inputs
GROUP BY ALL
