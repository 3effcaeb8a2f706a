-- Monitor the card feed; its records, repeats and late records per day and status.
-- uses: card_records
SELECT
    published_on AS feed_day,
    status,
    count(*) AS records,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400e6) AS late_records
FROM card_records
JOIN (SELECT feed_id, count(*) AS copies FROM card_feed GROUP BY feed_id) USING (feed_id)
GROUP BY ALL
