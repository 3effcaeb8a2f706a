-- The mean and spread of eleven design metrics over all profiled sets.
-- uses: set_metric_values
SELECT
    metric,
    count(value) AS set_count,
    avg(value) AS mean_value,
    if(count(value) > 1 AND count(DISTINCT value) = 1, 0, stddev_samp(value)) AS std_dev
FROM set_metric_values
GROUP BY metric
