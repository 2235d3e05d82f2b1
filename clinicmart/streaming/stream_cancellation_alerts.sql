-- uses: provider_cancellations
SELECT changed_at::DATE - days_in::INT AS window_start, hospital, count(*) AS cancellations,
    count(*) FILTER (cancel_reason = 'capacity management') AS for_capacity
FROM (SELECT *, unnest(range(7)) AS days_in FROM provider_cancellations WHERE changed_at IS NOT NULL)
GROUP BY 1, 2
HAVING count(*) >= 3
