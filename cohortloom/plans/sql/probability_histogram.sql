-- uses: site_scores
SELECT model_name, error_class,
       if(high = low, 0, least(floor((confidence - low) / (high - low) * 20), 19))::INT AS bin,
       low, high, count(*) AS n_persons
FROM (
    SELECT *, min(confidence) OVER same_class AS low, max(confidence) OVER same_class AS high
    FROM (SELECT *, if(predicted = 1, probability, 1 - probability) AS confidence FROM site_scores)
    WINDOW same_class AS (PARTITION BY model_name, error_class)
)
GROUP BY ALL
