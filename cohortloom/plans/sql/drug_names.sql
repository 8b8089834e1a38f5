SELECT rxcui, string_agg(name, '_' ORDER BY place) AS ingredient
FROM (SELECT rxcui, unnest(ingredients) AS name, generate_subscripts(ingredients, 1) AS place FROM rx_ingredient)
WHERE name IS NOT NULL
GROUP BY rxcui
