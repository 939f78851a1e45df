SELECT *, rank() OVER (ORDER BY volume DESC) AS volume_rank
FROM {{city_rates}}
