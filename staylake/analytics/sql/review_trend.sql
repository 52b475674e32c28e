WITH placed AS (
    SELECT neighbourhood, date_trunc('month', review_date)::DATE AS month
    FROM fct_reviews
    LEFT JOIN current_neighbourhoods USING (listing_id)
    WHERE review_date BETWEEN DATE '2010-01-01' AND DATE '2027-12-09'
), series AS (
    SELECT neighbourhood, min(month) AS first_month,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM placed
    GROUP BY neighbourhood
)
SELECT series.neighbourhood, month_start, count(*) FILTER (month = month_start) AS reviews,
       count(*) FILTER (date_diff('month', month, month_start) BETWEEN 0 AND 11) AS trailing_12_months,
       if(date_diff('month', first_month, month_start) < 12, NULL,
          count(*) FILTER (date_diff('month', month, month_start) = 12)) AS year_before
FROM series
JOIN placed ON placed.neighbourhood IS NOT DISTINCT FROM series.neighbourhood
GROUP BY series.neighbourhood, month_start, first_month
