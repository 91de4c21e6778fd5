"""DuckDB reference query used to test the price suggestion trial job."""

PRICING_EFFECT = """
WITH used AS (
    SELECT city, date_trunc('week', listing_date) AS week, is_booked,
           arm = 'new' AND listing_date >= rollout_date AS is_new,
           CASE WHEN isfinite(price) AND isfinite(suggested_price)
                THEN if(abs(price - suggested_price) < 1, 'followed', 'ignored') END AS own_stance
    FROM trial_listings JOIN trial_vehicles USING (vehicle_id)
    WHERE listing_date IS NOT NULL AND is_booked IN (0, 1)
      AND arm IN ('old', 'new') AND rollout_date IS NOT NULL AND city != ''),
stances(stance) AS (VALUES ('all'), ('followed'), ('ignored')),
strata AS (
    SELECT stance, count(*) FILTER (NOT is_new) AS m, count(*) FILTER (is_new) AS n, m * n / (m + n) AS weight,
           avg(is_booked) FILTER (NOT is_new) AS old_mean, avg(is_booked) FILTER (is_new) AS new_mean,
           count(*) FILTER (is_new AND own_stance = 'followed') / n AS adoption
    FROM stances JOIN used ON stance IN ('all', own_stance) GROUP BY stance, city, week HAVING m > 0 AND n > 0)
SELECT stance, count(m) AS strata, coalesce(sum(m), 0)::BIGINT AS old_listings,
       coalesce(sum(n), 0)::BIGINT AS new_listings, weighted_avg(old_mean, weight) AS old_rate,
       weighted_avg(new_mean, weight) AS new_rate, weighted_avg(adoption, weight) AS new_adoption,
       new_rate - old_rate AS effect, effect / nullif(new_adoption, 0) AS follower_effect
FROM stances LEFT JOIN strata USING (stance) GROUP BY stance"""
