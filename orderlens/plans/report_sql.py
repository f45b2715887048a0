"""What reports return, stated as SQL over the cleaned tables.

Each query stands on its own (DuckDB reads it) and leaves figures unrounded. The tables
are ``orders``, ``customer_orders``, ``stores``, ``census`` and the raw tables.
"""

MEAN_EFFICIENCY = "avg(distance_km::DOUBLE / nullif(delivery_time_min, 0)::DOUBLE)"
SLOW = "count(*) FILTER (delivery_time_min > 30)"

# ---- cleaning, from the raw tables -----------------------------------------

#: City names are compared in lower case, as SQL has no title case.
CLEANED_ORDERS = """
WITH kept AS (SELECT * FROM order_feed
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1),
filled AS (
    SELECT order_id, coalesce(b.company, trim(k.company, ' ' || chr(9))) AS company,
           coalesce(lower(trim(city, ' ' || chr(9))), 'unknown') AS city,
           trunc(coalesce(customer_age, (SELECT median(customer_age) FROM kept)))::INT
               AS customer_age,
           round(coalesce(order_value, (SELECT median(order_value) FROM kept))
               ::DECIMAL(18, 6), 2) AS order_value,
           round(coalesce(delivery_time_min, (SELECT median(delivery_time_min) FROM kept))
               ::DECIMAL(18, 6), 2) AS delivery_time_min,
           round(coalesce(distance_km, (SELECT median(distance_km) FROM kept))
               ::DECIMAL(18, 6), 2) AS distance_km,
           trunc(coalesce(items_count, (SELECT median(items_count) FROM kept)))::INT
               AS items_count, product_category, payment_method,
           coalesce(customer_rating, (SELECT median(customer_rating) FROM kept))
               AS customer_rating,
           coalesce(lower(trim(discount_applied)) IN ('1', 'yes', 'true'), false)::INT
               AS is_discounted,
           coalesce(delivery_partner_rating, (SELECT median(delivery_partner_rating)
                                              FROM kept)) AS delivery_partner_rating
    FROM kept k LEFT JOIN brand_alias b ON b.raw_name = trim(k.company, ' ' || chr(9)))
SELECT *,
       CASE WHEN order_value <= 0 THEN NULL WHEN order_value <= 200 THEN 'Budget (<₹200)'
            WHEN order_value <= 500 THEN 'Mid (₹200-500)' WHEN order_value <= 1000
            THEN 'Premium (₹500-1k)' ELSE 'High-Value (>₹1k)' END AS order_value_bucket,
       CASE WHEN delivery_time_min <= 0 THEN NULL WHEN delivery_time_min <= 10
            THEN 'Express (<10 min)' WHEN delivery_time_min <= 20 THEN 'Fast (10-20 min)'
            WHEN delivery_time_min <= 30 THEN 'Standard (20-30 min)'
            ELSE 'Slow (>30 min)' END AS delivery_speed_bucket,
       CASE WHEN distance_km <= 0 THEN NULL WHEN distance_km <= 3 THEN 'Nearby (<3 km)'
            WHEN distance_km <= 7 THEN 'Short (3-7 km)' WHEN distance_km <= 12
            THEN 'Medium (7-12 km)' ELSE 'Long (>12 km)' END AS distance_bucket,
       coalesce(order_value::DOUBLE / nullif(distance_km, 0), 0) AS revenue_per_km,
       (order_value::DOUBLE > (SELECT quantile_cont(order_value::DOUBLE, 0.75)
                               FROM filled))::INT AS is_high_value
FROM filled"""

CLEANED_CUSTOMER_ORDERS = """
WITH kept AS (SELECT DISTINCT * EXCLUDE (order_datetime) FROM feedback_feed),
flagged AS (
    SELECT order_id, customer_id, coalesce(b.company, trim(platform, ' ' || chr(9))) AS company,
           coalesce(delivery_time_min, (SELECT median(delivery_time_min) FROM kept))
               AS delivery_time_min, product_category,
           coalesce(order_value, (SELECT median(order_value) FROM kept)) AS order_value,
           customer_feedback, coalesce(service_rating, (SELECT median(service_rating)
                                                        FROM kept)) AS service_rating,
           coalesce(lower(trim(delivery_delay)) = 'yes', false)::INT AS had_delay,
           coalesce(lower(trim(refund_requested)) = 'yes', false)::INT AS had_refund,
           CASE WHEN customer_id IS NOT NULL THEN count(*) OVER (PARTITION BY customer_id) END
               AS order_frequency
    FROM kept k LEFT JOIN brand_alias b ON b.raw_name = trim(k.platform, ' ' || chr(9)))
SELECT *, had_refund::DOUBLE AS refund_rate, (service_rating >= 4)::INT AS is_satisfied,
       coalesce(order_frequency <= 2 AND had_refund + had_delay > 0, false)::INT AS is_at_risk,
       CASE WHEN order_value <= 0 THEN NULL WHEN order_value <= 200 THEN 'Budget (<₹200)'
            WHEN order_value <= 500 THEN 'Mid (₹200-500)' WHEN order_value <= 1000
            THEN 'Premium (₹500-1k)' ELSE 'High-Value (>₹1k)' END AS order_value_bucket
FROM flagged"""

#: District names are compared in lower case.
CLEANED_CENSUS = """
SELECT state AS state_code, district AS district_code, lower(trim(name)) AS district_name,
       tot_p AS urban_population, no_hh AS households, p_lit AS literate_pop,
       p_ill AS illiterate_pop, tot_work_p AS total_workers, main_ot_p AS service_workers,
       non_work_p AS non_workers, 100.0 * p_lit / nullif(tot_p, 0) AS literacy_rate,
       tot_p / nullif(no_hh, 0) AS avg_household_size
FROM census_raw WHERE level = 'DISTRICT' AND tru = 'Urban' AND tot_p IS NOT NULL
    AND no_hh IS NOT NULL"""

#: Each store's place is the nearest of all on a sphere.
CLEANED_STORES = """
WITH points AS (SELECT 'Zipcart' AS company, id, 'Zipcart-' || id AS store_name, lat, lng
                FROM store_feed_a UNION ALL
                SELECT 'Dashly Mart', id, locality, lat, lng FROM store_feed_b),
near AS (
    SELECT company, id, store_name, p.lat, p.lng,
           arg_min(place, (distance, place_id)) AS raw_city,
           arg_min(admin1, (distance, place_id)) AS state
    FROM (SELECT p.*, g.place, g.admin1, g.place_id,
                 pow(sin(radians(g.lat - p.lat) / 2), 2) + cos(radians(p.lat))
                     * cos(radians(g.lat)) * pow(sin(radians(g.lng - p.lng) / 2), 2)
                     AS distance
          FROM points p CROSS JOIN gazetteer g) p
    GROUP BY ALL),
every AS (SELECT company, id, store_name, lat, lng, raw_city, state FROM near UNION ALL
          SELECT 'Quikbee', id, name, lat, lng, city, state FROM store_feed_c
          WHERE city IS DISTINCT FROM 'Test City')
SELECT id AS store_id, store_name, company, coalesce(a.city, trim(raw_city, ' ' || chr(9)),
           'Unknown') AS city, state, lat, lng
FROM every LEFT JOIN city_alias a ON a.alias = trim(raw_city, ' ' || chr(9))
WHERE lat BETWEEN 6 AND 37 AND lng BETWEEN 68 AND 98"""

# ---- executive -------------------------------------------------------------

REVENUE_AOV = """
SELECT company, count(*) AS total_orders, sum(order_value) / 1e6 AS revenue_millions,
       avg(order_value) AS avg_order_value, quantile_cont(order_value::DOUBLE, 0.5)
           AS median_order_value, sum(is_discounted) AS discounted_orders,
       100.0 * sum(is_discounted) / count(*) AS discount_rate_pct
FROM orders GROUP BY company"""

CITY_REVENUE = """
SELECT company, city, count(*) AS total_orders, sum(order_value) / 1e6 AS revenue_millions,
       avg(order_value) AS avg_order_value, avg(delivery_time_min) AS avg_delivery_min,
       avg(customer_rating) AS avg_rating,
       rank() OVER (PARTITION BY company ORDER BY sum(order_value) DESC) AS city_rank
FROM orders WHERE city <> 'Unknown' GROUP BY company, city"""

VALUE_TIER_MIX = """
SELECT company, order_value_bucket, count(*) AS orders,
       avg(order_value) AS avg_order_value_in_bucket,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY company) AS pct_of_company
FROM orders WHERE order_value_bucket IS NOT NULL GROUP BY company, order_value_bucket"""

RATING_KPIS = """
SELECT company, count(*) AS total_orders, avg(customer_rating) AS avg_customer_rating,
       avg(delivery_partner_rating) AS avg_partner_rating,
       count(*) FILTER (customer_rating >= 4) AS high_rated_orders,
       100.0 * count(*) FILTER (customer_rating >= 4) / count(*) AS high_rating_pct
FROM orders GROUP BY company"""

EXECUTIVE_SCORECARD = """
SELECT company, count(*) AS total_orders, sum(order_value) / 1e6 AS revenue_m,
       avg(order_value) AS aov, avg(delivery_time_min) AS avg_delivery_min,
       avg(customer_rating) AS avg_rating, 100 * avg(is_discounted) AS discount_pct,
       100.0 * count(*) / sum(count(*)) OVER () AS market_share_pct,
       100.0 * count(*) FILTER (customer_rating >= 4) / count(*) AS satisfaction_pct
FROM orders GROUP BY company"""

DISCOUNT_AOV_UPLIFT = """
SELECT company, 100 * avg(is_discounted) AS discount_rate_pct,
       avg(order_value) FILTER (is_discounted = 1) AS avg_discounted_aov,
       avg(order_value) FILTER (is_discounted = 0) AS avg_full_price_aov,
       avg(order_value) FILTER (is_discounted = 1)
           - avg(order_value) FILTER (is_discounted = 0) AS aov_uplift
FROM orders GROUP BY company"""

HOT_CITY_SHARE = """
SELECT city, count(*) AS orders, sum(order_value)::DOUBLE AS revenue,
       100.0 * count(*) / sum(count(*)) OVER () AS order_share_pct,
       100 * sum(order_value) / sum(sum(order_value)) OVER () AS revenue_share_pct,
       rank() OVER (ORDER BY count(*) DESC) AS city_rank
FROM orders GROUP BY city"""

# ---- delivery --------------------------------------------------------------

DERIVED_COVERAGE = """
SELECT count(*) AS total_orders, count(delivery_speed_bucket) AS has_speed_bucket,
       count(distance_bucket) AS has_dist_bucket, count(revenue_per_km) AS has_rev_per_km
FROM orders"""

DELIVERY_EFFICIENCY = f"""
SELECT company, count(*) AS total_orders, avg(delivery_time_min) AS avg_delivery_min,
       quantile_cont(delivery_time_min::DOUBLE, 0.5) AS p50_delivery_min,
       quantile_cont(delivery_time_min::DOUBLE, 0.9) AS p90_delivery_min,
       avg(distance_km) AS avg_distance_km, {MEAN_EFFICIENCY} AS avg_efficiency_ratio,
       {SLOW} AS slow_orders, 100.0 * {SLOW} / count(*) AS slow_order_pct
FROM orders GROUP BY company"""

CITY_DELIVERY_HEATMAP = f"""
SELECT company, city, count(*) AS total_orders, avg(delivery_time_min) AS avg_delivery_min,
       quantile_cont(delivery_time_min::DOUBLE, 0.9) AS p90_delivery_min,
       {MEAN_EFFICIENCY} AS avg_efficiency_ratio, {SLOW} AS slow_orders,
       100.0 * {SLOW} / count(*) AS slow_order_pct
FROM orders WHERE city <> 'Unknown' GROUP BY company, city"""

SPEED_BUCKET_MIX = """
SELECT company, delivery_speed_bucket, count(*) AS orders,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY company) AS pct_of_company
FROM orders WHERE delivery_speed_bucket IS NOT NULL GROUP BY company, delivery_speed_bucket"""

PARTNER_TIER_PERFORMANCE = f"""
SELECT company, CASE WHEN delivery_partner_rating >= 4.5 THEN '1. Elite (4.5+)'
                     WHEN delivery_partner_rating >= 4 THEN '2. Good (4.0-4.5)'
                     WHEN delivery_partner_rating >= 3 THEN '3. Average (3.0-4.0)'
                     ELSE '4. Poor (<3.0)' END AS partner_tier,
       count(*) AS orders, avg(delivery_time_min) AS avg_delivery_min,
       {MEAN_EFFICIENCY} AS avg_efficiency_ratio, avg(customer_rating) AS avg_customer_rating
FROM orders GROUP BY ALL"""

DISTANCE_VS_TIME = f"""
SELECT company, distance_bucket, count(*) AS orders,
       avg(delivery_time_min) AS avg_delivery_min, avg(distance_km) AS avg_distance_km,
       {MEAN_EFFICIENCY} AS avg_efficiency_ratio
FROM orders WHERE distance_bucket IS NOT NULL GROUP BY company, distance_bucket"""

# ---- category --------------------------------------------------------------

CATEGORY_SUMMARY = """
SELECT product_category, count(*) AS total_orders, sum(order_value) / 1e6 AS revenue_millions,
       avg(order_value) AS avg_order_value, avg(customer_rating) AS avg_rating,
       100 * avg(is_discounted) AS discount_rate_pct, avg(items_count) AS avg_items,
       count(*) FILTER (items_count IS NULL) AS null_items
FROM orders GROUP BY product_category"""

CATEGORY_COMPANY_SHARE = """
SELECT product_category, company, count(*) AS total_orders,
       sum(order_value) / 1e6 AS revenue_millions, avg(order_value) AS avg_order_value,
       avg(customer_rating) AS avg_rating, 100 * avg(is_discounted) AS discount_rate_pct,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY product_category)
           AS share_within_category
FROM orders GROUP BY product_category, company"""

DISCOUNT_DEPENDENCY = """
SELECT product_category, count(*) AS total_orders,
       100 * avg(is_discounted) AS discount_rate_pct,
       avg(order_value) FILTER (is_discounted = 1) AS disc_aov,
       avg(order_value) FILTER (is_discounted = 0) AS full_aov,
       100 * (disc_aov - full_aov) / nullif(full_aov, 0) AS discount_lift_pct
FROM orders GROUP BY product_category"""

CATEGORY_COMPANY_RATINGS = """
SELECT product_category, company, count(*) AS orders,
       avg(customer_rating) AS avg_customer_rating,
       avg(delivery_partner_rating) AS avg_partner_rating,
       count(*) FILTER (customer_rating >= 4) AS high_rated_orders,
       100.0 * count(*) FILTER (customer_rating >= 4) / count(*) AS high_rating_pct
FROM orders GROUP BY product_category, company"""

BASKET_SIZE_MIX = """
SELECT product_category, company, CASE WHEN items_count = 1 THEN '1 item'
           WHEN items_count <= 3 THEN '2-3 items' WHEN items_count <= 5 THEN '4-5 items'
           ELSE '6+ items' END AS basket_size_bucket,
       count(*) AS orders, avg(order_value) AS avg_order_value, avg(items_count) AS avg_items
FROM orders WHERE product_category IS NOT NULL AND items_count IS NOT NULL GROUP BY ALL"""

CATEGORY_SCORECARD = """
WITH per AS (
    SELECT product_category, count(*) AS total_orders, sum(order_value) AS revenue,
           avg(order_value) AS avg_order_value, avg(customer_rating) AS avg_rating,
           100 * avg(is_discounted) AS discount_rate_pct, avg(items_count) AS avg_basket_size,
           avg(order_value) FILTER (is_discounted = 1) AS disc,
           avg(order_value) FILTER (is_discounted = 0) AS full_price
    FROM orders GROUP BY product_category)
SELECT product_category, total_orders, revenue / 1e6 AS revenue_millions, avg_order_value,
       avg_rating, discount_rate_pct, avg_basket_size,
       100 * (disc - full_price) / nullif(full_price, 0) AS discount_lift_pct,
       CASE WHEN avg_rating >= 3.5 AND revenue >= avg(revenue) OVER () THEN 'Star'
            WHEN avg_rating < 3.2 THEN 'Needs Attention' ELSE 'Average' END AS status
FROM per"""

CATEGORY_COMPANY_VIEW = """
SELECT o.*, coalesce(c.cust_records, 0) AS cust_records,
       coalesce(c.refund_rate_pct, 0) AS refund_rate_pct,
       coalesce(c.avg_service_rating, 0) AS avg_service_rating
FROM (SELECT company, product_category, count(*) AS orders,
             sum(order_value)::DOUBLE AS revenue, avg(customer_rating) AS avg_customer_rating
      FROM orders GROUP BY ALL) o
LEFT JOIN (SELECT company, product_category, count(*) AS cust_records,
                  100 * avg(refund_rate) AS refund_rate_pct,
                  avg(service_rating) AS avg_service_rating
           FROM customer_orders GROUP BY ALL) c USING (company, product_category)"""

# ---- retention -------------------------------------------------------------

RETENTION_OVERVIEW = """
SELECT company, count(*) AS total_records, avg(service_rating) AS avg_rating,
       sum(had_refund) AS total_refunds, sum(had_delay) AS total_delays,
       count(*) FILTER (order_frequency > 1) AS repeat_customers,
       100.0 * count(*) FILTER (order_frequency > 1) / count(*) AS repeat_rate_pct,
       avg(order_frequency) AS avg_order_frequency
FROM customer_orders GROUP BY company"""

CUSTOMER_SEGMENTS = """
SELECT company, CASE WHEN order_frequency >= 5 AND service_rating >= 4 THEN 'Champions'
                     WHEN order_frequency >= 3 AND service_rating >= 3 THEN 'Loyals'
                     WHEN order_frequency >= 2 AND service_rating < 3 THEN 'At-Risk'
                     ELSE 'Occasional' END AS segment,
       count(*) AS customers, avg(order_frequency) AS avg_frequency,
       avg(service_rating) AS avg_rating,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY company) AS pct_of_company
FROM customer_orders GROUP BY company, segment"""

REFUND_IMPACT = """
SELECT company, had_refund, count(*) AS customers, avg(order_frequency)
       AS avg_order_frequency, avg(service_rating) AS avg_service_rating,
       avg(order_value) AS avg_order_value
FROM customer_orders GROUP BY company, had_refund"""

DELAY_IMPACT = """
SELECT company, had_delay, count(*) AS customers, avg(order_frequency)
       AS avg_order_frequency, avg(service_rating) AS avg_service_rating
FROM customer_orders GROUP BY company, had_delay"""

RATING_DISTRIBUTION = """
SELECT company, service_rating AS rating, count(*) AS customers,
       avg(order_frequency) AS avg_order_frequency,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY company) AS pct_of_company
FROM customer_orders GROUP BY company, service_rating"""

AT_RISK_TRIGGERS = """
SELECT company, count(*) AS total_customers, sum(is_at_risk) AS at_risk_customers,
       100 * avg(is_at_risk) AS at_risk_rate_pct,
       count(*) FILTER (is_at_risk = 1 AND had_refund = 1) AS at_risk_from_refund,
       count(*) FILTER (is_at_risk = 1 AND had_delay = 1) AS at_risk_from_delay
FROM customer_orders GROUP BY company"""

CATEGORY_REFUND_RATE = """
SELECT product_category, count(*) AS records, 100 * avg(refund_rate) AS avg_refund_rate_pct,
       avg(service_rating) AS avg_service_rating, avg(order_frequency)
       AS avg_order_frequency, sum(had_refund) AS total_refunds
FROM customer_orders GROUP BY product_category"""

EXPERIENCE_MATRIX = """
SELECT CASE WHEN had_refund + had_delay = 2 THEN '4. Both' WHEN had_refund = 1 THEN
           '3. Refund Only' WHEN had_delay = 1 THEN '2. Delay Only' ELSE '1. Neither' END
           AS experience_type,
       count(*) AS customers, avg(order_frequency) AS avg_order_frequency,
       avg(service_rating) AS avg_service_rating, avg(order_value) AS avg_order_value
FROM customer_orders GROUP BY ALL"""

RETENTION_DISTINCT_CUSTOMERS = """
SELECT company, had_refund, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       (SELECT count(DISTINCT a.customer_id) FROM customer_orders a
        WHERE a.company IS NOT DISTINCT FROM c.company) AS customers_any
FROM customer_orders c GROUP BY company, had_refund"""

FEEDBACK_REFUND_WORDS = r"""
WITH told AS (SELECT * FROM customer_orders WHERE customer_feedback IS NOT NULL),
usual AS (SELECT company, 100 * avg(had_refund) AS rate FROM told GROUP BY company),
words AS (
    SELECT DISTINCT order_id, company, had_refund, lower(unnest(regexp_extract_all(
        customer_feedback, '[\p{L}\p{M}\p{N}]+'))) AS word FROM told)
SELECT company, word, count(*) AS orders, sum(had_refund) AS refunds,
       100 * avg(had_refund) AS refund_rate_pct,
       100 * avg(had_refund) / nullif(any_value(rate), 0) AS lift
FROM words JOIN usual USING (company) GROUP BY company, word"""

# ---- unit economics --------------------------------------------------------

REVENUE_BASELINE = """
SELECT company, count(*) AS total_orders, sum(order_value) / 1e6 AS total_revenue_m,
       avg(order_value) AS avg_order_value, avg(distance_km) AS avg_distance_km,
       100 * avg(is_discounted) AS discount_rate_pct,
       avg(order_value) FILTER (is_discounted = 1) AS disc_aov,
       avg(order_value) FILTER (is_discounted = 0) AS full_aov,
       sum(distance_km) AS total_distance_km
FROM orders GROUP BY company"""

VALUE_TIER_PROFILE = """
SELECT company, order_value_bucket, count(*) AS orders,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY company) AS pct_of_company,
       avg(order_value) AS avg_order_value, avg(distance_km) AS avg_distance_km,
       100 * avg(is_discounted) AS discount_rate_pct
FROM orders WHERE order_value_bucket IS NOT NULL GROUP BY company, order_value_bucket"""

DISCOUNT_PROFILE = """
SELECT company, is_discounted, count(*) AS orders,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY company) AS pct_of_company,
       avg(order_value) AS avg_order_value, avg(distance_km) AS avg_distance_km,
       sum(order_value) / 1e6 AS revenue_millions
FROM orders GROUP BY company, is_discounted"""

COMPANY_CATEGORY_REVENUE = """
SELECT company, product_category, count(*) AS orders, sum(order_value) / 1e6
       AS revenue_millions, avg(order_value) AS avg_order_value,
       avg(distance_km) AS avg_distance_km, 100 * avg(is_discounted) AS discount_rate_pct,
       avg(order_value) FILTER (is_discounted = 1) AS disc_aov,
       avg(order_value) FILTER (is_discounted = 0) AS full_aov
FROM orders WHERE product_category IS NOT NULL GROUP BY company, product_category"""

ORDER_MARGINS = """
SELECT order_id, company, order_value::DOUBLE AS order_value,
       distance_km * 32.0 AS delivery_cost, order_value * 0.18 AS ops_cost,
       order_value * 0.15 * is_discounted AS discount_cost
FROM orders"""

BREAKEVEN_GAP = """
SELECT company, avg(order_value) AS current_aov,
       32 * avg(distance_km) / (0.82 - 0.15 * avg(is_discounted)) AS breakeven_aov,
       current_aov - breakeven_aov AS aov_gap, avg(distance_km) AS avg_distance_km,
       100 * avg(is_discounted) AS discount_rate_pct,
       CASE WHEN aov_gap > 0 THEN 'Yes' ELSE 'No' END AS is_profitable
FROM orders GROUP BY company"""

BASKET_BREAKEVEN = """
WITH banded AS (
    SELECT *, CASE WHEN items_count < 1 THEN NULL
                   WHEN items_count <= 2 THEN 'Small (1-2 items)'
                   WHEN items_count <= 5 THEN 'Medium (3-5 items)'
                   WHEN items_count <= 10 THEN 'Large (6-10 items)'
                   WHEN items_count > 10 THEN 'Bulk (10+ items)' END AS band
    FROM orders),
both_levels AS (SELECT * FROM banded UNION ALL SELECT * REPLACE ('All' AS band) FROM banded)
SELECT company, band AS basket_size_bucket, count(*) AS orders,
       100.0 * count(*) / (SELECT count(*) FROM orders o
                           WHERE o.company IS NOT DISTINCT FROM b.company) AS pct_of_company,
       avg(order_value) AS current_aov,
       32 * avg(distance_km) / (0.82 - 0.15 * avg(is_discounted)) AS breakeven_aov,
       current_aov - breakeven_aov AS aov_gap,
       CASE WHEN aov_gap > 0 THEN 'Yes' ELSE 'No' END AS is_profitable
FROM both_levels b GROUP BY company, band"""

# ---- customers of the order feed -------------------------------------------

LINKED = """
WITH linked AS (
    SELECT o.*, c.customer_id, c.ordered_on,
           order_value * (0.82 - 0.15 * is_discounted) - 32 * distance_km AS margin
    FROM orders o JOIN (SELECT DISTINCT * FROM order_customers) c USING (order_id)
    WHERE c.customer_id IS NOT NULL)"""

CUSTOMER_VALUE = LINKED + """
SELECT customer_id, min(ordered_on) AS first_order_on, max(ordered_on) AS last_order_on,
       count(*) AS orders, count(DISTINCT company) AS companies,
       (SELECT company FROM linked m WHERE m.customer_id = l.customer_id
            AND company IS NOT NULL GROUP BY company
        ORDER BY count(*) DESC, sum(order_value) DESC, company LIMIT 1) AS main_company,
       sum(order_value)::DOUBLE AS revenue, sum(margin)::DOUBLE AS gross_margin
FROM linked l GROUP BY customer_id"""

COHORT_RETENTION = LINKED + """
, placed AS (
    SELECT *, date_trunc('month', min(ordered_on) OVER (PARTITION BY company, customer_id))
        ::DATE AS cohort_month FROM linked),
cohorts AS (SELECT company, cohort_month, count(DISTINCT customer_id) AS cohort_customers
            FROM placed GROUP BY ALL)
SELECT p.company, p.cohort_month, date_diff('month', p.cohort_month, ordered_on)
       AS months_since, any_value(cohort_customers) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       100.0 * active_customers / any_value(cohort_customers) AS retention_pct,
       count(*) AS orders, sum(order_value)::DOUBLE AS revenue
FROM placed p JOIN cohorts c ON p.company IS NOT DISTINCT FROM c.company
    AND p.cohort_month = c.cohort_month GROUP BY ALL"""

COMPANY_SWITCHING = LINKED + """
, moves AS (
    SELECT customer_id, company AS from_company, ordered_on, lead(company) OVER w AS to_company,
           lead(ordered_on) OVER w AS next_on, lead(order_value) OVER w AS next_value
    FROM linked WHERE company IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY ordered_on, order_id))
SELECT from_company, to_company, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_company) AS share_of_from_pct,
       avg(next_on - ordered_on) AS avg_days_between, sum(next_value)::DOUBLE AS revenue_moved
FROM moves WHERE to_company IS NOT NULL GROUP BY from_company, to_company"""

RETURN_AFTER_EXPERIENCE = LINKED + """
, judged AS (
    SELECT *, coalesce(delivery_time_min > 30, false) AS late,
           coalesce(customer_rating < 3, false) AS low FROM linked)
SELECT company, product_category,
       CASE WHEN late AND low THEN '4. Both' WHEN low THEN '3. Low-Rated Only'
            WHEN late THEN '2. Slow Only' ELSE '1. Neither' END AS experience_type,
       count(*) AS orders,
       100 * avg(EXISTS (SELECT 1 FROM linked l WHERE l.customer_id = j.customer_id
           AND l.ordered_on - j.ordered_on BETWEEN 1 AND 30)::INT) AS returned_any_pct,
       100 * avg(EXISTS (SELECT 1 FROM linked l WHERE l.customer_id = j.customer_id
           AND l.company IS NOT DISTINCT FROM j.company
           AND l.ordered_on - j.ordered_on BETWEEN 1 AND 30)::INT) AS returned_same_pct
FROM judged j WHERE ordered_on <= (SELECT max(ordered_on) FROM linked) - 30 GROUP BY ALL"""

DISCOUNT_PAYBACK = LINKED + """
, numbered AS (
    SELECT *, row_number() OVER w AS nth, first(ordered_on) OVER w AS first_on,
           first(is_discounted) OVER w AS first_discounted
    FROM linked WINDOW w AS (PARTITION BY company, customer_id ORDER BY ordered_on, order_id)),
per_customer AS (
    SELECT company, customer_id, first_discounted, count(*) - 1 AS later,
           sum(margin) FILTER (nth = 1) AS first_margin,
           coalesce(sum(margin) FILTER (nth > 1), 0) AS later_margin
    FROM numbered WHERE ordered_on - first_on <= 60
        AND first_on <= (SELECT max(ordered_on) FROM linked) - 60 GROUP BY ALL)
SELECT company, first_discounted, count(*) AS customers,
       100.0 * count(*) FILTER (later > 0) / count(*) AS returned_pct,
       avg(first_margin) AS first_margin, avg(later) AS later_orders,
       avg(later_margin) AS later_margin, avg(first_margin + later_margin) AS total_margin
FROM per_customer GROUP BY company, first_discounted"""

COMPANY_DAILY_TREND = """
WITH dated AS (SELECT o.*, ordered_on FROM orders o
               JOIN (SELECT DISTINCT * FROM order_customers) USING (order_id)),
days AS (SELECT unnest(generate_series(min(ordered_on), max(ordered_on), INTERVAL 1 DAY))::DATE
             AS order_date FROM dated),
cells AS (SELECT * FROM (SELECT DISTINCT company FROM dated) CROSS JOIN days),
counted AS (
    SELECT c.company, c.order_date, count(order_id) AS orders,
           coalesce(sum(order_value), 0)::DOUBLE AS revenue,
           count(*) FILTER (delivery_time_min > 30) AS slow
    FROM cells c LEFT JOIN dated d ON d.company IS NOT DISTINCT FROM c.company
        AND d.ordered_on = c.order_date GROUP BY ALL),
weekly AS (
    SELECT *, CASE WHEN count(*) OVER w = 7 THEN sum(orders) OVER w END AS orders_7d,
           sum(slow) OVER w AS slow_7d
    FROM counted WINDOW w AS (PARTITION BY company ORDER BY order_date
                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT company, order_date, orders, revenue, orders_7d,
       100.0 * slow_7d / nullif(orders_7d, 0) AS slow_pct_7d,
       100 * (orders_7d / nullif(lag(orders_7d, 7) OVER (PARTITION BY company
                                                         ORDER BY order_date), 0) - 1)
           AS change_pct
FROM weekly"""

# ---- stores and expansion --------------------------------------------------

STORE_COUNTS = """
SELECT company, count(*) AS total_stores, count(DISTINCT city) AS cities_covered
FROM stores WHERE city <> 'Unknown' GROUP BY company"""

CITY_STORE_PIVOT = """
SELECT city, count(*) FILTER (company = 'Zipcart') AS zipcart,
       count(*) FILTER (company = 'Dashly Mart') AS dashly_mart,
       count(*) FILTER (company = 'Quikbee') AS quikbee, count(*) AS total_stores
FROM stores WHERE city <> 'Unknown' GROUP BY city"""

CITY_STORE_RANK = """
SELECT company, city, count(*) AS stores,
       rank() OVER (PARTITION BY company ORDER BY count(*) DESC) AS city_rank
FROM stores WHERE city <> 'Unknown' GROUP BY company, city HAVING count(*) >= 3"""

STATE_COVERAGE = """
SELECT state, count(*) FILTER (company = 'Zipcart') AS zipcart,
       count(*) FILTER (company = 'Dashly Mart') AS dashly_mart,
       count(*) FILTER (company = 'Quikbee') AS quikbee, count(*) AS total_stores,
       count(DISTINCT city) AS cities_covered
FROM stores WHERE state NOT IN ('', 'Unknown') GROUP BY state"""

METRO_SHARE = """
SELECT company, count(*) AS metro_stores,
       100.0 * count(*) / sum(count(*)) OVER () AS metro_share_pct
FROM stores WHERE city = (SELECT city FROM stores WHERE city <> 'Unknown' GROUP BY city
                          ORDER BY count(*) DESC, city LIMIT 1) GROUP BY company"""

DENSITY_CENSUS = f"""
WITH density AS ({CITY_STORE_PIVOT}),
keyed AS (SELECT d.*, coalesce(o.district_key, upper(trim(d.city))) AS district_key
          FROM density d LEFT JOIN district_override o ON o.city_key = upper(trim(d.city))),
joined AS (SELECT k.*, state_code, district_code, urban_population, households,
                  literacy_rate, avg_household_size
           FROM keyed k LEFT JOIN census c ON upper(trim(c.district_name)) = k.district_key)
"""

CENSUS_DENSITY_JOIN = DENSITY_CENSUS + "SELECT * FROM joined"

WHITESPACE_CITIES = DENSITY_CENSUS + """
SELECT city, state_code, district_code, (zipcart = 0)::INT AS zipcart_absent,
       (dashly_mart = 0)::INT AS dashly_mart_absent, (quikbee = 0)::INT AS quikbee_absent,
       0 AS all_absent,
       (zipcart > 0)::INT + (dashly_mart > 0)::INT + (quikbee > 0)::INT AS companies_present
FROM joined"""

TOTAL_MARKET_OPPORTUNITY = DENSITY_CENSUS + """
SELECT city, state_code, district_code, total_stores,
       coalesce(households * literacy_rate::DOUBLE / 100 / (total_stores + 1), 0)
           AS opportunity_score,
       urban_population * literacy_rate::DOUBLE / 100 AS population_literacy
FROM joined"""

METRO_DENSITY = DENSITY_CENSUS + """
SELECT city, state_code, district_code, households,
       zipcart * 1e6 / households AS zipcart_per_million_hh,
       dashly_mart * 1e6 / households AS dashly_mart_per_million_hh,
       quikbee * 1e6 / households AS quikbee_per_million_hh
FROM joined WHERE households > 200000"""

CITY_DEMAND_SUPPLY = """
WITH both_sides AS (
    SELECT company, upper(trim(city)) AS city_key, 1 AS placed, order_value, 0 AS store
    FROM orders UNION ALL SELECT company, upper(trim(city)), 0, 0, 1 FROM stores),
counted AS (SELECT company, city_key, sum(placed) AS orders, sum(order_value)::DOUBLE AS revenue,
                   sum(store) AS stores
            FROM both_sides WHERE city_key <> 'UNKNOWN' GROUP BY company, city_key),
peopled AS (
    SELECT c.*, (SELECT max(urban_population) FROM census WHERE upper(trim(district_name))
                     = coalesce(o.district_key, c.city_key)) AS urban_population
    FROM counted c LEFT JOIN district_override o USING (city_key))
SELECT *, orders / nullif(stores, 0) AS orders_per_store,
       stores / (nullif(urban_population, 0) / 1e6) AS stores_per_million_people
FROM peopled"""

RFM_SCORES = LINKED + """
, customers AS (SELECT customer_id, max(ordered_on) AS last_on, count(*) AS orders,
                       sum(order_value)::DOUBLE AS revenue FROM linked GROUP BY customer_id)
SELECT customer_id, date_diff('day', last_on, (SELECT max(ordered_on) FROM linked))::INT
       AS recency_days, orders, revenue,
       1 + (5 * (rank() OVER (ORDER BY last_on) - 1)) // count(*) OVER () AS r_score,
       1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS f_score,
       1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS m_score
FROM customers"""
