-- uses: clean_lines
WITH counted AS (
    SELECT
        *,
        count(store_name) OVER (PARTITION BY store_month, store_name) AS name_lines,
        count(pincode) OVER (PARTITION BY store_month, pincode) AS pincode_lines,
        count(state) OVER (PARTITION BY store_month, state) AS state_lines,
        count(city) OVER (PARTITION BY store_month, city) AS city_lines
    FROM (SELECT *, (account_name, store_code, month_date) AS store_month FROM clean_lines)
    WHERE store_code IS NOT NULL AND month_date IS NOT NULL
), monthly AS (
    SELECT
        account_name, store_code, month_date,
        first(store_name ORDER BY name_lines DESC, store_name) AS store_name,
        first(pincode ORDER BY pincode_lines DESC, pincode) AS pincode,
        first(state ORDER BY state_lines DESC, state) AS state,
        first(city ORDER BY city_lines DESC, city) AS city
    FROM counted
    GROUP BY ALL
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY account_name, store_code ORDER BY month_date)
        - row_number() OVER (
            PARTITION BY account_name, store_code, store_name, pincode, state, city
            ORDER BY month_date
        ) AS island
    FROM monthly
)
SELECT
    account_name, store_code,
    (row_number() OVER store)::INT AS version_no,
    store_name, pincode, state, city,
    min(month_date) AS valid_from,
    lead(min(month_date)) OVER store AS valid_to,
    count(*) AS months_reported
FROM islands
GROUP BY account_name, store_code, store_name, pincode, state, city, island
WINDOW store AS (PARTITION BY account_name, store_code ORDER BY min(month_date))
