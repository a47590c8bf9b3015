"""DuckDB reference SQL for the cost queries, run against views named after the tables."""

from kioskledger.plans.ledgers_sql import DATED_REGISTRY, LEDGER, payable_sql, total

AMOUNT_AGGREGATES = f"{total('earned')} AS earned, {total('payable')} AS payable"

PAYABLE_BREAKDOWN = f"""
SELECT *, CAST(payable - lag(payable) OVER (PARTITION BY machine_code, location ORDER BY month)
               AS DECIMAL(18, 2)) AS payable_change
FROM (
    SELECT machine_code, location, month, {total("earned")} AS earned,
           {total("if(paid, payable - earned, 0)")} AS top_up,
           {total("if(paid, 0, earned)")} AS forfeited, {total("payable")} AS payable,
           count(*) FILTER (paid AND payable > earned) AS topped_up_days,
           count(*) FILTER (NOT paid) AS inactive_days
    FROM ({LEDGER})
    GROUP BY machine_code, location, month
)
"""

SETTLEMENT_CUBE = f"""
SELECT coalesce(strftime(month, '%Y-%m'), 'all') AS period,
       coalesce(day_class, 'all') AS day_status, coalesce(status, 'all') AS machine_status,
       count(*) AS machine_days, count(DISTINCT (machine_code, location)) AS machines, {AMOUNT_AGGREGATES}
FROM (
    SELECT *, day_status AS day_class, coalesce(machine_status, 'unregistered') AS status
    FROM ({LEDGER})
)
GROUP BY CUBE (month, day_class, status)
HAVING count(*) > 0
"""

RUNNING_PAYABLE = f"""
SELECT machine_code, location, day, payable,
       CAST(sum(payable) OVER (PARTITION BY machine_code, location, month ORDER BY day)
            AS DECIMAL(18, 2)) AS month_to_date,
       CAST(sum(earned) OVER recent AS DOUBLE) / count(*) OVER recent AS earned_week_mean
FROM ({LEDGER})
WINDOW recent AS (PARTITION BY machine_code, location ORDER BY day ROWS 6 PRECEDING)
"""

FORFEITED_EARNINGS = f"""
SELECT machine_code, location,
       CASE WHEN (deploy_date <= last_date) IS NOT TRUE THEN 'never_deployed'
            WHEN day < deploy_date THEN 'before_deployment'
            ELSE 'after_removal' END AS reason,
       count(*) AS days, CAST(sum(prints) AS BIGINT) AS prints,
       min(day) AS first_day, max(day) AS last_day, {total("earned")} AS forfeited
FROM ({LEDGER})
WHERE NOT paid AND prints > 0
GROUP BY ALL
"""

ROLLOUT_COHORTS = f"""
SELECT CAST(date_trunc('month', deploy_date) AS DATE) AS cohort,
       CAST((day - deploy_date) // 7 AS INTEGER) AS week_no,
       count(DISTINCT (machine_code, location)) AS machines, count(*) AS machine_days, {AMOUNT_AGGREGATES},
       count(*) FILTER (earned >= 400) / count(*) AS covered_share
FROM ({LEDGER})
WHERE machine_status = 'active' AND day_status = 'working'
GROUP BY cohort, week_no
"""

MINIMUM_COST_CURVE = f"""
SELECT month, CAST(minimum AS DECIMAL(18, 2)) AS daily_minimum,
       count(*) FILTER (guaranteed AND earned < minimum) AS topped_up_days,
       {total("if(guaranteed AND earned < minimum, minimum - earned, 0)")} AS top_up,
       {total(payable_sql("earned", "minimum"))} AS payable
FROM (SELECT *, unnest(range(0, 1001, 25)) AS minimum FROM ({LEDGER}))
GROUP BY month, minimum
"""

# Brute-force search in one-cent steps: each step adds one cent per guaranteed day below the minimum.
AFFORDABLE_MINIMUM = f"""
WITH ledger AS ({LEDGER}), months AS (
    SELECT month, CAST(floor(sum(payable) * 90) * 0.01 AS DECIMAL(18, 2)) AS budget,
           sum({payable_sql("earned", "0")}) AS cost_at_zero
    FROM ledger GROUP BY month
), joining AS (
    SELECT month, CAST(greatest(earned, 0) * 100 AS BIGINT) + 1 AS cents, count(*) AS days
    FROM ledger WHERE guaranteed GROUP BY ALL
), slopes AS (
    SELECT *, sum(coalesce(days, 0)) OVER (PARTITION BY month ORDER BY cents) AS days_below
    FROM (SELECT *, unnest(range(0, 40001)) AS cents FROM months)
    LEFT JOIN joining USING (month, cents)
), costs AS (
    SELECT *, cost_at_zero + 0.01 * sum(days_below) OVER (PARTITION BY month ORDER BY cents) AS cost
    FROM slopes
)
SELECT month, budget,
       CAST(max(cents) FILTER (cost <= budget) * 0.01 AS DECIMAL(18, 2)) AS daily_minimum,
       CAST(max(cost) FILTER (cost <= budget) AS DECIMAL(18, 2)) AS payable
FROM costs
GROUP BY month, budget
"""

TOP_SUBSIDISED_MACHINES = f"""
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY top_up DESC, machine_code, location)
            AS INTEGER) AS place,
       machine_code, location, top_up,
       CAST(top_up AS DOUBLE) / CAST(sum(top_up) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM ({PAYABLE_BREAKDOWN})
WHERE top_up > 0
QUALIFY place <= 10
"""

DOUBLE_MINIMUM_DAYS = f"""
SELECT shared_by, shared_value, day, count(*) AS machines, {AMOUNT_AGGREGATES},
       CAST(sum(payable) - greatest(sum(earned), 400) AS DECIMAL(18, 2)) AS excess
FROM (
    SELECT *, unnest(['code', 'location']) AS shared_by,
           unnest([CAST(machine_code AS VARCHAR), location]) AS shared_value
    FROM ({LEDGER}) WHERE guaranteed
)
GROUP BY shared_by, shared_value, day
HAVING count(*) > 1
"""

TERMS_COMPARISON = f"""
WITH proposed_rates AS (
    SELECT terms_id, entry.doc_type, arg_max(entry.rate, place) AS rate
    FROM (
        SELECT terms_id, unnest(rates) AS entry, generate_subscripts(rates, 1) AS place
        FROM contract_terms
    )
    WHERE entry.rate IS NOT NULL
    GROUP BY ALL
), daily AS (
    SELECT terms_id, machine_code, location, CAST(issued_at AS DATE) AS day, sum(rate) AS amount
    FROM print_log
    JOIN contract_terms
      ON list_contains(cancelled_statuses, print_status) IS NOT TRUE
     AND list_contains(excluded_codes, machine_code) IS NOT TRUE
    LEFT JOIN proposed_rates USING (terms_id, doc_type)
    WHERE machine_code IS NOT NULL AND location IS NOT NULL
      AND doc_type IS NOT NULL AND issued_at IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT terms_id,
           CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY terms_id
), ledger AS (
    SELECT terms_id, machine_code, location, daily_minimum, coalesce(amount, 0) AS earned,
           CASE WHEN list_contains(weekly_off, isodow(day) - 1) THEN 'weekly_off'
                WHEN day IN (SELECT day FROM public_holidays) THEN 'holiday'
                ELSE 'working' END AS day_status,
           CASE WHEN day BETWEEN deploy_date AND last_date THEN 'active'
                WHEN site.location IS NOT NULL THEN 'inactive' END AS machine_status
    FROM (SELECT DISTINCT terms_id, machine_code, location FROM daily)
    JOIN days USING (terms_id)
    JOIN contract_terms USING (terms_id)
    LEFT JOIN daily USING (terms_id, machine_code, location, day)
    LEFT JOIN ({DATED_REGISTRY}) AS site USING (category, location)
)
SELECT terms_id, machine_code, location, count(*) AS days, {total("earned")} AS earned,
       {total(payable_sql("earned", "daily_minimum"))} AS payable
FROM ledger
GROUP BY terms_id, machine_code, location
"""

FLEET_IDLE_DAYS = f"""
SELECT day, count(*) AS machines, count(*) FILTER (prints > 0) AS printing,
       {total("payable - earned")} AS top_up
FROM ({LEDGER})
WHERE guaranteed
GROUP BY day
HAVING 10 * printing <= machines
"""
