"""DuckDB SQL for each streaming job's expected output once all input has been processed."""

from kioskledger.plans.exports_sql import VALID_RECORDS
from kioskledger.plans.ledgers_sql import (
    ATTEMPTS,
    COUNTED_PRINTS,
    FORM_SITES,
    LEDGER,
    MACHINE_TOTALS,
    PRICED_DAILY_COUNTS,
    total,
    with_tables,
)
from kioskledger.plans.registry_sql import CURRENT_REGISTRY, MERGED_REGISTRY

COUNTED_PRINTS_OF_INBOX = f"""
SELECT file_id, record_no, machine_code, location, doc_type, issued_at, day
FROM ({with_tables(COUNTED_PRINTS, print_log=VALID_RECORDS)})
"""

UNDEPLOYED_ALERTS = f"""
SELECT export_id, row_no, machine_code, location, issued_at,
       if(category IS NULL, 'unregistered', 'inactive') AS alert
FROM ({COUNTED_PRINTS}) LEFT JOIN ({FORM_SITES}) USING (location)
WHERE (day BETWEEN deploy_date AND last_date) IS NOT TRUE
"""

LIVE_COUNTS = f"SELECT * EXCLUDE (rate) FROM ({PRICED_DAILY_COUNTS})"

LIVE_LEDGER = f"""
SELECT machine_code, location, day, earned, day_status, machine_status, payable FROM ({LEDGER})
"""

MINIMUM_REACHED = f"""
SELECT machine_code, location, day, min(issued_at) FILTER (so_far >= 400) AS reached_at,
       {total("rate")} AS earned
FROM (
    SELECT *, sum(rate) OVER (PARTITION BY machine_code, location, day ORDER BY issued_at) AS so_far
    FROM ({COUNTED_PRINTS}) LEFT JOIN rate_card USING (doc_type)
)
GROUP BY machine_code, location, day
HAVING reached_at IS NOT NULL
"""

RESETTLED_TOTALS = f"""
SELECT machine_code, location, version_id, old.payable AS old_payable, new.payable,
       CAST(new.payable - old.payable AS DECIMAL(18, 2)) AS adjustment
FROM ({MACHINE_TOTALS}) AS old
JOIN ({with_tables(MACHINE_TOTALS, machine_registry=MERGED_REGISTRY)}) AS new
    USING (machine_code, location)
LEFT JOIN (SELECT * FROM ({CURRENT_REGISTRY}) WHERE category = 'استمارات') USING (location)
"""

SILENCES = f"""
SELECT machine_code, location, issued_at AS last_print_at,
       lead(issued_at) OVER (PARTITION BY machine_code, location ORDER BY issued_at) AS resumed_at
FROM (SELECT DISTINCT machine_code, location, issued_at FROM ({COUNTED_PRINTS}))
QUALIFY coalesce(resumed_at, max(issued_at) OVER ()) > issued_at + INTERVAL 72 HOUR
"""

BUSY_SPELLS = f"""
WITH instants AS (
    SELECT machine_code, location, issued_at, count(*) AS copies,
           issued_at > INTERVAL 10 MINUTE
               + lag(issued_at) OVER (PARTITION BY machine_code, location ORDER BY issued_at)
               AS after_pause
    FROM ({COUNTED_PRINTS})
    GROUP BY machine_code, location, issued_at
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY machine_code, location ORDER BY issued_at
    ) AS spell
    FROM instants
)
SELECT machine_code, location, min(issued_at) AS first_at, max(issued_at) AS last_at,
       CAST(sum(copies) AS BIGINT) AS prints
FROM numbered
GROUP BY machine_code, location, spell
"""

CANCELLATION_BURSTS = f"""
SELECT * FROM (
    SELECT machine_code, location, window_start, count(*) AS attempts,
           count(*) FILTER (cancelled) AS cancelled
    FROM (
        SELECT *, time_bucket(INTERVAL 10 MINUTE, issued_at) - to_minutes(unnest([0, 10, 20]))
            AS window_start
        FROM ({ATTEMPTS})
    )
    GROUP BY machine_code, location, window_start
)
WHERE cancelled >= 5 AND 2 * cancelled >= attempts
"""
