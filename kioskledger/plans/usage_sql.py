"""DuckDB SQL equivalents of the exact usage queries, over views named after the input tables."""

from kioskledger.plans.ledgers_sql import ATTEMPTS, COUNTED_PRINTS, LEDGER, total

IDLE_STREAKS = f"""
SELECT machine_code, location, min(day) AS first_day, max(day) AS last_day,
       count(*) AS idle_days, {total("payable")} AS payable
FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_code, location ORDER BY day)
            - row_number() OVER (PARTITION BY machine_code, location, prints = 0 ORDER BY day)
              AS island
    FROM ({LEDGER}) WHERE guaranteed
)
WHERE prints = 0
GROUP BY machine_code, location, island
HAVING count(*) >= 3
"""

UNUSUAL_MACHINE_DAYS = f"""
SELECT machine_code, location, day, prints, quantile_disc(prints, 0.5) OVER recent AS usual,
       CASE WHEN prints >= 3 * usual AND prints >= usual + 20 THEN 'high'
            WHEN usual >= 3 * prints AND usual >= prints + 20 THEN 'low' END AS direction
FROM ({LEDGER})
WHERE guaranteed
WINDOW recent AS (
    PARTITION BY machine_code, location ORDER BY day ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 15 AND direction IS NOT NULL
"""

MACHINE_STAYS = f"""
WITH days AS (
    SELECT machine_code, day, location FROM ({COUNTED_PRINTS})
    GROUP BY machine_code, day, location
    QUALIFY row_number() OVER (PARTITION BY machine_code, day ORDER BY count(*) DESC, location) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY machine_code ORDER BY day)
            - row_number() OVER (PARTITION BY machine_code, location ORDER BY day) AS island
    FROM days
)
SELECT machine_code, row_number() OVER (PARTITION BY machine_code ORDER BY min(day)) AS stay_no,
       location, min(day) AS first_day, max(day) AS last_day, count(*) AS printing_days
FROM islands
GROUP BY machine_code, location, island
"""

HOURLY_LOAD_PROFILE = f"""
SELECT location, CAST(isodow(day) - 1 AS INTEGER) AS weekday_no,
       CAST(hour(issued_at) AS INTEGER) AS hour_no, count(*) AS attempts,
       count(*) FILTER (cancelled) AS cancelled, max(that_hour) AS peak,
       count(*) / max(at_site) AS load_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY location, day, hour(issued_at)) AS that_hour,
           count(*) OVER (PARTITION BY location) AS at_site
    FROM ({ATTEMPTS})
)
GROUP BY location, weekday_no, hour_no
"""

CANCEL_REPRINTS = f"""
WITH named AS (SELECT * FROM ({ATTEMPTS}) WHERE doc_number <> '000000')
SELECT failed.machine_code, failed.location, failed.doc_number, failed.issued_at AS cancelled_at,
       min(later.issued_at) AS reprinted_at,
       (epoch_us(reprinted_at) - epoch_us(cancelled_at)) // 1000000 AS wait_seconds
FROM named AS failed
LEFT JOIN named AS later
  ON NOT later.cancelled AND later.machine_code = failed.machine_code
 AND later.location = failed.location AND later.doc_number = failed.doc_number
 AND later.issued_at > failed.issued_at AND later.issued_at <= failed.issued_at + INTERVAL 24 HOUR
WHERE failed.cancelled
GROUP BY failed.machine_code, failed.location, failed.doc_number, failed.issued_at
"""
