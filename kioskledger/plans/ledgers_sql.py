"""DuckDB SQL equivalents of the ledger queries, over views named after the input tables."""

ATTEMPTS = """
SELECT *, CAST(issued_at AS DATE) AS day, CAST(date_trunc('month', issued_at) AS DATE) AS month,
       print_status IS NOT DISTINCT FROM 'ملغية' AS cancelled
FROM print_log
WHERE machine_code <> 9999
  AND location IS NOT NULL AND doc_type IS NOT NULL AND issued_at IS NOT NULL
"""

COUNTED_PRINTS = f"SELECT * FROM ({ATTEMPTS}) WHERE NOT cancelled"


def registry_date_sql(column: str) -> str:
    """Return SQL that parses a column as a day-month-year date, or null if invalid."""
    return rf"""
    CASE WHEN regexp_full_match({column}, '\d\d?-\d\d?-\d\d\d\d') AND {column} NOT LIKE '%0000'
         THEN CAST(try_strptime({column}, '%d-%m-%Y') AS DATE) END"""


DATED_REGISTRY = f"""
SELECT *, {registry_date_sql("deploy_raw")} AS deploy_date,
       {registry_date_sql("remove_raw")} AS remove_date,
       CASE WHEN coalesce(remove_raw, '') = '' THEN DATE '9999-12-31' ELSE remove_date END
           AS last_date
FROM machine_registry
"""

FORM_SITES = f"SELECT * FROM ({DATED_REGISTRY}) WHERE category = 'استمارات'"

PERIOD_DAYS = f"""
SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
FROM ({COUNTED_PRINTS})
"""

MACHINES = f"SELECT DISTINCT machine_code, location FROM ({COUNTED_PRINTS})"

ARABIC_WEEKDAY = """
['الاثنين', 'الثلاثاء', 'الأربعاء', 'الخميس', 'الجمعة', 'السبت', 'الأحد'][isodow(day)]"""

DAY_STATUS = """
CASE WHEN isodow(day) = 5 THEN 'weekly_off'
     WHEN day IN (SELECT day FROM public_holidays) THEN 'holiday'
     ELSE 'working' END"""


def payable_sql(earned: str, minimum: str = "400") -> str:
    """Return the SQL expression for a ledger row's payable amount."""
    return f"""
    CAST(CASE WHEN machine_status = 'inactive' THEN 0
              WHEN day_status <> 'working' THEN {earned}
              ELSE greatest({earned}, {minimum}) END AS DECIMAL(18, 2))"""


def settlement_sql(grid_query: str) -> str:
    """Return SQL that computes the settlement for valid prints over a machine-day grid."""
    return f"""
    SELECT *, {payable_sql("earned")} AS payable,
           machine_status IS DISTINCT FROM 'inactive' AS paid,
           paid AND day_status = 'working' AS guaranteed
    FROM (
        SELECT machine_code, location, day, CAST(date_trunc('month', day) AS DATE) AS month,
               coalesce(prints, 0) AS prints,
               CAST(coalesce(earned, 0) AS DECIMAL(18, 2)) AS earned,
               {DAY_STATUS} AS day_status,
               CASE WHEN day BETWEEN deploy_date AND last_date THEN 'active'
                    WHEN category IS NOT NULL THEN 'inactive' END AS machine_status,
               deploy_date, last_date
        FROM ({grid_query})
        LEFT JOIN (
            SELECT machine_code, location, day, count(*) AS prints, sum(rate) AS earned
            FROM ({COUNTED_PRINTS}) LEFT JOIN rate_card USING (doc_type)
            GROUP BY ALL
        ) USING (machine_code, location, day)
        LEFT JOIN ({FORM_SITES}) USING (location)
    )"""


def with_tables(query: str, **overrides: str) -> str:
    """Wrap a query in CTEs that replace the named tables with the given subqueries."""
    source_ctes = ", ".join(
        f"other_{name} AS ({subquery})" for name, subquery in overrides.items()
    )
    alias_ctes = ", ".join(
        f"{name} AS (SELECT * FROM other_{name})" for name in overrides
    )
    return (
        f"WITH {source_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"
    )


def total(amount: str) -> str:
    """Return SQL that sums an amount as DECIMAL(18, 2), defaulting to 0 if the sum is null."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(18, 2))"


LEDGER = settlement_sql(
    f"SELECT *, unnest((SELECT list(day) FROM ({PERIOD_DAYS}))) AS day FROM ({MACHINES})"
)

CLEAN_PRINTS = f"""
SELECT machine_code, location, doc_type,
       CASE doc_type WHEN 'استمارة فئة 50 جنيه' THEN 'form_50'
                     WHEN 'استمارة فئة 125 جنيه' THEN 'form_125'
                     WHEN 'استمارة فئة 175 جنيه' THEN 'form_175' END AS doc_token,
       issued_at, day, month, print_status
FROM ({COUNTED_PRINTS})
"""

CLEANING_FUNNEL = """
SELECT CAST(date_trunc('month', issued_at) AS DATE) AS month, doc_type,
       CASE WHEN print_status = 'ملغية' THEN 'cancelled'
            WHEN machine_code = 9999 THEN 'test_machine'
            WHEN machine_code IS NULL OR location IS NULL OR doc_type IS NULL OR issued_at IS NULL
                THEN 'null_key'
            WHEN rate IS NULL THEN 'unrated'
            ELSE 'rated' END AS outcome,
       count(*) AS n_rows,
       CAST(min(issued_at) AS DATE) AS first_day, CAST(max(issued_at) AS DATE) AS last_day
FROM print_log LEFT JOIN rate_card USING (doc_type)
GROUP BY ALL
"""

PRICED_DAILY_COUNTS = f"""
SELECT machine_code, location, doc_type, day, count(*) AS prints, rate,
       CAST(sum(rate) AS DECIMAL(18, 2)) AS commission
FROM ({COUNTED_PRINTS}) LEFT JOIN rate_card USING (doc_type)
GROUP BY ALL
"""

DAILY_EARNED = f"""
SELECT machine_code, location, day, prints, earned FROM ({LEDGER}) WHERE prints > 0
"""

PIVOT_COUNTS = f"""
SELECT machine_code, location, day,
       count(*) FILTER (doc_token = 'form_125') AS n_form_125,
       count(*) FILTER (doc_token = 'form_175') AS n_form_175,
       count(*) FILTER (doc_token = 'form_50') AS n_form_50
FROM ({CLEAN_PRINTS})
GROUP BY ALL
"""

BUSINESS_CALENDAR = f"""
SELECT day, strftime(day, '%d-%m-%Y') AS day_label, strftime(day, '%b, %Y') AS month_label,
       dayname(day) AS day_name, {ARABIC_WEEKDAY} AS day_name_ar,
       day IN (SELECT day FROM public_holidays) AS is_holiday, {DAY_STATUS} AS day_status
FROM ({PERIOD_DAYS})
"""

NARROW_LEDGER = f"""
SELECT machine_code, location, machine_code || '_' || location AS machine_label,
       strftime(day, '%d-%m-%Y') AS day_label, earned, day, dayname(day) AS day_name,
       day_status, machine_status, payable
FROM ({LEDGER})
"""

WIDE_LEDGER = f"""
WITH forms AS (
    SELECT machine_code, location, day, day_status, machine_status,
           count(*) FILTER (doc_token = 'form_125') AS n_form_125,
           count(*) FILTER (doc_token = 'form_175') AS n_form_175,
           count(*) FILTER (doc_token = 'form_50') AS n_form_50,
           count(doc_token) AS n_total,
           {total("if(doc_token = 'form_125', rate, 0)")} AS comm_form_125,
           {total("if(doc_token = 'form_175', rate, 0)")} AS comm_form_175,
           {total("if(doc_token = 'form_50', rate, 0)")} AS comm_form_50,
           {total("if(doc_token IS NOT NULL, rate, 0)")} AS earned
    FROM ({LEDGER})
    LEFT JOIN ({CLEAN_PRINTS}) USING (machine_code, location, day)
    LEFT JOIN rate_card USING (doc_type)
    GROUP BY ALL
)
SELECT day, {ARABIC_WEEKDAY} AS day_name, day_status, location, machine_code,
       n_form_125, n_form_175, n_form_50, n_total, machine_status,
       comm_form_125, comm_form_175, comm_form_50, earned, {payable_sql("earned")} AS payable
FROM forms
"""

FLOORED_LEDGER = f"""
SELECT machine_code, location, day, day_status, earned,
       if(day_status = 'working', greatest(earned, 400), earned) AS floored,
       payable, CAST(floored - payable AS DECIMAL(18, 2)) AS saved
FROM ({LEDGER})
"""

CONTRACTED_GRID = f"""
WITH fleet AS (
    {MACHINES}
    UNION
    SELECT registry_code, location FROM ({FORM_SITES})
    WHERE registry_code <> 9999 AND location NOT IN (SELECT location FROM ({MACHINES}))
), days AS (
    SELECT CAST(unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT month FROM ({COUNTED_PRINTS}))
)
SELECT *, unnest((SELECT list(day) FROM days)) AS day FROM fleet
"""

CONTRACTED_FLEET_LEDGER = f"""
SELECT machine_code, location, day, whole.day_status, whole.machine_status, whole.earned,
       whole.payable, usual.payable IS NULL AS added
FROM ({settlement_sql(CONTRACTED_GRID)}) AS whole
LEFT JOIN ({LEDGER}) AS usual USING (machine_code, location, day)
"""

MACHINE_TOTALS = f"""
SELECT machine_code, location, machine_label, {total("payable")} AS payable,
       row_number() OVER (ORDER BY machine_label) AS position
FROM ({NARROW_LEDGER})
GROUP BY machine_code, location, machine_label
"""

MACHINE_STATEMENTS = f"""
WITH narrow AS ({NARROW_LEDGER}), lines AS (
    SELECT *, false AS is_total FROM narrow
    UNION ALL BY NAME
    SELECT machine_code, location, {total("payable")} AS payable, true AS is_total
    FROM narrow GROUP BY machine_code, location
)
SELECT machine_code, location,
       row_number() OVER (PARTITION BY machine_code, location ORDER BY is_total, day) AS line_no,
       machine_status, day, day_name, day_status, earned, payable, is_total
FROM lines
"""

FLEET_TOTAL = f"""
SELECT count(DISTINCT (machine_code, location)) AS machines,
       count(DISTINCT machine_code) AS codes, count(*) AS ledger_rows,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT month) AS months,
       CASE WHEN months = 1 THEN strftime(min(day), '%b, %Y') END AS period_label,
       {total("earned")} AS earned, {total("payable")} AS payable
FROM ({LEDGER})
"""

MONTHLY_GRID = f"""
SELECT machine_code, location, day
FROM (SELECT DISTINCT month, machine_code, location FROM ({COUNTED_PRINTS}))
JOIN (
    SELECT month, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM ({COUNTED_PRINTS}) GROUP BY month
) USING (month)
"""

MONTH_CLOSE = f"""
SELECT month, machine_code, location, strftime(month, '%b, %Y') AS period_label,
       count(*) AS days, {total("earned")} AS earned, {total("payable")} AS payable
FROM ({settlement_sql(MONTHLY_GRID)})
GROUP BY ALL
"""

ARABIC_REPORT_ROWS = f"""
SELECT row_number() OVER (ORDER BY first_print, location, machine_code, day) AS position,
       wide.* REPLACE (
           CASE day_status WHEN 'working' THEN 'يوم شغل'
                           WHEN 'weekly_off' THEN 'عطلة اسبوعية'
                           WHEN 'holiday' THEN 'أجازة رسمية' END AS day_status,
           CASE machine_status WHEN 'active' THEN 'نشطة'
                               WHEN 'inactive' THEN 'غير نشطة' END AS machine_status
       )
FROM ({WIDE_LEDGER}) AS wide
JOIN (
    SELECT machine_code, location, min(day) AS first_print FROM ({COUNTED_PRINTS}) GROUP BY ALL
) USING (machine_code, location)
"""

NUMBERED_LEDGER = f"""
SELECT row_number() OVER (ORDER BY machine_code, location, day) AS position,
       machine_code, location, day, earned, day_name, day_status, machine_status, payable
FROM ({NARROW_LEDGER})
"""
