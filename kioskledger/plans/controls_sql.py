"""DuckDB reference SQL for the control queries, run against views named after the tables."""

from kioskledger.plans.ledgers_sql import (
    CLEAN_PRINTS,
    COUNTED_PRINTS,
    LEDGER,
    MACHINE_TOTALS,
    MONTH_CLOSE,
    WIDE_LEDGER,
    total,
    with_tables,
)
from kioskledger.plans.registry_sql import normalize_text_sql

PRINT_KEY_COLUMNS = "machine_code, location, doc_type, doc_number, issued_at"

UNIQUE_PRINTS = f"SELECT DISTINCT {PRINT_KEY_COLUMNS} FROM ({COUNTED_PRINTS})"

LEDGER_RECONCILIATION = f"""
WITH raw AS (
    SELECT CAST(date_trunc('month', issued_at) AS DATE) AS month, count(*) AS logged
    FROM print_log GROUP BY ALL
), clean AS (
    SELECT month, count(*) AS counted, count(*) - count(doc_token) AS untyped
    FROM ({CLEAN_PRINTS}) GROUP BY month
), ledgers AS (
    SELECT month, CAST(sum(n_total) AS BIGINT) AS ledger_prints,
           count(narrow.payable) AS ledger_rows,
           {total("wide.payable")} AS wide_payable, {total("narrow.payable")} AS narrow_payable,
           count(*) FILTER (wide.earned IS DISTINCT FROM narrow.earned
                            OR wide.payable IS DISTINCT FROM narrow.payable) AS mismatched_rows
    FROM ({LEDGER}) AS narrow FULL JOIN ({WIDE_LEDGER}) AS wide USING (machine_code, location, day)
    GROUP BY month
)
SELECT month, coalesce(logged, 0) AS raw_rows, coalesce(counted, 0) AS counted_prints,
       coalesce(untyped, 0) AS other_prints, ledgers.* EXCLUDE (month),
       mismatched_rows = 0 AND counted_prints = ledger_prints + other_prints AS balanced
FROM ledgers LEFT JOIN raw USING (month) LEFT JOIN clean USING (month)
"""

IS_LATE = (
    "received_at >= date_trunc('month', issued_at) + INTERVAL 1 MONTH + INTERVAL 1 DAY"
)

MONTHS_AT_CLOSE = with_tables(
    MONTH_CLOSE, print_log=f"FROM print_log WHERE NOT ({IS_LATE})"
)

LATE_PRINT_RESTATEMENT = f"""
SELECT month, machine_code, location, late_prints,
       coalesce(at_close.payable, 0) AS payable_at_close, final.payable,
       CAST(final.payable - payable_at_close AS DECIMAL(18, 2)) AS adjustment
FROM ({MONTH_CLOSE}) AS final
JOIN (
    SELECT month, machine_code, location, count(*) FILTER ({IS_LATE}) AS late_prints
    FROM ({COUNTED_PRINTS}) GROUP BY ALL
) USING (month, machine_code, location)
LEFT JOIN ({MONTHS_AT_CLOSE}) AS at_close USING (month, machine_code, location)
"""

PAYMENT_BALANCES = f"""
WITH transfers AS (
    SELECT CAST(date_trunc('month', month) AS DATE) AS month, machine_code, location,
           count(*) AS payments, {total("amount")} AS paid, max(paid_at) AS last_paid_at
    FROM payments GROUP BY ALL
), sides AS (
    SELECT month, machine_code, location, coalesce(payable_at_close, 0) AS payable_at_close,
           coalesce(adjustment, 0) AS adjustment, coalesce(payable, 0) AS payable,
           coalesce(transfers.payments, 0) AS payments, coalesce(paid, 0) AS paid, last_paid_at,
           late_prints IS NULL AS unmatched
    FROM ({LATE_PRINT_RESTATEMENT}) FULL JOIN transfers USING (month, machine_code, location)
)
SELECT * EXCLUDE (unmatched), CAST(payable - paid AS DECIMAL(18, 2)) AS balance,
       CASE WHEN unmatched THEN 'unmatched'
            WHEN balance = 0 THEN 'settled'
            WHEN paid = payable_at_close THEN 'adjustment_open'
            WHEN paid = 0 THEN 'unpaid'
            WHEN balance > 0 THEN 'underpaid'
            ELSE 'overpaid' END AS finding
FROM sides
"""

CLOSE_DELAY_CURVE = f"""
SELECT month, CAST(grace AS INTEGER) AS grace_days, count(*) FILTER (late) AS late_prints,
       {total("if(late, rate, 0)")} AS late_commission, late_prints / count(*) AS late_share
FROM (
    SELECT *, received_at >= month + INTERVAL 1 MONTH + to_days(grace) AS late
    FROM (SELECT *, unnest(range(31)) AS grace FROM ({COUNTED_PRINTS}))
    LEFT JOIN rate_card USING (doc_type)
)
GROUP BY month, grace
"""

CORRECTED_DOC_TYPE = normalize_text_sql(
    "translate(doc_type, '٠١٢٣٤٥٦٧٨٩', '0123456789')"
)

# Map misspelt cancellations to an unrated type so their machine and day stay in the ledger.
CORRECTED_PRINTS = f"""
SELECT * REPLACE (
    CASE WHEN meant_as_cancelled THEN 'cancelled'
         WHEN regains_rate THEN rated_type
         ELSE doc_type END AS doc_type
)
FROM (
    SELECT *, ({normalize_text_sql("print_status")} = 'ملغيه') IS TRUE AS meant_as_cancelled,
           NOT meant_as_cancelled AND rated_type IS NOT NULL
               AND doc_type NOT IN (SELECT doc_type FROM rate_card) AS regains_rate
    FROM ({COUNTED_PRINTS})
    LEFT JOIN (
        SELECT {CORRECTED_DOC_TYPE} AS meant, arg_min(doc_type, rate) AS rated_type
        FROM rate_card GROUP BY meant
    ) ON meant = {CORRECTED_DOC_TYPE}
)
"""

MISSPELLING_RESTATEMENT = f"""
SELECT misspelt.*, paid.payable, meant.payable AS meant_payable,
       CAST(meant.payable - paid.payable AS DECIMAL(18, 2)) AS adjustment
FROM (
    SELECT machine_code, location, count(*) FILTER (meant_as_cancelled) AS misspelt_cancellations,
           count(*) FILTER (regains_rate) AS misspelt_types
    FROM ({CORRECTED_PRINTS}) WHERE meant_as_cancelled OR regains_rate GROUP BY ALL
) AS misspelt
JOIN ({MACHINE_TOTALS}) AS paid USING (machine_code, location)
JOIN ({with_tables(MACHINE_TOTALS, print_log=CORRECTED_PRINTS)}) AS meant
    USING (machine_code, location)
"""

DEDUPLICATED_TOTALS = with_tables(
    MACHINE_TOTALS, print_log=f"SELECT *, '' AS print_status FROM ({UNIQUE_PRINTS})"
)

DUPLICATE_OVERPAYMENT = f"""
SELECT machine_code, location, duplicates, paid.payable, once.payable AS deduplicated_payable,
       CAST(paid.payable - once.payable AS DECIMAL(18, 2)) AS overpaid
FROM (
    SELECT machine_code, location, count(*) - count(DISTINCT ({PRINT_KEY_COLUMNS})) AS duplicates
    FROM ({COUNTED_PRINTS}) GROUP BY ALL
)
JOIN ({MACHINE_TOTALS}) AS paid USING (machine_code, location)
JOIN ({DEDUPLICATED_TOTALS}) AS once USING (machine_code, location)
WHERE duplicates > 0
"""

DOCUMENTS_PRINTED_TWICE = f"""
SELECT doc_number, count(*) AS prints, count(DISTINCT (machine_code, location)) AS machines,
       min(issued_at) AS first_at, max(issued_at) AS last_at, {total("rate")} AS commission
FROM ({UNIQUE_PRINTS}) LEFT JOIN rate_card USING (doc_type)
WHERE doc_number <> '000000'
GROUP BY doc_number
HAVING count(*) > 1
"""

DUPLICATE_EXPORT_FILES = """
SELECT file_id, path, min(file_id) OVER (PARTITION BY content) AS original_file_id,
       octet_length(content) AS bytes
FROM export_files
WHERE path LIKE '%.xls' AND path NOT LIKE '.%' AND path NOT LIKE '%/%' AND bytes > 0
QUALIFY file_id > original_file_id
"""

RESENT_EXPORTS = """
SELECT export_id, min(export_id) OVER (PARTITION BY content) AS original_export_id, n_rows
FROM (
    SELECT export_id, count(*) AS n_rows, string_agg(sheet_row, '' ORDER BY sheet_row) AS content
    FROM (
        SELECT export_id, CAST(json_array(
            row_no, location, machine_code, doc_type, doc_number, doc_owner, issued_at,
            applicant, kinship, print_status
        ) AS VARCHAR) AS sheet_row
        FROM print_log
    )
    GROUP BY export_id
)
QUALIFY export_id > original_export_id
"""

OVERLAPPING_EXPORTS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY export_id) AS size
    FROM (
        SELECT DISTINCT export_id, CAST(json_array({PRINT_KEY_COLUMNS}) AS VARCHAR) AS print
        FROM print_log
    )
)
SELECT a.export_id AS export_a, b.export_id AS export_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.print = b.print AND a.export_id < b.export_id
GROUP BY a.export_id, b.export_id, a.size, b.size
HAVING similarity >= 0.8
"""

SERIAL_GAPS = """
SELECT export_id,
       lag(row_no, 1, 0) OVER (PARTITION BY export_id ORDER BY row_no) + 1 AS first_missing,
       row_no - 1 AS last_missing, row_no - first_missing AS missing
FROM (SELECT DISTINCT export_id, row_no FROM print_log WHERE row_no >= 1)
QUALIFY missing > 0
"""
