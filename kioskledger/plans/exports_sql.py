"""DuckDB reference SQL for the inbox queries, run against views named after the tables."""

from kioskledger.plans.ledgers_sql import (
    COUNTED_PRINTS,
    LEDGER,
    MACHINE_STATEMENTS,
    WIDE_LEDGER,
    payable_sql,
    total,
    with_tables,
)
from kioskledger.plans.registry_sql import CURRENT_REGISTRY, SKIPPED_VERSIONS
from kioskledger.vocabulary import SHEET_HEADERS

# Matches one CSV field, including its trailing comma or line break.
CELL_PATTERN = (
    r'(?:"((?:[^"]|"")*)"((?:[^",\r\n][^,\r\n]*)?)|((?:[^",\r\n][^,\r\n]*)?))[,\r\n]'
)
HEADERS = list(SHEET_HEADERS.values())

SHEETS = rf"""
SELECT file_id, path, octet_length(content) AS bytes,
       path LIKE '%.xls' AND path NOT LIKE '.%' AND path NOT LIKE '%/%' AS taken,
       regexp_replace(try(decode(content)), '^\x{{FEFF}}', '') || chr(10) AS text,
       CASE WHEN NOT taken THEN NULL
            WHEN text IS NULL THEN 'not_utf8'
            WHEN NOT regexp_full_match(text, '(?:{CELL_PATTERN})*') THEN 'open_quote'
            WHEN regexp_full_match(text, '[\r\n]*') THEN 'no_header' END AS problem
FROM export_files
"""

RECORDS = rf"""
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(text, '{CELL_PATTERN}') AS found
        FROM ({SHEETS}) WHERE taken AND problem IS NULL
    )
), lines AS (
    SELECT *, count(*) FILTER (token NOT LIKE '%,') OVER (
        PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS line_no, regexp_extract(token, '{CELL_PATTERN}', ['quoted', 'tail', 'plain']) AS cell
    FROM tokens
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
       list(concat(replace(cell.quoted, '""', '"'), cell.tail, cell.plain) ORDER BY place) AS cells
FROM lines
GROUP BY file_id, line_no
HAVING sum(length(token)) > 1
"""

EXPORT_INVENTORY = f"""
SELECT file_id, path, bytes,
       CASE WHEN NOT taken THEN 'ignored' WHEN problem IS NULL THEN 'read' ELSE 'unreadable' END
           AS state,
       records,
       CASE WHEN state = 'read' THEN coalesce(array_to_string(list_filter(
           {list(SHEET_HEADERS)}, lambda name, i: NOT list_contains(header, {HEADERS}[i])
       ), ','), '') END AS missing_columns,
       CASE WHEN state = 'read' THEN len(header) - len(list_intersect(header, {HEADERS})) END
           AS extra_headers,
       header = {HEADERS} AS standard_layout
FROM ({SHEETS})
LEFT JOIN (
    SELECT file_id, max(record_no) AS records, arg_min(cells, record_no) AS header
    FROM ({RECORDS}) GROUP BY file_id
) USING (file_id)
"""

MAPPED_COLUMNS = ", ".join(
    f"nullif(cells[list_position(header, '{header}')], '') AS {name}"
    for name, header in SHEET_HEADERS.items()
)

VALIDATED_RECORDS = rf"""
SELECT file_id, record_no, {MAPPED_COLUMNS},
       CASE WHEN len(cells) <> len(header) THEN 'cell_count'
            WHEN NOT regexp_full_match(row_no, '\d{{1,18}}') THEN 'bad_row_no'
            WHEN NOT regexp_full_match(machine_code, '\d{{1,18}}') THEN 'bad_machine_code'
            WHEN replace(issued_at, 'T', ' ') IS DISTINCT FROM
                 strftime(TRY_CAST(issued_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                THEN 'bad_issued_at' END AS reason
FROM (
    SELECT *, first(cells) OVER (PARTITION BY file_id ORDER BY record_no) AS header
    FROM ({RECORDS})
)
WHERE record_no > 0
"""

VALID_RECORDS = f"""
SELECT * EXCLUDE (reason) REPLACE (
    TRY_CAST(row_no AS BIGINT) AS row_no, TRY_CAST(machine_code AS BIGINT) AS machine_code,
    TRY_CAST(issued_at AS TIMESTAMP) AS issued_at
)
FROM ({VALIDATED_RECORDS})
WHERE reason IS NULL
"""

EXPORT_REJECTS = f"""
SELECT file_id, record_no, path, reason,
       CASE reason WHEN 'bad_row_no' THEN row_no
                   WHEN 'bad_machine_code' THEN machine_code
                   WHEN 'bad_issued_at' THEN issued_at END AS bad_value
FROM ({VALIDATED_RECORDS}) JOIN export_files USING (file_id)
WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, path, problem, NULL FROM ({SHEETS}) WHERE problem IS NOT NULL
"""

LOG_AND_INBOX = (
    f"SELECT * FROM print_log UNION ALL BY NAME SELECT * FROM ({VALID_RECORDS})"
)

LEDGER_CHANGES = f"""
SELECT machine_code, location, day, if(old.earned IS NULL, 'inserted', 'updated') AS action,
       old.earned AS old_earned, old.payable AS old_payable, new.earned, new.payable
FROM ({with_tables(LEDGER, print_log=LOG_AND_INBOX)}) AS new
LEFT JOIN ({LEDGER}) AS old USING (machine_code, location, day)
WHERE old.earned IS DISTINCT FROM new.earned OR old.payable IS DISTINCT FROM new.payable
"""

INBOX_WIDE_LEDGER = with_tables(
    WIDE_LEDGER, print_log=VALID_RECORDS, machine_registry=CURRENT_REGISTRY
)

INBOX_STATEMENTS = with_tables(
    MACHINE_STATEMENTS, print_log=VALID_RECORDS, machine_registry=CURRENT_REGISTRY
)

INPUT_FAULTS = f"""
WITH prints AS ({with_tables(COUNTED_PRINTS, print_log=VALID_RECORDS)}),
inventory AS ({EXPORT_INVENTORY}),
sites AS (SELECT * FROM ({CURRENT_REGISTRY}) WHERE category = 'استمارات')
SELECT 'bad_registry' AS issue, CAST(version_id AS VARCHAR) AS subject,
       CAST(NULL AS BIGINT) AS records, true AS fatal
FROM ({SKIPPED_VERSIONS})
UNION ALL
SELECT 'unreadable_export', file_id, NULL, true FROM inventory WHERE state = 'unreadable'
UNION ALL
SELECT 'missing_column', file_id, records, true FROM inventory
WHERE regexp_matches(missing_columns, 'location|machine_code|doc_type|issued_at|print_status')
UNION ALL
SELECT 'bad_records', file_id, count(*), false FROM ({VALIDATED_RECORDS})
WHERE reason IS NOT NULL GROUP BY file_id
UNION ALL
SELECT 'unregistered', location, count(*), false FROM prints ANTI JOIN sites USING (location)
GROUP BY location
UNION ALL
SELECT 'bad_date', location, count(*), true FROM prints JOIN sites USING (location)
WHERE bad_date GROUP BY location
UNION ALL
SELECT 'unrated', doc_type, count(*), false FROM prints ANTI JOIN rate_card USING (doc_type)
GROUP BY doc_type
"""

CURRENT_FILES = f"""
WITH standing AS (
    SELECT * FROM later_files
    WHERE file_id IN (
        SELECT file_id FROM ({with_tables(SHEETS, export_files="FROM later_files")})
        WHERE taken AND problem IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1
)
SELECT 'later ' || file_id AS file_id, path, content FROM standing
UNION ALL
SELECT 'earlier ' || file_id, path, content FROM export_files ANTI JOIN standing USING (path)
"""

LOG_AND_CURRENT_FILES = with_tables(LOG_AND_INBOX, export_files=CURRENT_FILES)

LEDGER_CORRECTIONS = f"""
SELECT machine_code, location, day,
       CASE WHEN old.earned IS NULL THEN 'inserted'
            WHEN new.earned IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       old.earned AS old_earned, old.payable AS old_payable, new.earned, new.payable
FROM ({with_tables(LEDGER, print_log=LOG_AND_CURRENT_FILES)}) AS new
FULL JOIN ({with_tables(LEDGER, print_log=LOG_AND_INBOX)}) AS old
    USING (machine_code, location, day)
WHERE old.earned IS DISTINCT FROM new.earned OR old.payable IS DISTINCT FROM new.payable
"""

# For each file, recompute the full ledger with that file excluded.
WITHDRAWAL_IMPACT = f"""
WITH files AS (
    SELECT file_id AS file, path FROM ({with_tables(SHEETS, export_files=CURRENT_FILES)})
    WHERE taken AND problem IS NULL
), ledger AS ({with_tables(LEDGER, print_log=LOG_AND_CURRENT_FILES)}),
given AS (
    SELECT file_id AS giver, machine_code, location, day, count(*) AS prints, sum(rate) AS earned
    FROM ({with_tables(COUNTED_PRINTS, print_log=LOG_AND_CURRENT_FILES)})
    LEFT JOIN rate_card USING (doc_type) GROUP BY ALL
), left_over AS (
    SELECT file, machine_code, location, day, sum(earned) AS remaining
    FROM files JOIN given ON giver IS DISTINCT FROM file GROUP BY ALL
), compared AS (
    SELECT file, machine_code, location, day, payable, machine_stays IS NULL AS machine_lost,
           NOT coalesce(day BETWEEN first_day AND last_day, false) AS day_lost,
           CASE WHEN NOT (machine_lost OR day_lost) THEN {payable_sql("coalesce(remaining, 0)")} END
               AS without_it
    FROM files CROSS JOIN ledger
    LEFT JOIN left_over USING (file, machine_code, location, day)
    LEFT JOIN (SELECT DISTINCT file, machine_code, location, true AS machine_stays FROM left_over)
        USING (file, machine_code, location)
    LEFT JOIN (SELECT file, min(day) AS first_day, max(day) AS last_day FROM left_over GROUP BY ALL)
        USING (file)
)
SELECT if(file LIKE 'later%', 'later_files', 'export_files') AS source,
       CAST(split_part(file, ' ', 2) AS BIGINT) AS file_id, path,
       (SELECT CAST(coalesce(sum(prints), 0) AS BIGINT) FROM given WHERE giver = file) AS prints,
       (SELECT {total("earned")} FROM given WHERE giver = file) AS earned,
       count(DISTINCT (machine_code, location)) FILTER (machine_lost) AS lost_machines,
       count(DISTINCT day) FILTER (day_lost) AS lost_days,
       count(*) FILTER (without_it <> payable) AS repriced_rows,
       {total("coalesce(without_it, 0) - payable")} AS payable_change
FROM files LEFT JOIN compared USING (file) GROUP BY file, path
"""


def union_inboxes_sql(query: str) -> str:
    """Build SQL that unions ``query`` over both inbox tables and adds a ``source`` column."""
    return f"""
    SELECT 'export_files' AS source, * FROM ({query})
    UNION ALL
    SELECT 'later_files', * FROM ({with_tables(query, export_files="FROM later_files")})"""


IS_COUNTED = """
coalesce(machine_code <> 9999, false) AND print_status IS DISTINCT FROM 'ملغية'
AND location IS NOT NULL AND doc_type IS NOT NULL AND issued_at IS NOT NULL"""

RECORDS_WITH_PATHS = f"""
SELECT good.*, path FROM ({VALID_RECORDS}) AS good JOIN export_files USING (file_id)
"""

ALREADY_LOADED = f"""
SELECT source, file_id, record_no, path, new.machine_code, new.location, new.doc_type,
       new.issued_at, count(*) AS log_rows, min(export_id) AS first_export_id,
       bool_or(new.counted AND old.counted) AS counted_twice
FROM (SELECT *, {IS_COUNTED} AS counted FROM ({union_inboxes_sql(RECORDS_WITH_PATHS)})) AS new
JOIN (SELECT *, {IS_COUNTED} AS counted FROM print_log) AS old
  ON new.machine_code IS NOT DISTINCT FROM old.machine_code
 AND new.location IS NOT DISTINCT FROM old.location
 AND new.doc_type IS NOT DISTINCT FROM old.doc_type
 AND new.doc_number IS NOT DISTINCT FROM old.doc_number
 AND new.issued_at IS NOT DISTINCT FROM old.issued_at
GROUP BY ALL
"""

LENIENT_MAPPED_COLUMNS = ", ".join(
    f"""nullif(cells[coalesce(list_position(header, '{header}'), CASE
        WHEN len(header) = 10 AND NOT (
            list_contains({HEADERS}, header[{position}])
            AND list_position(header, header[{position}]) = {position}
        ) THEN {position} END)], '') AS {name}"""
    for position, (name, header) in enumerate(SHEET_HEADERS.items(), start=1)
)

LENIENT_TIME_PATTERN = (
    r"(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4})([ T]\d\d?:\d\d(:\d\d)?)?"
)
TIME_FORMATS = [
    date_format + time_format
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%Y/%m/%d")
    for time_format in ("", " %H:%M", " %H:%M:%S")
]

LENIENT_RECORDS = rf"""
WITH bound AS (
    SELECT file_id, record_no, {LENIENT_MAPPED_COLUMNS}
    FROM (
        SELECT *, first(cells) OVER (PARTITION BY file_id ORDER BY record_no) AS header
        FROM ({RECORDS})
    )
    WHERE record_no > 0 AND len(cells) = len(header)
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(issued_at, '{LENIENT_TIME_PATTERN}') AND issued_at NOT LIKE '%0000%'
                   THEN try_strptime(replace(issued_at, 'T', ' '), {TIME_FORMATS}) END AS moment
    FROM bound
)
SELECT * EXCLUDE (moment) REPLACE (
    TRY_CAST(row_no AS BIGINT) AS row_no, TRY_CAST(machine_code AS BIGINT) AS machine_code,
    moment AS issued_at
)
FROM timed
WHERE regexp_full_match(coalesce(row_no, '0'), '\d{{1,18}}')
  AND regexp_full_match(coalesce(machine_code, '0'), '\d{{1,18}}')
  AND (issued_at IS NULL OR moment IS NOT NULL)
"""

RECOVERED_RECORDS = union_inboxes_sql(f"""
WITH ingested AS ({VALID_RECORDS})
SELECT recovered.*, ingested.file_id IS NULL AS was_rejected
FROM (FROM ({LENIENT_RECORDS}) EXCEPT FROM ingested) AS recovered
LEFT JOIN ingested USING (file_id, record_no)
""")
