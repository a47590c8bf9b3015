"""DuckDB SQL equivalents of the registry queries, over views named after the input tables."""

from kioskledger.plans.ledgers_sql import (
    COUNTED_PRINTS,
    DATED_REGISTRY,
    FORM_SITES,
    LEDGER,
    MACHINES,
    PERIOD_DAYS,
    registry_date_sql,
    total,
    with_tables,
)

FIELDS = "registry_code, name, deploy_raw, remove_raw, declared_status"

PARSED_DOCUMENTS = """
WITH documents AS (
    SELECT version_id, saved_at, TRY_CAST(body AS JSON) AS document FROM registry_files
), categories AS (
    SELECT version_id, saved_at, member.key AS category, member.value AS sites
    FROM documents, json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY version_id, member.key)
), records AS (
    SELECT version_id, saved_at, category, member.key AS location, member.value AS record
    FROM categories, json_each(sites) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY version_id, category, member.key)
), unsound AS (
    SELECT version_id FROM categories WHERE json_type(sites) <> 'OBJECT'
    UNION
    SELECT version_id FROM records
    WHERE json_type(record) <> 'OBJECT'
       OR json_type(record, 'code') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
       OR ((record ->> 'code') IS NOT NULL AND TRY_CAST(record ->> 'code' AS BIGINT) IS NULL)
       OR json_type(record, 'name') NOT IN ('NULL', 'VARCHAR')
       OR json_type(record, 'DeployDate') NOT IN ('NULL', 'VARCHAR')
       OR json_type(record, 'RemoveDate') NOT IN ('NULL', 'VARCHAR')
       OR json_type(record, 'Status') NOT IN ('NULL', 'VARCHAR')
)
"""

SKIPPED_VERSIONS = f"""{PARSED_DOCUMENTS}
SELECT version_id FROM documents WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
UNION
SELECT version_id FROM unsound
"""

REGISTRY_RECORDS = f"""{PARSED_DOCUMENTS}
SELECT category, location, version_id, saved_at,
       TRY_CAST(record ->> 'code' AS BIGINT) AS registry_code, record ->> 'name' AS name,
       record ->> 'DeployDate' AS deploy_raw, record ->> 'RemoveDate' AS remove_raw,
       record ->> 'Status' AS declared_status
FROM records ANTI JOIN unsound USING (version_id)
"""

CURRENT_REGISTRY = f"""
SELECT category, location, version_id, {FIELDS},
       {registry_date_sql("deploy_raw")} AS deploy_date, {registry_date_sql("remove_raw")} AS remove_date,
       (coalesce(deploy_raw, '') <> '' AND deploy_date IS NULL)
           OR (coalesce(remove_raw, '') <> '' AND remove_date IS NULL) AS bad_date
FROM ({REGISTRY_RECORDS})
QUALIFY row_number() OVER (
    PARTITION BY category, location ORDER BY saved_at DESC, version_id DESC
) = 1
"""

MERGED_REGISTRY = f"""
WITH target AS (SELECT category, location, struct_pack({FIELDS}) AS old FROM machine_registry),
source AS (SELECT category, location, struct_pack({FIELDS}) AS new FROM ({CURRENT_REGISTRY}))
SELECT category, location, unnest(coalesce(new, old)),
       CASE WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'kept'
            WHEN old IS NOT DISTINCT FROM new THEN 'unchanged'
            ELSE 'updated' END AS action
FROM target FULL JOIN source USING (category, location)
"""

REGISTRY_HISTORY = f"""
WITH changes AS (
    SELECT * FROM ({REGISTRY_RECORDS})
    QUALIFY struct_pack({FIELDS}) IS DISTINCT FROM lag(struct_pack({FIELDS})) OVER (
        PARTITION BY category, location ORDER BY saved_at, version_id
    )
)
SELECT category, location, version_id, {FIELDS}, saved_at AS valid_from,
       lead(saved_at) OVER (PARTITION BY category, location ORDER BY saved_at, version_id)
           AS valid_to
FROM changes
"""

REGISTRY_DRAFT = f"""
SELECT location, machine_code AS registry_code, '' AS deploy_raw, '' AS remove_raw,
       row_number() OVER (ORDER BY machine_code, location) AS position
FROM (
    SELECT * FROM ({COUNTED_PRINTS})
    QUALIFY row_number() OVER (
        PARTITION BY location ORDER BY issued_at DESC, row_no DESC NULLS LAST, machine_code DESC
    ) = 1
)
"""

REGISTRY_AUDIT = f"""
WITH sites AS ({DATED_REGISTRY}), checked AS (
    SELECT category, location,
           location LIKE ' %' OR location LIKE '% ' AS padded_location,
           count(*) OVER (PARTITION BY category, trim(location, ' ')) > 1 AS twin_location,
           coalesce(deploy_raw, '') = '' AS no_deploy_date,
           (deploy_raw <> '' AND deploy_date IS NULL) OR last_date IS NULL AS bad_date,
           remove_date < deploy_date AS reversed_dates,
           (declared_status = 'Active' AND remove_date IS NOT NULL)
               OR (declared_status = 'Inactive' AND coalesce(remove_raw, '') = '')
               AS status_conflict,
           EXISTS (
               SELECT 1 FROM sites AS other
               WHERE other.category = site.category AND other.location <> site.location
                 AND other.registry_code = site.registry_code
                 AND other.deploy_date <= other.last_date AND site.deploy_date <= site.last_date
                 AND other.deploy_date <= site.last_date AND site.deploy_date <= other.last_date
           ) AS shared_code
    FROM sites AS site
)
SELECT category, location, issue
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (category, location)) INTO NAME issue VALUE applies)
WHERE applies
"""

REGISTRY_DRIFT = f"""
SELECT location, draft.registry_code AS logged_code, site.registry_code,
       CASE WHEN site.category IS NULL THEN 'unregistered'
            WHEN draft.registry_code IS NULL THEN 'silent'
            WHEN draft.registry_code = site.registry_code THEN 'same_code'
            ELSE 'other_code' END AS finding
FROM ({REGISTRY_DRAFT}) AS draft FULL JOIN ({FORM_SITES}) AS site USING (location)
"""


def normalize_text_sql(column: str) -> str:
    """Return SQL that normalizes case, whitespace and Arabic letter variants in a column."""
    return f"""
    trim(regexp_replace(translate(
        {column},
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ\u0622\u0623\u0625\u0629\u0649\u00a0\u0640\u200e\u200f',
        'abcdefghijklmnopqrstuvwxyz\u0627\u0627\u0627\u0647\u064a '
    ), ' +', ' ', 'g'), ' ')"""


UNREGISTERED_LOCATIONS = f"""
WITH likely AS (
    SELECT {normalize_text_sql("location")} AS normal_form, location AS matched_location,
           deploy_date AS starts, last_date AS ends
    FROM ({FORM_SITES})
    QUALIFY location = min(location) OVER (PARTITION BY normal_form)
)
SELECT location, count(DISTINCT machine_code) AS machines, {total("payable")} AS payable,
       matched_location,
       CASE WHEN matched_location IS NOT NULL
            THEN {total("if(day BETWEEN starts AND ends, payable, 0)")} END AS matched_payable
FROM ({LEDGER}) LEFT JOIN likely ON normal_form = {normalize_text_sql("location")}
WHERE machine_status IS NULL
GROUP BY location, matched_location
"""

DEPLOYMENT_DATE_SUGGESTIONS = f"""
WITH sites AS (
    SELECT *, (deploy_date <= last_date) IS TRUE AS sound
    FROM (
        SELECT location, min(day) AS first_print, max(day) AS last_print,
               max(max(day)) OVER () AS period_end
        FROM ({COUNTED_PRINTS}) GROUP BY location
    )
    JOIN ({FORM_SITES}) USING (location)
)
SELECT location, 'printed_undeployed' AS finding, NULL AS registered_date,
       first_print AS suggested_date
FROM sites WHERE NOT sound
UNION ALL
SELECT location, 'printed_earlier', deploy_date, first_print
FROM sites WHERE sound AND first_print < deploy_date
UNION ALL
SELECT location, 'printed_later', remove_date, last_print
FROM sites WHERE sound AND last_print > remove_date
UNION ALL
SELECT location, 'looks_removed', remove_date, last_print
FROM sites WHERE sound AND least(last_date, period_end) - last_print >= 14
"""

REGISTRY_EDIT_IMPACT = f"""
WITH ledger AS ({LEDGER}), versions AS (
    SELECT location, version_id, saved_at, {total("payable")} AS as_stored,
           {total("if(day BETWEEN starts AND ends, if_deployed, 0)")} AS as_saved
    FROM (
        SELECT location, version_id, saved_at, deploy_date AS starts, last_date AS ends
        FROM ({with_tables(FORM_SITES, machine_registry=REGISTRY_RECORDS)})
    )
    JOIN (
        SELECT *, if(day_status = 'working', greatest(earned, 400), earned) AS if_deployed
        FROM ledger
    ) USING (location)
    GROUP BY location, version_id, saved_at
)
SELECT location, version_id, saved_at,
       lag(as_saved, 1, as_stored) OVER (PARTITION BY location ORDER BY saved_at, version_id)
           AS old_payable,
       as_saved AS payable, CAST(payable - old_payable AS DECIMAL(18, 2)) AS adjustment
FROM versions
QUALIFY adjustment <> 0
"""

DEPLOYED_FLEET_BY_DAY = f"""
WITH sites AS ({FORM_SITES}), seen AS (
    SELECT DISTINCT day, location, (day BETWEEN deploy_date AND last_date) IS TRUE AS in_service
    FROM ({COUNTED_PRINTS}) LEFT JOIN sites USING (location)
)
SELECT day, count(location) AS deployed,
       count(*) FILTER (day = deploy_date) AS opened,
       count(*) FILTER (day = remove_date) AS closed,
       (SELECT count(*) FROM seen WHERE seen.day = days.day AND in_service) AS printing,
       (SELECT count(*) FROM seen WHERE seen.day = days.day AND NOT in_service) AS stray
FROM ({PERIOD_DAYS}) AS days LEFT JOIN sites ON day BETWEEN deploy_date AND last_date
GROUP BY day
"""

SITE_MACHINE_GROUPS = f"""
WITH RECURSIVE machines AS ({MACHINES}), links AS (
    SELECT DISTINCT a.machine_code AS code, b.machine_code AS neighbour
    FROM machines AS a JOIN machines AS b USING (location)
), reachable (machine_code, source) AS (
    SELECT code, code FROM links GROUP BY code HAVING code = min(neighbour)
    UNION
    SELECT neighbour, source FROM reachable JOIN links ON code = machine_code
    WHERE neighbour > source
)
SELECT machine_code, location, group_code,
       count(DISTINCT machine_code) OVER (PARTITION BY group_code) AS group_codes,
       count(DISTINCT location) OVER (PARTITION BY group_code) AS group_locations
FROM machines
JOIN (SELECT machine_code, min(source) AS group_code FROM reachable GROUP BY ALL)
    USING (machine_code)
"""
