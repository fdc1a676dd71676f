WITH events AS (
    SELECT id, NULL::TIMESTAMPTZ AS valid_from, true AS is_present, place_id, title, emails FROM {{clean_contacts}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY place_id, title, emails) = 1
    UNION ALL
    SELECT id, changed_at, op <> 'delete', place_id, title, emails FROM {{contact_values(contact_changes)}}
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *, if(is_present, [place_id::VARCHAR, title, emails], NULL) AS state FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, (count(state) OVER timeline)::INT AS version_no, place_id, title, emails, valid_from,
    lead(valid_from) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
QUALIFY is_present
