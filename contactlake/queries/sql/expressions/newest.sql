-- An aggregate: the non-null value of the newest contact row.
any_value($1 ORDER BY created_at DESC NULLS LAST, id DESC, $1)
