SELECT page_kind, fetch_id, run_id, status, blocked, challenge, good FROM {responses}
