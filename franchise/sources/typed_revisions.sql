-- One row per distinct edit with the timestamp parsed.
SELECT DISTINCT rev_id, rev_page, rev_actor, strptime(rev_timestamp, '%Y%m%d%H%M%S') AS ts, rev_minor_edit, rev_len
FROM revision
