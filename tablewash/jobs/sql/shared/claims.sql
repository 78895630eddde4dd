-- One row per entry of a version record that names a path.
SELECT pointer_id, committed_at, entry_no, entry.path, lower(entry.md5) AS claimed_md5, entry.size AS claimed_size
FROM (SELECT *, unnest(outs) AS entry, generate_subscripts(outs, 1) AS entry_no FROM version_pointers)
WHERE entry.path IS NOT NULL
