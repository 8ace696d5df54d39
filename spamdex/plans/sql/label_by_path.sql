-- Path label of every distinct file: spam iff the uri contains 'spm' (case-sensitive).
SELECT uri, CASE WHEN contains(uri, 'spm') THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM (SELECT DISTINCT uri FROM mail_files)
