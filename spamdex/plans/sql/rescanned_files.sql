-- Files seen with at least two distinct (modified_at, text) versions.
SELECT uri, count(*) AS n_versions, min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM (SELECT DISTINCT uri, modified_at, text FROM mail_files)
GROUP BY uri
HAVING count(*) >= 2
