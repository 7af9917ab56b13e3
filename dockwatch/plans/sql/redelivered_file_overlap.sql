WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS size
    FROM (SELECT DISTINCT file_name, line FROM parsed)
)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared,
       count(*) / min(least(a.size, b.size)) AS containment
FROM members a JOIN members b ON a.line = b.line AND a.file_name < b.file_name
GROUP BY ALL
