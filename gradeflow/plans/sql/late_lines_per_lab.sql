-- Per lab: files, distinct lines, lines received over a day after their file's delivery,
-- their share, and the longest delay in hours.
WITH lines AS (SELECT DISTINCT line_id, file_id, received_at FROM sample_lines),
per_lab AS (
    SELECT f.lab,
           count(*) AS lines,
           count(*) FILTER (WHERE l.received_at > f.delivered_at + INTERVAL 24 HOUR) AS late_lines,
           max((epoch_us(l.received_at) - epoch_us(f.delivered_at)) / 3600000000) AS max_delay_hours
    FROM lines l JOIN sample_files f USING (file_id)
    GROUP BY f.lab
),
file_counts AS (SELECT lab, count(*) AS files FROM sample_files GROUP BY lab)
SELECT c.lab, CAST(c.files AS BIGINT) AS files,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(p.late_lines, 0) AS BIGINT) AS late_lines,
       CASE WHEN p.lines > 0 THEN p.late_lines / p.lines END AS late_share,
       p.max_delay_hours
FROM file_counts c LEFT JOIN per_lab p USING (lab)
