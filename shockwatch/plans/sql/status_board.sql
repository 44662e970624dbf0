-- over: status_documents
SELECT w.userid, w.nickname, coalesce(c.status, 'safe') AS status, c.time,
       CASE WHEN coalesce(c.status, 'safe') = 'danger'
            THEN CASE WHEN c.time IS NULL THEN 'danger' ELSE 'danger: ' || strftime(c.time, '%Y-%m-%d %H:%M:%S') END
            ELSE coalesce(c.status, 'safe') END AS message
FROM wearers w LEFT JOIN current c USING (userid)
