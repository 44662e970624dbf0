-- over: status_documents
SELECT userid, status,
       CASE WHEN status = 'danger' THEN CASE WHEN time IS NULL THEN 'danger' ELSE 'danger: ' || strftime(time, '%Y-%m-%d %H:%M:%S') END
            ELSE status END AS message
FROM current
