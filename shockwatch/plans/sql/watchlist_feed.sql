-- over: status_documents
SELECT userid, batch_id, written_at, new_val,
       CASE WHEN new_val.status = 'danger' THEN CASE WHEN new_val.time IS NULL THEN 'danger'
            ELSE 'danger: ' || strftime(new_val.time, '%Y-%m-%d %H:%M:%S') END ELSE new_val.status END AS message
FROM changes WHERE userid < 5
