-- over: status_documents
SELECT userid, status, written_at,
       (epoch_us((SELECT max(timezone('UTC', written_at)) FROM status_docs)) - epoch_us(written_at)) / 1000000.0 AS age_seconds
FROM current
WHERE written_at < (SELECT max(timezone('UTC', written_at)) FROM status_docs) - INTERVAL 1 HOUR
