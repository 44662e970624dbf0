-- over: status_documents
SELECT userid, status, time, batch_id FROM ordered
WHERE written_at <= TIMESTAMP '2025-03-06 12:00:00'
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY seq DESC) = 1
