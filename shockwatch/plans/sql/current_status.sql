-- over: status_documents
SELECT * FROM current
