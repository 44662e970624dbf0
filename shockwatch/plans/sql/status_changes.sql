-- over: status_documents
SELECT * FROM changes
