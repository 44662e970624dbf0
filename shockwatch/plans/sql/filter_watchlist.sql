-- over: status_documents
SELECT userid, status, time FROM current WHERE userid < 5
