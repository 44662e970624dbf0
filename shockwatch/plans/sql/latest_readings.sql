-- over: reading_store
SELECT * FROM latest
