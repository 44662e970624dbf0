-- over: reading_store
SELECT * FROM compacted
