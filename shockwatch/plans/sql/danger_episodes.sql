-- over: status_documents
SELECT userid, max(batch_id) FILTER (WHERE opens) AS start_batch,
       max(batch_id) FILTER (WHERE new_val.status = 'safe') AS end_batch,
       count(*) FILTER (WHERE new_val.status = 'danger') AS danger_updates,
       max(new_val.time) FILTER (WHERE new_val.status = 'danger') AS last_danger_time
FROM (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY userid ORDER BY batch_id, written_at,
                    (new_val.status = 'danger'), new_val.time NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
      FROM (SELECT *, new_val.status = 'danger' AND (old_val IS NULL OR old_val.status = 'safe') AS opens FROM changes))
WHERE episode > 0 GROUP BY userid, episode
