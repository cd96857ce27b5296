SELECT DISTINCT *, coalesce(status BETWEEN 200 AND 299 OR status = 409, false) AS is_acknowledged
FROM delivery_log
