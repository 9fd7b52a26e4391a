SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, page, ts, count(*) AS copies
FROM logs_staging GROUP BY artist, auth, firstName, gender, itemInSession, lastname, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId HAVING count(*) > 1
