-- Each request, and whether the store really has its user.
SELECT request_id, user_id, coalesce(user_id <> '' AND user_id IN (SELECT user_id FROM store_cells), false) AS known
FROM profile_requests
