SELECT user_id, count(*) AS events FROM ad_history WHERE user_id IS NOT NULL GROUP BY user_id
