SELECT p.photo_id, t.created_dt, p.likes FROM posts p JOIN times t ON p.photo_id = t.photo_id
