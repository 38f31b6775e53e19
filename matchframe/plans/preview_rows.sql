-- The five matches with the smallest id, in id order.
SELECT * FROM match_summary ORDER BY id LIMIT 5
