SELECT reviewer_id, reviewer_name, amount_spent
FROM guest_amounts
ORDER BY amount_spent DESC NULLS LAST, reviewer_id NULLS LAST, reviewer_name
LIMIT 1
