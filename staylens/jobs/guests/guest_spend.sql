SELECT reviewer_id, reviewer_name, amount_spent FROM guest_amounts
