SELECT * FROM ranked_alternatives
