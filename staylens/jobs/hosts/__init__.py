"""Jobs that analyse host portfolios, income and returning guests."""
