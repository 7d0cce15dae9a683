"""Jobs that analyse guest bookings and spending. Each review counts as one booking."""
