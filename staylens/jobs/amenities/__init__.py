"""Jobs that analyse listing amenities and their price premiums."""
