"""The three published reports, at advisor, office and client level."""
