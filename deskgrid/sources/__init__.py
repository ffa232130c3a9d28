"""Reading, conforming and publishing the reservation tables."""
