"""Performance and book-of-business analytics for advisors and the office."""
