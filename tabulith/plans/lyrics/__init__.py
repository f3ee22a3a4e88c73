"""Text extraction, term weighting and artist classification for stored web pages and song lyrics."""
