"""End-to-end plans: the daily similar-listing job and its variants."""
