"""Models that analyse audio features and use them to predict popularity, genre and award wins."""
