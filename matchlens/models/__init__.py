"""Team clustering and home-win classifiers."""
