"""Jobs that build and maintain stored tables."""
