"""Plans for loading raw input through bronze and silver into the star schema, and for maintaining it."""
