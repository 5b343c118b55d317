"""Fixed-width batch files of card transactions."""
