"""Sources: the landing folder and the documents inside its files."""
