"""Column expressions: text cleaning, classifiers, geography and name similarity."""
