"""Training-data preparation: cleaning, de-duplication, scoring, mixing and packing of text corpora."""
