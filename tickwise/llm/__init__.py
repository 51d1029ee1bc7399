"""Training-data operators: toxicity, near duplicates, decontamination, secrets, packing and more."""
